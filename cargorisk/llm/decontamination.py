"""Detect and remove benchmark contamination in training documents using native Spark expressions.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z
lower-cased. Benchmark items are split into n-grams of ``window_words`` words; a shorter item is a
single n-gram. The n-gram hashes are broadcast and joined map-side against every document position,
and each candidate match is verified against the exact words. Only verified matches are shuffled.

Null or empty text has no words, in both documents and benchmark. Each document row is evaluated on
its own text, whether its id is null, duplicated or unique. Items that share an id count as one
item, and an item with a null id still matches but is omitted from ``item_ids``. An empty benchmark
matches nothing, and other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.llm import documents
from cargorisk.llm.documents import (
    DOC_KEY,
    select_with_key,
    let,
    materialize,
    text_or_empty,
)

# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# matches listed characters with a single table lookup, but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_BYTES_PER_ENTRY = 96


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for flagging a document as contaminated.

    A document is contaminated if matching benchmark n-grams cover at least one word and at least
    ``min_percent`` of its words. If the n-grams exceed ``broadcast_bytes``, they are sharded and
    matched in one pass over the documents per shard, with the same result.
    """

    window_words: int = 13
    min_percent: int = 5
    broadcast_bytes: int = 128 * 2**20


def measure(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return contamination metrics for each row of ``docs``.

    The columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and
    ``contaminated``. ``spans`` holds the maximal zero-based ``[start, end)`` ranges of matched words.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("bigint")
    return (
        select_with_key(docs, "doc_id", n_words.alias("n_words"))
        .join(_aggregate_matches(docs, benchmark, rule), DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(covered, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
            "contaminated IS TRUE AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    contaminated = (
        _aggregate_matches(docs, benchmark, rule)
        .filter("contaminated")
        .select(*DOC_KEY, "contaminated")
    )
    flagged = documents.join_results(docs, materialize(contaminated))
    return flagged.filter("contaminated IS NULL").select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove matched words and their leading separators, keeping all rows and columns of ``docs``."""

    def remove_spans(tokens: Column) -> Column:
        unmatched_slices = documents.map_span_gaps(
            F.size(tokens), lambda start, n: F.slice(tokens, start, n)
        )
        return F.concat_ws("", F.flatten(unmatched_slices))

    spans = materialize(
        _aggregate_matches(docs, benchmark, rule).select(*DOC_KEY, "spans")
    )
    tokens_with_separators = F.split(
        "doc.text", f"(?<=[^{_SEPARATORS}])(?=[{_SEPARATORS}])"
    )
    cleaned = let(tokens_with_separators, remove_spans)
    text = F.when(F.isnull("spans"), F.col("doc.text")).otherwise(cleaned)
    return documents.replace_text(documents.join_results(docs, spans), text)


def _aggregate_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Aggregate n-gram matches into one row per matched document."""
    ngrams = materialize(_build_benchmark_ngrams(benchmark, rule.window_words))
    estimated_bytes, min_width = ngrams.selectExpr(
        f"sum(octet_length(phrase) + 8 * size(item_ids) + {_BYTES_PER_ENTRY})",
        "min(width)",
    ).first()
    n_shards = math.ceil((estimated_bytes or 1) / rule.broadcast_bytes)
    shards = (
        ngrams.filter(f"pmod(xxhash64(phrase), {n_shards}) = {i}")
        for i in range(n_shards)
    )
    matches = reduce(
        DataFrame.union,
        [
            materialize(_find_ngram_matches(docs, shard, min_width or 1))
            for shard in shards
        ],
    )
    return (
        documents.merge_spans(
            matches,
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
            F.first("n_words").alias("n_words"),
        )
        .withColumn(
            "contaminated", F.expr(f"100 * covered >= {rule.min_percent}L * n_words")
        )
        .drop("n_words")
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        documents.lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct n-grams as ``phrase``, ``width`` in words and source ``item_ids``."""
    return (
        benchmark.select("item_id", _tokenize_words())
        .withColumn("width", F.least(F.size("words"), F.lit(window_words)))
        .filter("width > 0")
        .withColumn("first", F.expr("explode(sequence(1, size(words) - width + 1))"))
        .groupBy(
            F.expr("concat_ws(' ', slice(words, first, width)) AS phrase"), "width"
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, prefix_length: int
) -> DataFrame:
    """Return every occurrence of a benchmark n-gram as a range of word positions.

    Only the first ``prefix_length`` words (the width of the shortest n-gram) are hashed, so a
    single lookup covers all widths.
    """

    def hash_prefix(start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + i) for i in range(prefix_length))
        ).alias("hash")

    prefix_hashes = (
        ngrams.select(F.split("phrase", " ").alias("words"), "width")
        .groupBy(hash_prefix(F.lit(0)))
        .agg(F.collect_set("width").alias("widths"))
    )
    # Use an outer explode so Spark does not tokenize each text again to filter out empty arrays.
    return (
        select_with_key(docs, _tokenize_words())
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .select(*DOC_KEY, "words", "start", hash_prefix(F.col("start")))
        .join(F.broadcast(prefix_hashes), "hash")
        .withColumn("width", F.explode("widths"))
        .withColumn("phrase", F.expr("concat_ws(' ', slice(words, start + 1, width))"))
        .join(F.broadcast(ngrams), ["phrase", "width"])
        .selectExpr(
            *DOC_KEY,
            "size(words) AS n_words",
            "start",
            "start + width AS end",
            "item_ids",
        )
    )
