"""Cross-document line deduplication using only built-in Spark expressions.

Lines are shuffled as 128-bit hashes. The hashes are range-partitioned and sorted by document and
position, so the top-ranked occurrences of each line come first and the rest can be filtered out in
a streaming pass. The result is a bitmap of retained lines for each document.

Text is split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A
line with at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is
retained only in the document with the largest ``doc_id``, which keeps all its occurrences.

Null or empty text is treated as a single empty line and retained. Rows that share an id count as
one document, but each gets the result for its own text. Rows with a null id rank below all others
and count once per distinct text. Empty input produces an empty result, and other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargorisk.llm import documents
from cargorisk.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    select_with_key,
    let,
    materialize,
    text_or_empty,
)

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD_BITS = 64
_HASH_COLUMNS = ["high", "low"]

# These two settings only control which lines are filtered before the shuffle, not the results.
_SAMPLE_FRACTION = 0.02
_MAX_HOT_LINES = 100_000


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``DOC_KEY`` and ``keep``, a sparse bitmap of each document's retained lines.

    ``keep`` is a sorted array of ``(word, bits)``, where bit ``b`` represents line
    ``64 * word + b``. Words with no set bits and documents with no retained lines are omitted.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    eligible_lines = lines.filter("high IS NOT NULL").withColumn(
        "holder",
        F.expr(
            f"struct(row_id, IF(row_id = {NULL_ID_SENTINEL}L, row_hash, 0) AS text)"
        ),
    )
    retained_lines = (
        _prefilter_hot_lines(eligible_lines, min_documents)
        .repartitionByRange(*_HASH_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, F.desc("holder"), "position")
        .withColumn("rank", _document_rank())
        .filter(F.col("rank") <= min_documents)
        .withColumn("holders", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS)))
        .filter((F.col("rank") == 1) | (F.col("holders") < min_documents))
    )
    return (
        retained_lines.select(*DOC_KEY, "position")
        .union(lines.filter("high IS NULL").select(*DOC_KEY, "position"))
        .groupBy(*DOC_KEY, F.expr(f"int(position DIV {_WORD_BITS}) AS word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
        .groupBy(*DOC_KEY)
        .agg(F.expr("sort_array(collect_list(struct(word, bits))) AS keep"))
    )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, the original ``n_lines``, ``n_dropped`` and ``kept_text`` per row."""
    bitmaps = materialize(build_keep_bitmaps(docs, min_chars, min_documents))
    n_lines = F.size(_split_lines("doc.text")).cast("bigint")
    n_kept = F.expr(
        "coalesce(aggregate(keep, 0, (n, word) -> n + bit_count(word.bits)), 0)"
    )
    return documents.join_results(docs.select("doc_id", "text"), bitmaps).select(
        "doc.doc_id",
        n_lines.alias("n_lines"),
        (n_lines - n_kept).alias("n_dropped"),
        _deduplicated_text().alias("kept_text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return all rows and columns of ``docs`` with duplicate lines removed from ``text``."""
    bitmaps = materialize(build_keep_bitmaps(docs, min_chars, min_documents))
    return documents.replace_text(
        documents.join_results(docs, bitmaps), _deduplicated_text()
    )


def _split_lines(column: str) -> Column:
    return F.split(text_or_empty(column), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per line with its hash, which is null for lines shorter than ``min_chars``."""
    lines = (
        select_with_key(docs, "text")
        .select(*DOC_KEY, F.posexplode(_split_lines("text")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
        .withColumn("line", documents.lower_ascii(F.col("line")))
    )
    is_eligible = F.char_length("line") >= min_chars
    hash_exprs = (
        F.when(is_eligible, F.xxhash64(F.lit(name), "line")).alias(name)
        for name in _HASH_COLUMNS
    )
    return lines.select(*DOC_KEY, "position", *hash_exprs)


def _document_rank() -> Column:
    return F.dense_rank().over(
        Window.partitionBy(*_HASH_COLUMNS).orderBy(F.desc("holder"))
    )


def _prefilter_hot_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Drop most occurrences of the most frequent lines before the shuffle to avoid partition skew.

    Once a line is found in any ``min_documents`` documents, it can be dropped from every document
    with a smaller id than those. These occurrences would not set a bit, so they do not need to be
    sorted. A sample is enough to find a valid cutoff.
    """
    sampled_lines = lines.sample(_SAMPLE_FRACTION, seed=0).select(
        *_HASH_COLUMNS, "holder"
    )
    cutoffs = (
        sampled_lines.withColumn("rank", _document_rank())
        .filter(F.col("rank") == min_documents)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.first("holder").alias("witness"))
        .join(sampled_lines.groupBy(*_HASH_COLUMNS).count(), _HASH_COLUMNS)
        .orderBy(F.desc("count"), *_HASH_COLUMNS)
        .limit(_MAX_HOT_LINES)
    )
    return (
        lines.join(F.broadcast(cutoffs), _HASH_COLUMNS, "left")
        .filter("witness IS NULL OR holder >= witness")
        .select(lines.columns)
    )


def _deduplicated_text() -> Column:
    def filter_lines(lines: Column, word: Column) -> Column:
        chunk = F.slice(lines, word["word"] * _WORD_BITS + 1, _WORD_BITS)
        return F.filter(chunk, lambda _, bit: F.bit_get(word["bits"], bit) == 1)

    chunks = let(
        _split_lines("doc.text"),
        lambda lines: F.transform("keep", lambda w: filter_lines(lines, w)),
    )
    return F.concat_ws("\n", F.flatten(chunks))
