"""Toxicity scoring for documents, applied to deobfuscated text (see ``deobfuscation``).

The model learns which deobfuscated words and word stems are toxicity markers, plus a calibration
curve that maps marker strength and density to a probability. Text is its only input.

Null or empty text gets the same score as any text without markers. Rows are scored independently,
so null ids and duplicate rows need no special handling. Training ignores rows with a null id or
label, deduplicates identical texts, and treats a text with conflicting labels as toxic. If either
class has no examples, every score is 0. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargorisk.llm import arrays, deobfuscation, tasks
from cargorisk.llm.deobfuscation import TextBatch
from cargorisk.llm.documents import materialize, text_or_empty
from cargorisk.llm.logistic import Calibration, sigmoid

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 8)

# Priors: one term in _TERMS_PER_MARKER is a toxicity marker, and a marker multiplies the odds
# that a document is toxic by _MARKER_LIFT.
_TERMS_PER_MARKER = 5_000
_MARKER_LIFT = 150
_MIN_LOG_ODDS = -3.0

# A term that occurs once in a text of this many words has a weight of 1.
_TYPICAL_WORD_COUNT = 300

_NO_TERM = 0
_PREFILTER_BITS = 20
_EXAMPLE_CHARS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words and stems, and the log-odds that each is a toxicity marker."""

    terms: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A self-contained trained model that can be pickled and reused in another session."""

    characters: np.ndarray
    lexicon: Lexicon
    calibration: Calibration

    def score(self, spark: SparkSession, column: str = "text") -> Column:
        """Return a column with the probability that each text is toxic."""
        model_bc = spark.sparkContext.broadcast(self)

        def score_texts(texts: list[str]) -> np.ndarray:
            model = model_bc.value
            return model.calibration.probability(
                _lexicon_features(texts, model.characters, model.lexicon)
            )

        return tasks.map_values(spark, score_texts, "double")(text_or_empty(column))

    def restored(self, spark: SparkSession, column: str = "text") -> Column:
        """Return a column with the deobfuscated text used for scoring."""
        characters_bc = spark.sparkContext.broadcast(self.characters)

        def deobfuscate(texts: list[str]) -> list[str]:
            return deobfuscation.deobfuscate_texts(texts, characters_bc.value)

        return tasks.map_values(spark, deobfuscate, "string")(text_or_empty(column))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1_000_000,
) -> ToxicityModel:
    """Train a model on ``docs``, using ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    The character model is trained on all documents. The scorer is fitted on at most
    ``max_examples`` labelled ids, sampled by hash, and keeps at most ``max_terms`` terms.
    """
    sc = docs.sparkSession.sparkContext
    characters = deobfuscation.train_character_model(docs)
    characters_bc = sc.broadcast(characters)
    examples = materialize(_sample_training_examples(docs, labels, max_examples))
    n_toxic, n_examples = examples.selectExpr("count_if(toxic)", "count(*)").first()

    # Change in a term's log-odds per unit of term weight in a toxic or clean example.
    base_rate = (n_toxic + 1) / (n_examples + 2)
    posterior = _MARKER_LIFT * base_rate / (_MARKER_LIFT * base_rate + 1 - base_rate)
    toxic_delta = math.log(posterior / base_rate)
    clean_delta = math.log((1 - posterior) / (1 - base_rate))
    log_odds = (
        toxic_delta * F.sum("toxic")
        + clean_delta * F.sum("clean")
        - math.log(_TERMS_PER_MARKER)
    )
    term_counts = tasks.map_batches(
        examples,
        partial(_count_terms, characters=characters_bc),
        "term bigint, toxic double, clean double",
    )
    top_terms = (
        term_counts.groupBy("term")
        .agg(log_odds.alias("log_odds"))
        .filter(F.col("log_odds") > _MIN_LOG_ODDS)
        .orderBy(F.desc("log_odds"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    lexicon = Lexicon(top_terms["term"].to_numpy(), top_terms["log_odds"].to_numpy())
    lexicon_bc = sc.broadcast(lexicon)

    def leave_one_out_features(batches: tasks.Batches) -> Iterator[tuple]:
        """Compute each example's features with its own contribution to the lexicon removed."""
        for texts, is_toxic in _batch_examples(batches):
            deltas = np.where(is_toxic, toxic_delta, clean_delta)
            yield *_lexicon_features(
                texts, characters_bc.value, lexicon_bc.value, deltas
            ).T, is_toxic

    calibration_df = tasks.map_batches(
        examples,
        leave_one_out_features,
        "strength double, density double, toxic boolean",
    )
    *features, is_toxic = (
        column.to_numpy() for column in calibration_df.toArrow().columns
    )
    calibration = Calibration.fit(
        np.column_stack(features), is_toxic, np.ones(len(is_toxic))
    )
    return ToxicityModel(characters, lexicon, calibration)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic = 1) AS toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _batch_examples(batches: tasks.Batches) -> Iterator[tuple[list[str], np.ndarray]]:
    examples = tasks.iter_records(batches)
    for batch in tasks.batch_by_weight(
        examples, lambda row: len(row.text) + 1, _EXAMPLE_CHARS_PER_BATCH
    ):
        yield [example.text for example in batch], np.array(
            [example.toxic for example in batch]
        )


def _hash_terms(
    texts: list[str], characters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of text indices and term hashes, with one column per deobfuscated word.

    The first row holds the whole-word hashes and the remaining rows hold the stem hashes. A stem
    that would be longer than the word is ``_NO_TERM``.
    """
    for batch in TextBatch.cover(texts):
        batch.restore(characters)
        starts, ends = batch.words()
        hashes = arrays.SubstringHashes(batch.chars)
        terms = [~hashes.between(starts, ends)]
        for length in _STEM_LENGTHS:
            stems = hashes.between(starts, np.minimum(starts + length, ends))
            terms.append(np.where(ends - starts >= length, stems, _NO_TERM))
        text_ids = np.repeat(
            batch.owners, np.diff(np.searchsorted(starts, batch.starts))
        )
        yield text_ids, np.stack(terms).view(np.int64)


def _term_weights(term_freqs: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return log-scaled term frequencies, normalized by text length."""
    return np.log2(
        1 + term_freqs * 2 * _TYPICAL_WORD_COUNT / (n_words + _TYPICAL_WORD_COUNT)
    )


def _count_terms(batches: tasks.Batches, characters: Broadcast) -> Iterator[tuple]:
    """Sum each term's weights over the toxic and the clean examples in each batch."""
    for texts, is_toxic in _batch_examples(batches):
        text_ids, terms = map(np.hstack, zip(*_hash_terms(texts, characters.value)))
        word_idx, variant_idx = np.nonzero(terms.T != _NO_TERM)
        order = np.argsort(terms[variant_idx, word_idx], kind="stable")
        term = terms[variant_idx, word_idx][order]
        text_id = text_ids[word_idx][order]
        run_starts, term_freqs = arrays.runs(term, text_id)
        term = term[run_starts]
        text_id = text_id[run_starts]
        weights = _term_weights(term_freqs, np.bincount(text_ids)[text_id])
        term_starts = arrays.find_run_starts(term)
        class_masks = is_toxic[text_id], ~is_toxic[text_id]
        yield term[term_starts], *(
            np.add.reduceat(weights * mask, term_starts) for mask in class_masks
        )


def _lexicon_features(
    texts: list[str],
    characters: np.ndarray,
    lexicon: Lexicon,
    deltas: np.ndarray | None = None,
) -> np.ndarray:
    """Compute two log-scaled features per text: total strength of distinct markers, and density.

    Each word is scored by its term with the highest log-odds. For training texts, ``deltas`` holds
    each text's log-odds update per unit of term weight; that contribution is subtracted to give
    leave-one-out features.
    """
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[lexicon.terms >> (64 - _PREFILTER_BITS)] = True
    n_words, candidates = np.zeros(len(texts)), []
    for batch_text_ids, terms in _hash_terms(texts, characters):
        n_words += np.bincount(batch_text_ids, minlength=len(texts))
        is_candidate = prefilter.take(terms >> (64 - _PREFILTER_BITS)).any(axis=0)
        candidates.append((batch_text_ids[is_candidate], terms[:, is_candidate]))

    text_ids, terms = map(np.hstack, zip(*candidates))
    lexicon_idx = np.searchsorted(lexicon.terms[:-1], terms)
    in_lexicon = lexicon.terms[lexicon_idx] == terms
    log_odds = np.where(in_lexicon, lexicon.log_odds[lexicon_idx], -np.inf)
    if deltas is not None:
        matched_text_ids = np.broadcast_to(text_ids, terms.shape)[in_lexicon]
        pairs = np.unique_all(
            matched_text_ids * len(lexicon.terms) + lexicon_idx[in_lexicon]
        )
        term_freqs = pairs.counts[pairs.inverse_indices]
        log_odds[in_lexicon] -= deltas[matched_text_ids] * _term_weights(
            term_freqs, n_words[matched_text_ids]
        )

    word_scores = log_odds.max(axis=0)
    word_scores[word_scores <= _MIN_LOG_ODDS] = -np.inf
    order = np.lexsort((terms[0], text_ids))
    distinct_idx = order[arrays.find_run_starts(text_ids[order], terms[0][order])]
    strength = np.bincount(
        text_ids[distinct_idx], np.logaddexp(0, word_scores[distinct_idx]), len(texts)
    )
    density = np.bincount(text_ids, sigmoid(word_scores), len(texts)) / np.maximum(
        n_words, 1
    )
    return np.column_stack((np.log1p(strength), np.log1p(100 * density)))
