"""Test deobfuscation and toxicity scoring. The insults and their misspellings are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from cargorisk.llm import deobfuscation, queries, toxicity
from tests.llm.corpus import documents, random_text, retained_docs, table, words

INSULTS = ["idiot", "stupid", "loser", "moron", "pathetic", "fool"]
OBFUSCATIONS = {
    "none": str,
    "leetspeak": lambda word: word.translate(str.maketrans("ioesa", "1035@")),
    "spaces": lambda word: f"({' '.join(word)})",
    "dots": ".".join,
    "repeats": lambda word: word[:3] + word[3] * 5 + word[4:].upper(),
}


def make_toxic_text(rng: random.Random, obfuscate=str) -> str:
    tokens = words(rng, 60) + [obfuscate(word) for word in rng.sample(INSULTS, 3)]
    rng.shuffle(tokens)
    return " ".join(tokens)


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (n, make_toxic_text(rng) if n % 5 == 0 else random_text(rng, 60))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    docs += [docs[0], (None, "no id"), (1000, None), (1001, "")]
    labels += [(0, 0), (None, 1), (1000, 0), (1001, None), (2000, 1)]
    return toxicity.train(
        documents(spark, docs), create_labels_df(spark, labels), max_examples=250
    )


def test_deobfuscation_restores_words_and_preserves_other_text(model):
    cases = {
        "Bada 1d10t, $tup!d L0S3R": "bada idiot, stupid loser",
        "m o r o n bada f.o.o.l": "moron bada fool",
        "stuuuuupid foooool": "stupid fool",
        "l 0 s 3 r": "loser",
        "bada 2024, 3.5 + $100 idiot!": "bada 2024, 3.5 + $100 idiot!",
        "日本語\n😀": "日本語\n😀",
        "": "",
    }
    assert deobfuscation.deobfuscate_texts(list(cases), model.characters) == list(
        cases.values()
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    costs = rng.random(32**4) * 5
    lengths = [1, 6, 3, 7]
    symbols = rng.integers(0, 4, (17, 4))
    channel_costs = rng.random((17, 4)) * [2, 2, 2, 6]
    channel_costs[:, 1:][rng.random((17, 3)) < 0.3] = np.inf
    ends = np.cumsum(lengths)

    def compute_path_cost(positions, arcs):
        total = context = 0
        for pos, arc in zip(positions, arcs):
            total += channel_costs[pos, arc]
            if arc < 3:
                ngram = context * 32 + symbols[pos, arc]
                total = total + costs[ngram]
                context = ngram % 32**3 * bool(symbols[pos, arc])
        return total

    path = deobfuscation.viterbi(
        symbols, channel_costs, np.isin(np.arange(1, 18), ends), costs
    )
    for span in map(range, ends - lengths, ends):
        min_cost = min(
            compute_path_cost(span, arcs)
            for arcs in product(range(4), repeat=len(span))
        )
        assert compute_path_cost(span, path[span]) == pytest.approx(min_cost)


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_drops_unseen_toxic_documents_and_retains_clean_documents(
    spark, model, disguise
):
    rng = random.Random(disguise)
    clean = [(n, random_text(rng, 60)) for n in range(40)]
    toxic = [(n, make_toxic_text(rng, OBFUSCATIONS[disguise])) for n in range(40, 80)]
    assert retained_docs(
        toxicity.drop_toxic(documents(spark, clean + toxic), model)
    ) == Counter(clean)


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = random_text(random.Random(1), 100_000)
    clean = [
        (1, None),
        (2, ""),
        (None, "bada"),
        *[(3, "bada")] * 2,
        (4, long_text),
        (5, "a1" * 9000),
    ]
    toxic = [(6, " ".join([long_text, *INSULTS * 800]))]
    assert retained_docs(
        toxicity.drop_toxic(documents(spark, clean + toxic), model)
    ) == Counter(clean)
    assert (
        documents(spark, [(1, "1d10t")]).select(model.restored(spark)).first()[0]
        == "idiot"
    )


def test_empty_training_set_yields_zero_toxicity(spark):
    untrained_model = toxicity.train(documents(spark, []), create_labels_df(spark, []))
    assert (
        documents(spark, [(1, "idiot")]).select(untrained_model.score(spark)).first()[0]
        == 0
    )
    assert toxicity.drop_toxic(documents(spark, []), untrained_model).isEmpty()


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
