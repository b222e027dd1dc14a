"""Test repeated byte string detection and removal against brute-force substring counts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from cargorisk.llm import queries, repeats
from cargorisk.llm.repeats import RepeatSearchConfig
from tests.llm.corpus import to_multiset, documents, random_text


def remove_repeats_reference(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc ID, byte count, removed byte count, span count, retained bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = [True] * length
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        span_count = sum(is_removed for is_removed, _ in groupby(removal_mask))
        results.append((doc_id, len(text), sum(removal_mask), span_count, retained))
    return results


def run_repeat_removal(spark, rows: list[tuple], search: RepeatSearchConfig) -> Counter:
    result_df = repeats.remove_repeats(documents(spark, rows), search)
    return to_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


def make_overlapping_corpus() -> list[tuple]:
    """Build rows of overlapping excerpts, a frequent phrase with rarer suffixes, and periodic text."""
    rng = random.Random(7)
    passages = [random_text(rng, 60) for _ in range(12)]
    common_phrase = random_text(rng, 12)
    suffixes = [random_text(rng, 25) for _ in range(150)]

    def make_excerpt():
        start = rng.randrange(300)
        return rng.choice(passages)[start : start + rng.randint(15, 200)] + random_text(
            rng, 4
        )

    texts = [make_excerpt() + make_excerpt() for _ in range(30)]
    texts += [
        random_text(rng, 3) + common_phrase + rng.choice(suffixes) for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(8)]
    texts += [
        "x" * 500,
        "x" * 24,
        "y" * 24,
        "z" * 25,
        "0123456" * 40,
        "é" * 12 + "è",
        None,
        "",
    ]
    duplicate = random_text(rng, 9)
    return [
        *enumerate(texts),
        (None, make_excerpt()),
        (None, make_excerpt()),
        (1, make_excerpt()),
        *[(2, duplicate)] * 2,
    ]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(24),
        RepeatSearchConfig(24, 40, 60),
        RepeatSearchConfig(25, 200, 300),
    ],
)
def test_removal_is_exact_at_any_depth_and_slice_size(spark, search):
    rows = make_overlapping_corpus()
    assert run_repeat_removal(spark, rows, search) == Counter(
        remove_repeats_reference(rows, search.min_bytes)
    )


def test_finds_all_occurrences_of_maximal_repeats(spark):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("ab", k=70))) for n in range(6)]
    rows += [(6, rows[0][1]), (7, rows[0][1][5:50] + rows[1][1]), (8, "a" * 20)]
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        padded = [f"start of {doc_id}", *text, f"end of {doc_id}"]
        for start in range(len(text)):
            for end in range(start + 8, len(text) + 1):
                occurrences[text[start:end]].append(
                    (doc_id, start, padded[start], padded[end + 1])
                )
    expected = [
        (len(substring), [match[:2] for match in matches])
        for substring, matches in occurrences.items()
        if all(len({match[side] for match in matches}) > 1 for side in (2, 3))
    ]

    groups = defaultdict(list)
    for row in repeats.find_maximal_repeats(
        documents(spark, rows), RepeatSearchConfig(8)
    ).collect():
        groups[row.repeat, row.length].append((row.doc_id, row.start))
    assert sorted(
        (key[1], sorted(matches)) for key, matches in groups.items()
    ) == sorted(expected)


def test_removes_repeats_from_very_long_texts(spark):
    long_text = random_text(random.Random(0), 200_000)
    rows = [(1, f"<{long_text}>"), (2, f"[[{long_text}]]"), (3, "-" * 150_000)]
    assert run_repeat_removal(spark, rows, RepeatSearchConfig()) == {
        (1, len(long_text) + 2, len(long_text), 1, b"<>"): 1,
        (2, len(long_text) + 4, len(long_text), 1, b"[[]]"): 1,
        (3, 150_000, 150_000, 1, b""): 1,
    }


def test_removal_matches_reference_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = remove_repeats_reference(rows, 400)
    expected = [
        (*counts, hashlib.sha256(retained).hexdigest()) for *counts, retained in results
    ]
    assert to_multiset(queries.removed_repeats(spark, sample_dir)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert not run_repeat_removal(spark, [], RepeatSearchConfig())
