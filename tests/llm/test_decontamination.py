"""Tests for detecting and removing benchmark contamination."""

from __future__ import annotations

from collections import Counter

import pytest

from cargorisk.llm import decontamination
from cargorisk.llm.decontamination import ContaminationRule
from tests.llm.corpus import documents, retained_docs, table


def make_numbered_tokens(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


BENCHMARK_ITEMS = [
    (10, make_numbered_tokens("q", 0, 20)),
    (9, make_numbered_tokens("q", 5, 18)),
    (2, "Grüne Äpfel, bitte!"),
    (2, "second wording"),
    (None, "without an id"),
    (3, None),
    (4, " ... "),
]
DOCS = [
    (1, f"{make_numbered_tokens('w', 0, 247)} {make_numbered_tokens('Q', 0, 13)}"),
    (2, f"{make_numbered_tokens('w', 0, 248)} {make_numbered_tokens('q', 0, 13)}"),
    (3, make_numbered_tokens("q", 0, 12)),
    (4, f"Start: {make_numbered_tokens('q', 2, 19).replace(' ', '_')}; end."),
    (5, "GRüNE\nÄpfel bitte and grüne äpfel bitte, second wording"),
    (6, None),
    (7, ""),
    (None, "it is without an id"),
    (8, "second wording"),
    (8, "second wording"),
    (8, "second"),
    (9, f"{make_numbered_tokens('w', 0, 200_000)} second wording"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(broadcast_bytes=800)]
)
def test_reports_matches_item_ids_and_contamination_flags(spark, rule):
    metrics = decontamination.measure(
        documents(spark, DOCS), benchmark(spark), rule
    ).collect()
    assert Counter(
        (*r[:3], tuple(r.item_ids), tuple(r.spans), r.contaminated) for r in metrics
    ) == {
        (1, 260, 13, (10,), ((247, 260),), True): 1,
        (2, 261, 13, (10,), ((248, 261),), False): 1,
        (3, 12, 0, (), (), False): 1,
        (4, 19, 17, (9, 10), ((1, 18),), True): 1,
        (5, 9, 5, (2,), ((0, 3), (7, 9)), True): 1,
        (6, 0, 0, (), (), False): 1,
        (7, 0, 0, (), (), False): 1,
        (None, 5, 3, (), ((2, 5),), True): 1,
        (8, 2, 2, (2,), ((0, 2),), True): 2,
        (8, 1, 0, (), (), False): 1,
        (9, 200_002, 2, (2,), ((200_000, 200_002),), False): 1,
    }


def test_drops_contaminated_documents(spark):
    clean_df = decontamination.drop_contaminated(
        documents(spark, DOCS), benchmark(spark)
    )
    assert retained_docs(clean_df) == Counter(DOCS[n] for n in (1, 2, 5, 6, 10, 11))


def test_removes_contaminated_spans_from_original_text(spark):
    clean_df = decontamination.remove_contaminated_spans(
        documents(spark, DOCS[2:9]), benchmark(spark)
    )
    modified_docs = [
        (4, "Start; end."),
        (5, " and grüne äpfel bitte"),
        (None, "it is"),
        (8, ""),
    ]
    assert retained_docs(clean_df) == Counter(
        [DOCS[2], (6, None), (7, ""), *modified_docs]
    )


def test_empty_benchmark_or_documents(spark):
    clean_df = decontamination.drop_contaminated(
        documents(spark, DOCS[:8]), benchmark(spark, [])
    )
    assert retained_docs(clean_df) == Counter(DOCS[:8])
    assert decontamination.measure(documents(spark, []), benchmark(spark)).isEmpty()
