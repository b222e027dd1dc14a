"""Tests for cross-document line deduplication."""

from __future__ import annotations

from collections import Counter

from cargorisk.llm import line_dedup
from tests.llm.corpus import to_multiset, documents, retained_docs

FOOTER = "all rights are reserved"


def test_keeps_duplicate_line_only_in_last_document(spark):
    infrequent_line = "found in two documents only"
    short_line = "nineteen characters"
    accented_line = "É" * 20
    rows = [
        (
            1,
            f"one\n \t{FOOTER.upper()}\r\n{infrequent_line}\n{infrequent_line}\n{short_line}\n{accented_line}\n",
        ),
        (2, f"{FOOTER}\n{infrequent_line}\n{short_line}\n{accented_line}"),
        (3, f"{FOOTER}\n{short_line}\n{FOOTER}\n{accented_line.lower()}"),
        (0, FOOTER),
        (4, None),
        (5, ""),
    ]
    assert to_multiset(line_dedup.deduplicate_lines(documents(spark, rows))) == Counter(
        [
            (
                1,
                7,
                1,
                f"one\n{infrequent_line}\n{infrequent_line}\n{short_line}\n{accented_line}\n",
            ),
            (2, 4, 1, f"{infrequent_line}\n{short_line}\n{accented_line}"),
            (3, 4, 0, rows[2][1]),
            (0, 1, 1, ""),
            (4, 1, 0, ""),
            (5, 1, 0, ""),
        ]
    )


def test_null_and_duplicate_ids(spark):
    same_id_line = "a line that one id holds three times"
    rows = [
        (7, same_id_line),
        (7, same_id_line),
        (7, f"{same_id_line}\n{FOOTER}"),
        (8, None),
    ]
    null_id_rows = [(None, f"a\n{FOOTER}"), (None, f"b\n{FOOTER}")]
    actual = retained_docs(
        line_dedup.drop_duplicate_lines(documents(spark, rows + null_id_rows))
    )
    assert actual == Counter([*rows, (None, "a"), (None, "b")])


def test_line_shared_by_all_documents_and_very_long_document(spark):
    long_doc_lines = [
        FOOTER if n % 7 == 0 or 640 <= n < 900 else f"{n:025}" for n in range(100_000)
    ]
    rows = [(n, f"{FOOTER}\n{n}") for n in range(3000)] + [
        (-1, "\n".join(long_doc_lines))
    ]
    expected = [(n, f"{n}") for n in range(2999)] + [rows[2999]]
    expected.append((-1, "\n".join(line for line in long_doc_lines if line != FOOTER)))
    assert retained_docs(
        line_dedup.drop_duplicate_lines(documents(spark, rows))
    ) == Counter(expected)


def test_keep_bitmaps_omit_all_zero_words(spark):
    rows = [(1, "\n".join([FOOTER] * 129 + ["end"])), (2, FOOTER), (3, f"x\n{FOOTER}")]
    bitmaps = line_dedup.build_keep_bitmaps(documents(spark, rows)).collect()
    assert {row.row_id: row.keep for row in bitmaps} == {1: [(2, 0b10)], 3: [(0, 0b11)]}


def test_empty_input(spark):
    assert line_dedup.deduplicate_lines(documents(spark, [])).isEmpty()
