"""Test writing and reading WARC archives, using synthetic pages and simulated file corruption."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from cargorisk.llm import warc, warc_format
from tests.llm.corpus import to_multiset, random_text, table

SMALL_FILE_LAYOUT = warc.Layout(file_bytes=6000, min_shards=3)


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def create_sample_pages_df(spark):
    rng = random.Random(0)
    bodies = ("common" if n % 3 == 0 else random_text(rng, 80) for n in range(240))
    return pages(
        spark,
        [(n - 20, f"http://a.example/{n}", body) for n, body in enumerate(bodies)],
    )


def read_file_contents(folder: Path) -> dict[str, bytes]:
    files = sorted(file for file in folder.iterdir() if file.suffix != ".crc")
    return {file.name: file.read_bytes() for file in files}


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_body = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_body = random_text(random.Random(0), 400_000)
    rows = [
        (2, "http://a.example/b c\r\nPage-ID: 9", warc_like_body),
        (0, "http://a.example/", warc_like_body),
        (None, "http://a.example/", warc_like_body),
        (3, None, None),
        (4, "http://a.example/", ""),
        (5, "http://a.example/", long_body),
        (5, "http://a.example/", long_body),
    ]
    folder = str(tmp_path / "an archive")
    warc.write_archive(pages(spark, rows), folder)
    archive_df = warc.read_archive(spark, folder)

    def get_size_and_digest(text):
        return (
            len(text.encode()),
            base64.b32encode(hashlib.sha1(text.encode()).digest()).decode(),
        )

    assert to_multiset(archive_df.drop("url", "file")) == Counter(
        [
            (
                0,
                "response",
                None,
                warc_like_body.encode(),
                *get_size_and_digest(warc_like_body),
            ),
            (2, "revisit", 0, None, *get_size_and_digest(warc_like_body)),
            (None, "revisit", 0, None, *get_size_and_digest(warc_like_body)),
            (3, "response", None, b"", *get_size_and_digest("")),
            (4, "revisit", 3, None, *get_size_and_digest("")),
            (5, "response", None, long_body.encode(), *get_size_and_digest(long_body)),
            (5, "revisit", 5, None, *get_size_and_digest(long_body)),
        ]
    )
    assert {("about:blank",), ("http://a.example/b%20c%0D%0APage-ID:%209",)} < set(
        to_multiset(archive_df, "url")
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_archive(
        pages(spark, rows), str(tmp_path), warc.Layout(min_revisit_bytes=3)
    )
    actual = to_multiset(
        warc.read_archive(spark, str(tmp_path)), "page_id", "refers_to"
    )
    assert actual == Counter([(1, None), (2, None), (3, None), (4, 3)])


def test_files_are_deterministic_sorted_size_limited_and_listed_in_manifest(
    spark, tmp_path
):
    warc.write_archive(
        create_sample_pages_df(spark), str(tmp_path / "a"), SMALL_FILE_LAYOUT
    )
    warc.write_archive(
        create_sample_pages_df(spark).repartition(5),
        str(tmp_path / "b"),
        SMALL_FILE_LAYOUT,
    )
    files = read_file_contents(tmp_path / "a")
    assert files == read_file_contents(tmp_path / "b")

    manifest = [json.loads(line) for line in files.pop(warc.MANIFEST).splitlines()]
    assert {entry["file"]: entry["sha256"] for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    assert max(map(len, files.values())) <= SMALL_FILE_LAYOUT.file_bytes

    headers = [
        record.fields
        for name in files
        for record in warc_format.decode(tmp_path / "a" / name)
    ]
    assert [int(h["page-id"]) for h in headers if "page-id" in h] == list(
        range(-20, 220)
    )
    headers_by_id = {h["warc-record-id"]: h for h in headers}
    assert len(headers_by_id) == len(headers)
    originals = [
        headers_by_id[h["warc-refers-to"]] for h in headers if "warc-refers-to" in h
    ]
    assert {original["page-id"] for original in originals} == {"-20"}


def test_read_requires_committed_uncorrupted_archive(spark, tmp_path):
    folder = str(tmp_path)
    pages_df = pages(spark, [(1, "u", "some text")])
    (tmp_path / "pages-0000000-00000.warc.gz").write_bytes(b"left by a failed run")
    (tmp_path / "pages-0000007-00000.warc.gz").write_bytes(b"left by a failed run")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warc.read_archive(spark, folder)

    warc.write_archive(pages_df, folder)
    (page,) = warc.read_archive(spark, folder).collect()
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, folder)

    file = tmp_path / page.file
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"some", b"same"))
    )
    with pytest.raises(Exception, match="DamagedArchive"):
        warc.read_archive(spark, folder).collect()


def test_empty_archive_round_trip(spark, tmp_path):
    warc.write_archive(pages(spark, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
