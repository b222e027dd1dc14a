"""Write web pages to sharded WARC archives and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning.
Records are range-partitioned and sorted by page id, with bounds that depend only on the data. Each
range is a shard, written by one task, which rolls over to a new file when the next record would
exceed the compressed size limit. Ids, lengths and digests are all derived from the content.

Each file is written under a temporary name and renamed once complete, so task retries are
idempotent. The manifest is committed last in the same way, and readers only use the files it lists,
so an archive becomes visible atomically. Tasks access the folder through ``pyarrow.fs``.

Each row of ``page_id``, ``url`` and ``html`` produces one record; other columns are ignored. Null
html becomes an empty payload, and a null url is written as ``about:blank``. Identical payloads are
deduplicated: the first in page order is stored as a response and the rest, including duplicate
rows, as revisit records. Null ids sort last. Empty input produces a manifest and no WARC files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargorisk.llm import tasks, warc_format
from cargorisk.llm.documents import utf8_bytes, let, literal_array, materialize
from cargorisk.llm.warc_format import DamagedArchive, digest
from cargorisk.sources import filesystem

MANIFEST = "manifest.jsonl"

_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint, sha256 string"
_PAGE_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
    payload binary, payload_bytes bigint, payload_digest string, file string"""

_HEADER_BYTES = 600
_SAMPLES_PER_SHARD = 16
_SEARCH_STEPS = [2**bit for bit in reversed(range(24))]


@dataclass(frozen=True)
class Layout:
    """Archive layout settings.

    Files are limited to ``file_bytes``, unless they hold a single page. Shards target
    ``shard_bytes`` of pages, or less if needed to produce roughly ``min_shards`` shards. Payloads
    under ``min_revisit_bytes`` are never deduplicated. All records are dated ``captured_at``.
    """

    file_bytes: int = 100 * 2**20
    shard_bytes: int = 2**30
    min_shards: int = 32
    min_revisit_bytes: int = 0
    compression_level: int = 6
    captured_at: dt.datetime = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


def write_archive(pages: DataFrame, folder: str, layout: Layout = Layout()) -> None:
    """Write ``pages`` to an archive in ``folder``. Raises ``FileExistsError`` if one exists."""
    spark = pages.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds an archive already")

    pages = pages.select(
        _sort_key(), "page_id", "url", utf8_bytes("html").alias("payload")
    )
    page_metadata = materialize(
        pages.selectExpr(
            "* EXCEPT (payload)",
            "unhex(sha2(payload, 256)) AS content",
            "length(payload) AS size",
        )
    )
    bounds = _shard_bounds(page_metadata, layout)
    # Each revisit reference sorts just before its page, which avoids shuffling the payloads twice.
    sorted_df = (
        pages.unionByName(
            _find_revisit_originals(page_metadata, layout), allowMissingColumns=True
        )
        .withColumn("shard", _shard_index(bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", F.isnull("original"))
    )
    manifest_df = tasks.map_batches(
        sorted_df,
        partial(_write_shards, folder=folder, layout=layout),
        _MANIFEST_SCHEMA,
    )
    lines = (
        json.dumps(entry.asDict()) + "\n" for entry in sorted(manifest_df.collect())
    )
    filesystem.write_bytes(spark, f"{folder}/{MANIFEST}", "".join(lines).encode())


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's manifest: ``file``, ``n_records``, ``n_bytes`` and ``sha256`` per file."""
    return spark.read.json(f"{folder}/{MANIFEST}", _MANIFEST_SCHEMA, mode="FAILFAST")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page. Files are streamed, and a corrupt file fails the read.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. ``payload`` is null
    if ``payloads`` is false or the record is a revisit. For a revisit, ``refers_to`` is the
    ``page_id`` of the original response.
    """
    manifest_df = read_manifest(spark, folder)
    return tasks.map_batches(
        manifest_df.repartition(max(manifest_df.count(), 1)),
        partial(
            _read_files,
            folder=filesystem.qualify_path(spark, folder),
            payloads=payloads,
        ),
        _PAGE_SCHEMA,
    )


def _sort_key() -> Column:
    """Build a string key that sorts by page id, with nulls last and ties broken by content hash."""
    unsigned_id = f"lpad(hex(bigint(page_id) ^ {-(2**63)}L), 16, '0')"
    tie_break = "lpad(hex(xxhash64(url, url IS NULL, html)), 16, '0')"
    return F.expr(f"coalesce({unsigned_id}, 'Z') || {tie_break} AS key")


def _shard_bounds(page_metadata: DataFrame, layout: Layout) -> list[str]:
    """Compute boundary keys that split the pages into ranges of similar byte size.

    Spark's range partitioner uses a sample that varies between runs. Instead, pages are sampled
    deterministically by key hash, with probability proportional to size, and every nth sampled key
    becomes a bound. Only the sampled keys are collected, a fixed number per shard.
    """
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = page_metadata.agg(F.sum(weight)).first()[0] or 0
    sample_interval = max(
        min(layout.shard_bytes, total_bytes // layout.min_shards) // _SAMPLES_PER_SHARD,
        1,
    )
    sampled_df = page_metadata.filter(
        F.pmod(F.xxhash64("key"), F.lit(sample_interval)) < weight
    )
    sampled_keys = sampled_df.select("key").distinct().toArrow()["key"].sort()
    return sampled_keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD].to_pylist()


def _shard_index(bounds: list[str]) -> Column:
    """Find the shard index, the number of bounds at or below ``key``, by binary search."""
    sorted_bounds = literal_array(bounds, "string")
    steps = literal_array(_SEARCH_STEPS, "int")

    def binary_search(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return index + F.when(
                F.get(sorted_bounds, index + step - 1) <= key, step
            ).otherwise(0)

        return F.aggregate(steps, F.lit(0), advance)

    return let(F.col("key"), binary_search)


def _find_revisit_originals(page_metadata: DataFrame, layout: Layout) -> DataFrame:
    """Map each ``key`` with a duplicated payload to the ``original`` page that stores it."""
    eligible = page_metadata.filter(F.col("size") >= layout.min_revisit_bytes)
    originals = (
        eligible.groupBy("content")
        .agg(
            F.expr("min(struct(key, page_id, url)) AS original"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    return eligible.join(materialize(originals), "content").select("key", "original")


def _write_shards(
    batches: tasks.Batches, folder: str, layout: Layout
) -> Iterator[tuple]:
    def write_files() -> Iterator[tuple]:
        for shard, rows in groupby(tasks.iter_records(batches), attrgetter("shard")):
            writer = _ArchiveFileWriter(folder, shard, 0, layout)
            for record in _encode_page_records(rows, layout):
                if (
                    writer.n_records
                    and writer.n_bytes + len(record) > layout.file_bytes
                ):
                    yield writer.commit()
                    writer = _ArchiveFileWriter(
                        folder, shard, writer.number + 1, layout
                    )
                writer.append(record)
            yield writer.commit()

    return tasks.rows_to_columns(write_files())


def _open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://"), safe=":/@")
    )


class _ArchiveFileWriter:
    """Writes a single WARC file, using a unique temporary name until it is committed."""

    def __init__(self, folder: str, shard: int, number: int, layout: Layout):
        self.number = number
        self.name = f"pages-{shard:07d}-{number:05d}.warc.gz"
        self.n_records = self.n_bytes = 0
        self._checksum = hashlib.sha256()
        self._system, root = _open_folder(folder)
        self._final = f"{root}/{self.name}"
        self._temporary = f"{root}/.{self.name}.{uuid.uuid4().hex}.open"
        self._system.create_dir(root)
        self._stream = self._system.open_output_stream(
            self._temporary, None, buffer_size=2**20
        )
        warcinfo_fields = {
            **_common_fields("warcinfo", self.name, layout),
            "WARC-Filename": self.name,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: cargorisk\r\nformat: WARC File Format 1.1\r\n"
        self._write(
            warc_format.encode(warcinfo_fields, block, layout.compression_level)
        )

    def append(self, record: bytes) -> None:
        self._write(record)
        self.n_records += 1

    def commit(self) -> tuple:
        """Close the file, move it to its final path and return its manifest entry."""
        self._stream.close()
        self._system.move(self._temporary, self._final)
        return self.name, self.n_records, self.n_bytes, self._checksum.hexdigest()

    def _write(self, content: bytes) -> None:
        self._stream.write(content)
        self._checksum.update(content)
        self.n_bytes += len(content)


def _encode_page_records(rows: Iterable, layout: Layout) -> Iterator[bytes]:
    for key, group in groupby(rows, attrgetter("key")):
        original, occurrence = None, 0
        for row in group:
            if row.original:
                original = row.original
                continue
            is_response = original is None or (
                original["key"] == key and occurrence == 0
            )
            yield _encode_page_record(
                row, occurrence, None if is_response else original, layout
            )
            occurrence += 1


def _encode_page_record(
    page, occurrence: int, original: dict | None, layout: Layout
) -> bytes:
    record_type = "revisit" if original else "response"
    fields = {
        **_common_fields(record_type, f"{page.key}/{occurrence}", layout),
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": digest(page.payload),
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(f"{original['key']}/0", fields["WARC-Date"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": fields["WARC-Date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    )
    block = http_headers.encode() + (b"" if original else page.payload)
    return warc_format.encode(fields, block, layout.compression_level)


def _common_fields(record_type: str, name: str, layout: Layout) -> dict[str, str]:
    date = f"{layout.captured_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
    }


def _record_id(name: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII text so the URL is header-safe."""
    return quote(url or "about:blank", safe=string.punctuation)


def _read_files(batches: tasks.Batches, folder: str, payloads: bool) -> Iterator[tuple]:
    def iter_pages() -> Iterator[tuple]:
        fs, root = _open_folder(folder)
        for entry in tasks.iter_records(batches):
            path, n_records = f"{root}/{entry.file}", 0
            with fs.open_input_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                for record in warc_format.decode(stream):
                    if record.fields["warc-type"] != "warcinfo":
                        n_records += 1
                        yield *_parse_page_record(record, payloads), entry.file
            if (n_records, fs.get_file_info(path).size) != (
                entry.n_records,
                entry.n_bytes,
            ):
                raise DamagedArchive(f"{entry.file} is not what the manifest says")

    return tasks.rows_to_columns(iter_pages())


def _parse_page_record(record: warc_format.Record, payloads: bool) -> tuple:
    fields, (http_headers, body) = record.fields, record.http()
    is_response = fields["warc-type"] == "response"
    if is_response and digest(body) != fields["warc-payload-digest"]:
        raise DamagedArchive(f"The payload of {fields['warc-record-id']} is damaged")
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    return (
        page_id and int(page_id),
        fields["warc-target-uri"],
        fields["warc-type"],
        refers_to and int(refers_to),
        body if is_response and payloads else None,
        len(body) if is_response else int(http_headers["content-length"]),
        fields["warc-payload-digest"].removeprefix("sha1:"),
    )
