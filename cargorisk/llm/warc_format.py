"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class DamagedArchive(ValueError):
    """Raised when a file does not match its declared lengths, digests or manifest entry."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lower-case name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Parse the content block as an HTTP message and return its headers and body."""
        header, _, body = self.block.partition(_BLANK_LINE)
        return dict(map(_parse_header_field, header.split(b"\r\n")[1:])), body


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode one gzipped record, omitting None fields and adding the block length and digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}"
        for name, value in all_fields.items()
        if value is not None
    )
    header = "".join(("WARC/1.1", *lines)).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_FRAMING
    )


def decode(compressed: BinaryIO) -> Iterator[Record]:
    """Stream records from a gzipped file, validating each one's length and SHA-1 block digest."""
    with gzip.open(compressed) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise DamagedArchive(f"Expected a record, found {version[:40]!r}")
            fields = dict(
                map(
                    _parse_header_field,
                    iter(lambda: stream.readline().rstrip(b"\r\n"), b""),
                )
            )
            block = stream.read(int(fields["content-length"]))
            expected_digest = fields.get("warc-block-digest", "")
            digest_mismatch = expected_digest.startswith(
                "sha1:"
            ) and expected_digest != digest(block)
            if digest_mismatch or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise DamagedArchive(
                    f"Record {fields.get('warc-record-id')} is damaged"
                )
            yield Record(fields, block)


def _parse_header_field(line: bytes) -> tuple[str, str]:
    name, _, value = line.decode(errors="replace").partition(":")
    return name.lower(), value.strip()
