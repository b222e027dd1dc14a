"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from cargorisk.llm import bpe


@pytest.fixture(scope="session")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="session")
def published_encoder() -> tiktoken.Encoding:
    """Return a reference tiktoken encoder built from the same vocabulary."""
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "published", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
