"""Fixtures for tokenizer files and batch sizes that exercise large-corpus paths on small data."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from shelfprice.llm import batches
from shelfprice.llm.bpe import SPLIT_PATTERN
from shelfprice.llm.queries import RANKS_FILE


@pytest.fixture(scope="session")
def ranks_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="session")
def tiktoken_encoder(ranks_path):
    """Return a factory that builds a tiktoken encode function for a split pattern."""
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def make_encoder(pattern: str = SPLIT_PATTERN):
        encoding = tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    return make_encoder


@pytest.fixture
def small_batches(monkeypatch):
    """Force a small corpus to be split into many batches and shards, and multiple slices."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)
    monkeypatch.setattr(batches, "SHARD_RECORDS", 500)
    monkeypatch.setattr(
        batches.Batches, "_slices", lambda _, max_slices: min(max_slices, 2)
    )
