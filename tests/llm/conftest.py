import os

import pytest

from hirelake.llm import blocks
from hirelake.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_FILE


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def bpe_file(tokenizer_dir):
    return f"{tokenizer_dir}/{BYTE_BPE_FILE}"


@pytest.fixture(scope="session")
def piece_file(tokenizer_dir):
    return f"{tokenizer_dir}/{SENTENCEPIECE_FILE}"


@pytest.fixture
def small_blocks(monkeypatch):
    """Split batches every few rows so that most blocks are slices with a nonzero offset."""
    original_cut = blocks._cut
    monkeypatch.setattr(blocks, "_cut", lambda batch, _: original_cut(batch, 500))
