"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from martforge.llm.queries import load_default_vocabulary


@pytest.fixture
def documents(frame):
    """Return a factory that builds a documents DataFrame: ``documents((id, text), ...)``."""
    return lambda *rows: frame("doc_id long, text string", *rows)


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
