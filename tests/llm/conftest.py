"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from tailrace.llm.queries import BYTE_TOKENIZER, load_encoder


@pytest.fixture(scope="session")
def encoder():
    return load_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
