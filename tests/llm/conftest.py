"""Tokenizer and sample data fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from reelmine.llm.queries import TOKENIZER_FILE
from reelmine.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE, end_id=2)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a function that encodes text directly with the tokenizer, without the EOS token."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.001")
