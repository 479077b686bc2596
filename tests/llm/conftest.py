"""Fixtures for the sample corpus and the tokenizer model."""

import pytest

from keelson.llm.queries import get_piece_model_path


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the path to a sample corpus of 1,000 documents."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def model_path() -> str:
    return get_piece_model_path()
