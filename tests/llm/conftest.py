"""Fixtures for the reference tokenizer used to verify results."""

import pytest
from sentencepiece import SentencePieceProcessor

from tillbook.llm import queries


@pytest.fixture(scope="session")
def piece_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def pieces(piece_file):
    return SentencePieceProcessor(model_file=str(piece_file))
