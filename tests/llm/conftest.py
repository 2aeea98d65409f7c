import pytest
import tiktoken

from lintel.llm.jobs import BYTE_RANKS
from lintel.llm.pieces import PIECE_PATTERN, read_ranks, resolve_tokenizer_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return resolve_tokenizer_path(BYTE_RANKS)


@pytest.fixture(scope="session")
def library_bpe(ranks_path) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=PIECE_PATTERN,
        mergeable_ranks=read_ranks(ranks_path),
        special_tokens={},
    )


@pytest.fixture
def small_chunks(monkeypatch) -> None:
    """Reduce the chunk size so that even small inputs are split into multiple chunks."""
    monkeypatch.setattr("lintel.llm.documents.CHUNK_BYTES", 200)
