import pyarrow.parquet as pq
import pytest

from filmkin.llm.queries import PIECE_TOKENIZER, WORD_TOKENIZER
from filmkin.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def stored_documents(tables) -> dict[int, dict]:
    rows = pq.read_table(f"{tables}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.load(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_tokenizer() -> Tokenizer:
    return Tokenizer.load(PIECE_TOKENIZER)
