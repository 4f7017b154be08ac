import pytest

from potsync.llm.tables import resolve_vocabulary_path
from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in corpora.read_parquet_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def byte_bpe_json() -> str:
    return resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe_json() -> str:
    return resolve_vocabulary_path("word_bpe_49k.json")
