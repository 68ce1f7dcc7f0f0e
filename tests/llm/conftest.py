import pytest

from tests.support import get_env_dir_or_skip, read_rows


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return str(get_env_dir_or_skip("TOKENIZER_DIR"))


@pytest.fixture(scope="session")
def sample_texts(larger_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(larger_dir, "documents")}
