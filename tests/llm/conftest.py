import os
from pathlib import Path

import pytest

from tillsight.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir) -> str:
    return str(tokenizer_dir / BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir) -> str:
    return str(tokenizer_dir / WORD_TOKENIZER)
