import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from latecast.llm.tokenizing import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    """Return the path to the smallest sample dataset, which keeps brute-force comparisons fast."""
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
