import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """Return the id and text of each sample document."""
    return list(
        zip(
            *pq.read_table(
                f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
