import itertools
import os
from pathlib import Path

import pytest

from tests.llm import made_up


@pytest.fixture
def table(spark, tmp_path):
    """Return a function that builds a DataFrame from a corpus table's test rows, backed by several Parquet files."""
    dir_ids = itertools.count()
    return lambda name, rows: spark.read.parquet(
        made_up.write_table(tmp_path / str(next(dir_ids)), name, rows)
    )


@pytest.fixture
def documents(table):
    """Return a function that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table("documents", made_up.make_documents(texts))


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd-corpus"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
