import pytest
from pyspark.sql import SparkSession

from tests.llm.support import edge_case_rows, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=edge_case_rows(),
        labels=[
            (100, 1, 0),
            (100, 1, 0),
            (101, 0, 1),
            (3, None, None),
            (None, 1, 1),
            (999, 1, 0),
        ],
        benchmark=[
            (1, generate_text(3)[:200]),
            (1, "four five"),
            (None, "one"),
            (10, None),
            (2, "..."),
        ],
        pages=[
            (1, None, None),
            (1, "a", ""),
            (None, "b", "<p>one"),
            (None, "b", "<p>one"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
