import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import Document, as_if_huge, generate_edge_case_corpus


@pytest.fixture(scope="session")
def odd() -> list[Document]:
    return generate_edge_case_corpus()


@pytest.fixture(params=["as_it_is", "as_if_huge"])
def session(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Parametrize over the default session and one in which a small corpus exceeds every size threshold."""
    return as_if_huge(spark) if request.param == "as_if_huge" else spark
