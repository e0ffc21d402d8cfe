"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import make_edge_case_rows, documents, with_conflicting_columns


@pytest.fixture
def awkward(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return documents(spark, [])
