"""Small tables with odd rows, made up for the tests."""

import pytest

from fixtures import data_root, spark

__all__ = ["data_root", "spark"]


@pytest.fixture
def texts(spark):
    """Builds a table of (doc_id, text) with columns whose names operators also use."""

    def build(rows):
        rows = [(i, t, "x", 1, "y") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, doc string, key int, label string")

    return build
