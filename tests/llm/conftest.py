import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) pairs; further columns may follow."""

    def make(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string" + extra)

    return make
