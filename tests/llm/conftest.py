"""Fixtures for the test corpus directories."""

import pytest

from tests.llm.support import EDGE_CASE_TABLES, write_corpus
from tests.support.tables import settings


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins to simulate large tables."""
    monkeypatch.setattr("shelfloom.llm.frames.MAX_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over all three corpora, disabling broadcasts for the edge-case corpus."""
    if request.param == "odd_corpus":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
