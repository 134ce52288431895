import pytest

from kerbside.operators import joins
from tests.llm.support import edge_case_documents, write_documents


@pytest.fixture
def as_if_large(settings, many_tasks, monkeypatch):
    """Simulate a large corpus: disable broadcasts, salt joins and use many small Arrow batches."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("odd_corpus"), edge_case_documents())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
