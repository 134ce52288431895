from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from kerbside.workspace import materialize, run_concurrently, shared_folder


def make_stub_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master, {}))


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    assert "kerbside-" in shared_folder(make_stub_session("local[2]", {}))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = urlsplit(shared_folder(spark)).path
    assert files and all(urlsplit(file).path.startswith(root) for file in files)


def test_run_concurrently_propagates_job_failure(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(5).count]) == [
        2,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])
