import pytest

from kerbside.llm.corpus import sample_by_hash, read_tokenizer_file
from tests.support.work import rows_moved


def test_sampling_shuffles_few_rows_with_many_partitions(spark, tmp_path):
    df = spark.range(0, 40_000, numPartitions=40).selectExpr(
        "id", "xxhash64(id) AS lot"
    )
    with rows_moved(spark, tmp_path / "log") as metrics:
        sample = sample_by_hash(df, 100).collect()
    assert sample == df.orderBy("lot").take(100)
    assert metrics["shuffled"] < 250


def test_tokenizer_file_requires_path_or_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_tokenizer_file(None, "vocabulary.json")
