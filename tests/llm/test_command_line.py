import pyarrow.parquet as pq

from kerbside.llm.__main__ import main
from kerbside.llm.quality_rules import RULES


def test_runs_job_by_name_and_writes_result(spark, sample_dir, tmp_path):
    main(["rule_ablations", sample_dir, str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result")["rule"].to_pylist() == list(RULES)
