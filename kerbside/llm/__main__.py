"""Run one corpus job on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbside.catalog import get_module_jobs
from kerbside.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="kerbside.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("kerbside").getOrCreate()
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
