"""Analyse road-vehicle emission inventories on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbside.catalog import get_all_jobs
from kerbside.plans.analysis.run import run_analysis
from kerbside.sources.sinks import write_parquet

JOB_OPTIONS = ("output_dir", "sql", "state_partitions")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job and say what it does")

    analyse = commands.add_parser(
        "analyse", help="run the whole analysis on .xlsx files"
    )
    analyse.add_argument("input_dir", help="the folder of workbooks")
    analyse.add_argument(
        "output_dir", help="where summaries, chart tables and the report go"
    )
    analyse.add_argument(
        "--all-sheets", action="store_true", help="read more than first sheets"
    )
    analyse.add_argument(
        "--relative-error",
        type=float,
        default=0.0,
        help="rank error allowed in the trim bounds",
    )

    run = commands.add_parser("run", help="run one job on a folder of input tables")
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="one of the listed jobs"
    )
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "--output-dir", help="where a job that writes or resumes keeps its tables"
    )
    run.add_argument("--sql", help="the question for sql_view")
    run.add_argument(
        "--state-partitions", type=int, help="how a new stream divides its state"
    )
    run.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )
    return parser


def _get_spark_session() -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("kerbside")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "analyse":
        options = {"all_sheets": args.all_sheets, "relative_error": args.relative_error}
        run_analysis(_get_spark_session(), args.input_dir, args.output_dir, **options)
    else:
        job = get_all_jobs()[args.job]
        options = {
            name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name)
        }
        for name in options.keys() - inspect.signature(job).parameters.keys():
            parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
        result = job(_get_spark_session(), args.data_dir, **options)
        if args.save:
            write_parquet(result, args.save)
        else:
            result.show(truncate=False)
