"""Run one corpus job: python -m hiremart.llm JOB DATA_DIR OUTPUT."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hiremart.llm.jobs import ALL_JOBS
from hiremart.scratch import scratch_scope
from hiremart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result as Parquet and clean up its intermediate files."""
    jobs_by_name = {job.__name__: job for job in ALL_JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m hiremart.llm", description="Run one corpus job."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
