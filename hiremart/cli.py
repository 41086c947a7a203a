"""Command-line interface. Failed data quality checks use a dedicated exit code so that schedulers can detect them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hiremart.jobs import discover_jobs, folders
from hiremart.plans import build
from hiremart.plans.ingest import load_folder, load_rules
from hiremart.plans.postings import read_rules
from hiremart.plans.skills import SkillRules
from hiremart.plans.staging import stage_jobs
from hiremart.plans.warehouse import Warehouse
from hiremart.quality.report import failed_checks
from hiremart.scratch import materialize, scratch_scope
from hiremart.session import build_session, allow_duplicate_json_keys
from hiremart.sources.csv_files import read_csv_files
from hiremart.sources.files import Location
from hiremart.sources.inputs import read_documents
from hiremart.sources.landing import LAYOUTS
from hiremart.streaming.files import auto_ingest, keep_history, start_marts_stream

EXIT_CHECKS_FAILED = 3

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hiremart").setLevel(logging.INFO)
    failures = options.command(options)
    return EXIT_CHECKS_FAILED if failures else 0


def _rules(options: argparse.Namespace) -> None:
    """Replace the warehouse's skill rules from skill_lookup.csv and skill_exclusions.csv in a folder."""
    spark = _get_spark_session()
    if not (Location(spark, options.csv_dir) / "skill_lookup.csv").exists():
        raise SystemExit(
            f"{options.csv_dir} has no skill_lookup.csv; the rules stay as they are."
        )
    warehouse = Warehouse(spark, options.warehouse)
    load_rules(warehouse, read_csv_files(spark, options.csv_dir))
    quarantine_table = warehouse.set_aside("rule_records")
    if rejected_count := quarantine_table.read().count():
        log.warning(
            "%d records were rejected; see %s", rejected_count, quarantine_table.path
        )


def _run(options: argparse.Namespace) -> list[str]:
    """Land and load the responses in a data folder, then update the history, the marts and the quality report."""
    spark = _get_spark_session()
    responses = read_documents(spark, options.data_dir, "api_responses")
    return build.run(
        Warehouse(spark, options.warehouse),
        responses,
        _read_skill_rules(spark, options),
    )


def _load(options: argparse.Namespace) -> None:
    """Incrementally load new files from a landing folder into the raw table."""
    spark = _get_spark_session()
    load_folder(
        Warehouse(spark, options.warehouse),
        LAYOUTS[options.layout](spark, options.landing),
    )


def _watch(options: argparse.Namespace) -> None:
    """Stream files from a landing folder into the raw table, directly into the history, or through to the marts."""
    spark = _get_spark_session()
    warehouse = Warehouse(spark, options.warehouse)
    landing_folder = LAYOUTS[options.layout](spark, options.landing)
    if options.into == "marts":
        query = start_marts_stream(
            warehouse, landing_folder, _read_skill_rules(spark, options), options.every
        )
    else:
        query = (auto_ingest if options.into == "raw" else keep_history)(
            warehouse, landing_folder, options.every
        )
    query.awaitTermination()


def _rebuild(options: argparse.Namespace) -> list[str]:
    """Rebuild a warehouse from only landed JSON files and CSV rule files, validate it and publish its reports."""
    spark = _get_spark_session()
    folders.rebuild_warehouse(
        spark, options.landing, options.csv_dir, options.warehouse
    )
    return failed_checks(Warehouse(spark, options.warehouse).quality_report.read())


def _audit(options: argparse.Namespace) -> list[str]:
    """Reconcile a landing folder with the raw table and show the files that weren't loaded exactly once."""
    spark = _get_spark_session()
    with scratch_scope(spark):
        audit_df = folders.audit_folder(
            spark, options.landing, Warehouse(spark, options.warehouse).raw.read()
        )
        discrepancies = materialize(audit_df.filter("status != 'complete'"))
        discrepancies.show(options.rows, truncate=False)
        return [
            status for (status,) in discrepancies.select("status").distinct().collect()
        ]


def _update(options: argparse.Namespace) -> list[str]:
    """Merge newly loaded files into the history, then rebuild and validate the marts."""
    spark = _get_spark_session()
    return build.update(
        Warehouse(spark, options.warehouse), _read_skill_rules(spark, options)
    )


def _build(options: argparse.Namespace) -> None:
    """Run a full refresh of all or selected models from the raw table."""
    spark = _get_spark_session()
    warehouse = Warehouse(spark, options.warehouse)
    if "posting_history" in options.models and not warehouse.raw.exists():
        raise SystemExit(
            f"{warehouse.root} has no raw table to rebuild the history from."
        )
    sightings = stage_jobs(warehouse.raw.read(), options.strict)
    build.build_models(
        warehouse, sightings, _read_skill_rules(spark, options), options.models
    )


def _check(options: argparse.Namespace) -> list[str]:
    """Run the data quality checks on an existing warehouse."""
    spark = _get_spark_session()
    warehouse = Warehouse(spark, options.warehouse)
    return build.check_warehouse(
        warehouse,
        stage_jobs(warehouse.raw.read()),
        _read_skill_rules(spark, options).taxonomy,
    )


def _run_job(options: argparse.Namespace) -> list[str]:
    """Run a built-in job, and show its result or write it as Parquet."""
    job = discover_jobs()[options.name]
    if options.warehouse and "warehouse_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} stores no tables, so it takes no --warehouse."
        )
    spark = _get_spark_session()
    with scratch_scope(spark):
        result = job(
            spark,
            options.data_dir,
            **({"warehouse_dir": options.warehouse} if options.warehouse else {}),
        )
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=60)
        return failed_checks(result) if "should_error" in result.columns else []


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    spark = SparkSession.getActiveSession() or build_session()
    allow_duplicate_json_keys(spark)
    return spark


def _read_skill_rules(spark: SparkSession, options: argparse.Namespace) -> SkillRules:
    return read_rules(spark, options.rules or options.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hiremart", description="A job-posting warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    add_command("rules", _rules, "csv_dir", "warehouse")
    run_parser = add_command("run", _run, "data_dir", "warehouse")

    load_parser = add_command("load", _load, "landing", "warehouse")
    watch_parser = add_command("watch", _watch, "landing", "warehouse")
    for subparser in (load_parser, watch_parser):
        subparser.add_argument("--layout", choices=LAYOUTS, default="objects")
    watch_parser.add_argument(
        "--into", choices=("raw", "history", "marts"), default="raw"
    )
    watch_parser.add_argument(
        "--every",
        help="keep running with this pause, such as '1 minute'; else catch up and stop",
    )

    update_parser = add_command("update", _update, "warehouse")
    build_parser = add_command("build", _build, "warehouse")
    build_parser.add_argument(
        "--models", nargs="+", choices=build.MODELS, default=build.MODELS
    )
    build_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a value that staging can't convert",
    )
    for subparser in (
        run_parser,
        watch_parser,
        update_parser,
        build_parser,
        add_command("check", _check, "warehouse"),
    ):
        subparser.add_argument(
            "--rules",
            help="a data folder with the skill rules, if the warehouse has none",
        )

    add_command("rebuild", _rebuild, "landing", "csv_dir", "warehouse")
    audit_parser = add_command("audit", _audit, "landing", "warehouse")
    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--warehouse", help="where the job keeps its tables")
    job_parser.add_argument("--output", help="a new folder for the result")
    for subparser in (audit_parser, job_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )

    add_command("list", _list_jobs)
    return parser
