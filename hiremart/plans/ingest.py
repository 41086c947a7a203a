"""Idempotent ingestion steps. Each checks the existing data first, so reruns don't create duplicates."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hiremart.operators.incremental import replace_groups
from hiremart.operators.joins import without_keys
from hiremart.operators.ranking import deduplicate
from hiremart.operators.unions import union_all
from hiremart.plans.manifests import find_missing_files
from hiremart.plans.raw import to_raw_rows, split_files
from hiremart.plans.responses import (
    build_landing_objects,
    object_key,
    rejected_responses,
)
from hiremart.plans.skills import SkillRules
from hiremart.plans.warehouse import RULE_TABLES, Warehouse
from hiremart.quality.report import require_no_violations
from hiremart.scratch import cached, materialize, temporary_folder
from hiremart.session import run_concurrently
from hiremart.sources.csv_files import parse_csv
from hiremart.sources.inputs import SCHEMAS
from hiremart.sources.landing import LandingFolder

# Backlogs with more ingest dates than this are repartitioned by date before writing, to limit the files per task.
MAX_PRUNING_DAYS = 7


def land_responses(warehouse: Warehouse, responses: DataFrame) -> list[str]:
    """Land valid responses, record their keys by run, quarantine the rest, and return the ingest dates."""
    spark = warehouse.spark
    landing = warehouse.landing
    with temporary_folder(spark, "rejected") as temp_dir:
        find_ingest_dates = partial(
            landing.days.labels_of, responses.select(object_key().alias("object_key"))
        )
        ingest_dates, rejected_df = run_concurrently(
            spark,
            [
                find_ingest_dates,
                partial(materialize, rejected_responses(responses), temp_dir),
            ],
        )
        landing_objects = build_landing_objects(responses, rejected_df)

        def land_objects() -> None:
            # The landing bundles are the source of truth, since a run may have failed before recording its keys.
            existing_keys_df = landing.read_days(ingest_dates).select(
                "run_id", "object_key"
            )
            landing.append(
                without_keys(landing_objects, existing_keys_df, ["object_key"])
            )
            landed_keys_df = replace_groups(
                landing_objects.select(*existing_keys_df.columns),
                existing_keys_df,
                ["object_key"],
            )
            warehouse.landed_keys.append_unknown(landed_keys_df, ["object_key"])

        run_concurrently(
            spark,
            [
                land_objects,
                partial(
                    warehouse.set_aside("responses").append_unknown,
                    rejected_df,
                    ["request_id"],
                ),
            ],
        )
    return ingest_dates


@contextmanager
def unopened_files(
    warehouse: Warehouse, target: str, files: DataFrame
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the landing files not yet ingested into `target`, along with their ingest dates.

    Files are marked as opened only if the block succeeds, so they are retried after a failure. A file is also
    reprocessed if its size has changed because it was still being written.
    """
    opened_files_table = warehouse.opened_files(target)
    with temporary_folder(warehouse.spark, "files") as temp_dir:
        new_files = materialize(
            opened_files_table.unknown(files, files.columns), temp_dir
        )
        ingest_dates = opened_files_table.partitions_of(new_files)
        yield new_files, ingest_dates
        opened_files_table.append(new_files, few=len(ingest_dates) <= MAX_PRUNING_DAYS)


def load_folder(
    warehouse: Warehouse,
    folder: LandingFolder,
    files: DataFrame | None = None,
    loaded_at: datetime | None = None,
) -> None:
    """Load a landing folder, or a subset of its `files`. Previously processed files are listed but not read again."""
    with unopened_files(
        warehouse, "raw_jobs", folder.files() if files is None else files
    ) as (new_files, ingest_dates):
        load_files(warehouse, folder.read(new_files), loaded_at, ingest_dates)


def load_files(
    warehouse: Warehouse,
    landing_objects: DataFrame,
    loaded_at: datetime | None = None,
    days: Sequence[str] | None = None,
) -> None:
    """Append landed documents to the raw table, skipping already loaded files and duplicate file notifications.

    Passing the ingest dates in `days` saves a scan. A single shuffle deduplicates incoming files against each other and
    the stored filenames. Each file's documents then go into one Parquet file, so a failure can't leave it partly loaded.
    """
    raw_table = warehouse.raw
    raw_table.recover()
    incoming_df = landing_objects.select(
        col("object_key").alias("filename"), "content", lit(True).alias("is_new")
    )
    days = raw_table.partitions_of(incoming_df) if days is None else days
    existing_df = raw_table.read(days).select("filename", lit(False).alias("is_new"))
    new_files = deduplicate(
        union_all([incoming_df, existing_df]), ["filename"], ["is_new"]
    ).filter("is_new")
    with cached(split_files(new_files)) as split:
        append_raw = partial(
            raw_table.append,
            to_raw_rows(split, loaded_at or datetime.now(UTC)),
            few=len(days) <= MAX_PRUNING_DAYS,
        )
        run_concurrently(
            warehouse.spark,
            [append_raw, partial(set_aside_unreadable, warehouse, split)],
        )


def set_aside_unreadable(warehouse: Warehouse, split: DataFrame) -> None:
    """Quarantine files in which `split_files` found no JSON object or array, skipping duplicates."""
    unreadable_df = split.filter(col("unreadable_content").isNotNull())
    files = unreadable_df.select(
        "filename", col("unreadable_content").alias("content")
    ).distinct()
    warehouse.unreadable_files.append_unknown(files, ["filename"])


def confirm_loaded(warehouse: Warehouse) -> None:
    """Raise a `QualityError` if any landed object key is missing from the raw table."""
    require_no_violations(
        find_unloaded_files(warehouse), "A landed file isn't in the raw table"
    )


def find_unloaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the `run_id` and `filename` of landed objects that are missing from the raw table."""
    landed_files = warehouse.landed_keys.read().withColumnRenamed(
        "object_key", "filename"
    )
    return find_missing_files(
        landed_files, warehouse.raw.read(warehouse.landed_keys.partitions())
    )


def load_rules(warehouse: Warehouse, files: DataFrame) -> SkillRules:
    """Overwrite both rule tables from their `<table>.csv` files and quarantine rejected records."""
    records_by_table = {
        name: parse_csv(files.filter(col("file_name") == f"{name}.csv"), SCHEMAS[name])
        for name in RULE_TABLES
    }
    rejected_df = (
        union_all(records_by_table.values())
        .filter("is_rejected")
        .select("file_name", "record")
    )
    write_tasks = [partial(warehouse.set_aside("rule_records").replace, rejected_df)]
    for name, records in records_by_table.items():
        valid_df = records.filter(~col("is_rejected")).drop(
            "file_name", "record", "is_rejected"
        )
        write_tasks.append(partial(warehouse.rules(name).replace, valid_df))
    run_concurrently(warehouse.spark, write_tasks)
    return SkillRules(*(warehouse.rules(name).read() for name in RULE_TABLES))
