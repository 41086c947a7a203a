"""Streams over a landing folder. Each reads a file only once, even after duplicate notifications."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hiremart.operators.joins import semi_join
from hiremart.plans.build import build_missing
from hiremart.plans.history import as_scrapes
from hiremart.plans.ingest import (
    load_files,
    load_folder,
    set_aside_unreadable,
    unopened_files,
)
from hiremart.plans.mart_upkeep import update_marts
from hiremart.plans.raw import to_raw_rows, split_files
from hiremart.plans.skills import SkillRules
from hiremart.plans.staging import stage_jobs
from hiremart.plans.upkeep import absorb_sightings
from hiremart.plans.warehouse import Warehouse
from hiremart.scratch import cached, materialize, temporary_folder
from hiremart.sources.landing import LandingFolder
from hiremart.streaming.runner import start


def auto_ingest(
    warehouse: Warehouse, folder: LandingFolder, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each new file to the raw table once, skipping files already bulk loaded."""

    def process_batch(files: DataFrame, _: int) -> None:
        load_folder(warehouse, folder, files)

    return start(
        folder.stream(), process_batch, warehouse.checkpoint("raw_jobs"), every
    )


def keep_history(
    warehouse: Warehouse, folder: LandingFolder, every: str | None = None
) -> StreamingQuery:
    """Start a stream that merges the jobs in each new file into the posting history.

    Duplicate files and replayed batches need no special handling: a duplicate row never replaces the original.
    """

    def process_batch(files: DataFrame, _: int) -> None:
        with unopened_files(warehouse, "posting_history", files) as (new_files, _):
            contents = folder.read(new_files).select(
                col("object_key").alias("filename"), "content"
            )
            with cached(split_files(contents)) as parsed_files:
                set_aside_unreadable(warehouse, parsed_files)
                absorb_sightings(
                    warehouse.history,
                    stage_jobs(to_raw_rows(parsed_files, datetime.now(UTC))),
                )

    return start(
        folder.stream(), process_batch, warehouse.checkpoint("posting_history"), every
    )


def start_marts_stream(
    warehouse: Warehouse,
    folder: LandingFolder,
    rules: SkillRules,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads new files into the raw table, then updates the history and the marts.

    After every batch the marts match a full rebuild from the history. Each step is idempotent, and files are marked
    as processed only after the last step, so a batch interrupted at any point can safely be replayed.
    """

    def process_batch(files: DataFrame, _: int) -> None:
        with unopened_files(warehouse, "marts", files) as (new_files, days):
            load_files(warehouse, folder.read(new_files), days=days)
            documents = semi_join(
                warehouse.raw.read(days),
                folder.keys(new_files).toDF("filename"),
                ["filename"],
            )
            with temporary_folder(warehouse.spark, "sightings") as temp_dir:
                sightings = materialize(stage_jobs(documents), temp_dir)
                absorb_sightings(warehouse.history, sightings)
                update_marts(warehouse, as_scrapes(sightings), rules)

    build_missing(warehouse, stage_jobs(warehouse.raw.read()), rules)
    return start(folder.stream(), process_batch, warehouse.checkpoint("marts"), every)
