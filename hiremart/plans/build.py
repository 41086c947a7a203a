"""Build the warehouse layers in dependency order."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from hiremart.operators.incremental import replace_groups
from hiremart.operators.joins import semi_join
from hiremart.plans import marts
from hiremart.plans.checks import incomplete_sightings, warehouse_checks
from hiremart.plans.history import posting_history
from hiremart.plans.ingest import (
    confirm_loaded,
    land_responses,
    load_files,
    find_unloaded_files,
)
from hiremart.plans.skills import SkillRules, distinct_descriptions
from hiremart.plans.staging import STAGING_VIEW, stage_jobs
from hiremart.plans.upkeep import absorb_sightings
from hiremart.plans.warehouse import MARTS, Warehouse
from hiremart.quality.comparisons import equal_rowcount
from hiremart.quality.report import failed_checks, quality_report, require_no_violations
from hiremart.scratch import cached, materialize, temporary_folder
from hiremart.session import run_concurrently

MODELS = (STAGING_VIEW, "posting_history", *MARTS)

log = logging.getLogger(__name__)


def build_models(
    warehouse: Warehouse,
    sightings: DataFrame,
    rules: SkillRules,
    models: Sequence[str] = MODELS,
) -> None:
    """Rebuild the selected models in dependency order.

    Marts read from the stored history table, so a failed mart can be rerun on its own. Building a mart raises an error
    if the history table doesn't exist. A model that fails keeps its previous contents.
    """
    if unknown_models := set(models) - set(MODELS):
        raise ValueError(
            f"Unknown models {sorted(unknown_models)}; choose from {list(MODELS)}."
        )
    if STAGING_VIEW in models:
        sightings.createOrReplaceTempView(STAGING_VIEW)
    if "posting_history" in models:
        warehouse.history.replace(posting_history(sightings))
    if selected_marts := [name for name in MARTS if name in models]:
        if not warehouse.history.exists():
            raise FileNotFoundError(
                f"{warehouse.root} has no history to build marts from."
            )
        warehouse.history.recover()
        history = warehouse.history.read()
        run_concurrently(
            warehouse.spark,
            [
                partial(_build_mart, warehouse, name, history, rules)
                for name in selected_marts
            ],
        )


def build_missing(
    warehouse: Warehouse, sightings: DataFrame, rules: SkillRules
) -> None:
    """Create the history table from `sightings` if it doesn't exist, then build any missing marts from it."""
    warehouse.history.create_if_missing(posting_history(sightings))
    build_models(
        warehouse,
        sightings,
        rules,
        [name for name in MARTS if not warehouse.mart(name).exists()],
    )


def _build_mart(
    warehouse: Warehouse, name: str, history: DataFrame, rules: SkillRules
) -> None:
    table = warehouse.mart(name)
    match name:
        case "dim_employer":
            table.replace(marts.dim_employer(history))
        case "dim_location":
            table.replace(marts.dim_location(history))
        case "dim_skills":
            table.replace(marts.dim_skills(rules.taxonomy))
        case "skill_bridge":
            table.replace(marts.skill_bridge(rules.tag(distinct_descriptions(history))))
        case "snapshot_fact":
            table.replace(marts.snapshot_fact(history))
            require_complete_fact(history, table.read())
    log.info("Built %s", name)


def require_complete_fact(history: DataFrame, fact: DataFrame) -> None:
    """Raise a `QualityError` if the fact and history row counts differ. For stored tables, only footers are read."""
    require_no_violations(
        equal_rowcount(history, fact, strict=True),
        "The fact lost or multiplied history rows",
    )


def check_warehouse(
    warehouse: Warehouse, sightings: DataFrame, taxonomy: DataFrame
) -> list[str]:
    """Run all data quality checks, save the report, and return the names of the failed checks."""
    warehouse.quality_report.replace(
        quality_report(warehouse_checks(warehouse, sightings, taxonomy))
    )
    failed_names = failed_checks(warehouse.quality_report.read())
    if failed_names:
        log.warning(
            "%d data checks failed: %s", len(failed_names), ", ".join(failed_names)
        )
    return failed_names


def update_history(warehouse: Warehouse) -> None:
    """Merge unprocessed raw files into the history table, including late-arriving files.

    Sightings that are missing a required field are also copied to a separate table.
    """
    raw_table = warehouse.raw
    merged_files_table = warehouse.merged_files
    history_table = warehouse.history
    with temporary_folder(warehouse.spark, "unmerged") as temp_dir:
        unmerged_files = materialize(
            merged_files_table.unknown(
                raw_table.read().select("filename").distinct(), ["filename"]
            ),
            temp_dir,
        )
        new_sightings = all_sightings = stage_jobs(raw_table.read())
        if merged_files_table.exists():
            new_sightings = stage_jobs(
                semi_join(
                    raw_table.read(raw_table.partitions_of(unmerged_files)),
                    unmerged_files,
                    ["filename"],
                )
            )
        if not history_table.create_if_missing(posting_history(all_sightings)):
            absorb_sightings(history_table, new_sightings)
        with cached(incomplete_sightings(new_sightings)) as incomplete_df:
            warehouse.incomplete_sightings.merge(
                incomplete_df, partial(replace_groups, keys=["file_name"])
            )
        merged_files_table.append(unmerged_files)


def update(warehouse: Warehouse, rules: SkillRules) -> list[str]:
    """Update the history table and marts from the raw table, and return the names of the failed checks."""
    update_history(warehouse)
    build_models(
        warehouse, stage_jobs(warehouse.raw.read()), rules, (STAGING_VIEW, *MARTS)
    )
    # Only incomplete sightings can fail a staging check, so there is no need to reparse old documents.
    return check_warehouse(
        warehouse, warehouse.incomplete_sightings.read(), rules.taxonomy
    )


def run(warehouse: Warehouse, responses: DataFrame, rules: SkillRules) -> list[str]:
    """Run the full pipeline, from landing responses to validating marts, and return the names of the failed checks.

    Each step processes whatever is still pending from earlier steps, so an interrupted run can simply be restarted.
    """
    land_responses(warehouse, responses)
    ingest_dates = warehouse.raw.partitions_of(find_unloaded_files(warehouse))
    load_files(warehouse, warehouse.landing.read_days(ingest_dates), days=ingest_dates)
    confirm_loaded(warehouse)
    return update(warehouse, rules)
