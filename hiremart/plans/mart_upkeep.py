"""Incrementally update the marts to match a full rebuild, processing only changed postings."""

from functools import partial

from pyspark.sql import DataFrame

from hiremart.operators.incremental import replace_groups
from hiremart.operators.joins import semi_join, without_keys
from hiremart.plans import marts
from hiremart.plans.build import require_complete_fact
from hiremart.plans.history import POSTING_KEY
from hiremart.plans.skills import SkillRules, distinct_descriptions
from hiremart.plans.upkeep import (
    get_high_water_mark,
    refresh_incremental,
    scraped_after,
)
from hiremart.plans.warehouse import MARTS, Warehouse
from hiremart.scratch import materialize, temporary_folder
from hiremart.session import run_concurrently
from hiremart.sources.tables import Table

SNAPSHOT_KEY = (POSTING_KEY, "scraped_at")


def refresh_marts(
    warehouse: Warehouse, sightings: DataFrame, rules: SkillRules
) -> DataFrame:
    """Refresh the history table from its high-water mark, update the marts, and return the new history rows.

    The marts use the fact table's own high-water mark, so they also catch up if a run failed after writing the history.
    """
    fact_table = warehouse.mart("snapshot_fact")
    fact_table.recover()
    high_water_mark = get_high_water_mark(fact_table)
    written_df = refresh_incremental(warehouse.history, sightings)
    pending_df = scraped_after(warehouse.history, high_water_mark)
    update_marts(warehouse, pending_df, rules)
    return written_df if high_water_mark is None else pending_df


def update_marts(
    warehouse: Warehouse, changed_df: DataFrame, rules: SkillRules
) -> None:
    """Update existing marts for potentially inserted or replaced history rows, identified by `SNAPSHOT_KEY`.

    Only those rows are tagged, and only monthly fact partitions that contain or gain their postings are rewritten. The
    fact table is written last, so it keeps its prior state until the update completes and a retry gives the same result.
    """
    history_table = warehouse.history
    fact_table = warehouse.mart("snapshot_fact")
    for table in (history_table, *map(warehouse.mart, MARTS)):
        table.recover()
    if history_partitions := history_table.partitions_of(changed_df):
        with temporary_folder(warehouse.spark, "marts") as temp_dir:
            updates_df = materialize(
                semi_join(
                    history_table.read(history_partitions), changed_df, SNAPSHOT_KEY
                ),
                temp_dir,
            )
            fact_partitions = fact_table.partitions_of(
                semi_join(fact_table.read(), updates_df, [POSTING_KEY])
            )
            existing_df = materialize(
                semi_join(fact_table.read(fact_partitions), updates_df, [POSTING_KEY]),
                temp_dir,
            )
            _add_unseen(warehouse, updates_df, rules)
            snapshots = replace_groups(
                existing_df.drop(*marts.LIFETIME_COLUMNS),
                marts.base_snapshot_fact(updates_df),
                SNAPSHOT_KEY,
            )
            if not (
                replaced_df := semi_join(existing_df, updates_df, SNAPSHOT_KEY)
            ).isEmpty():
                _delete_orphaned_locations(warehouse, replaced_df, updates_df, temp_dir)
                _delete_stale_tags(
                    warehouse,
                    semi_join(snapshots, replaced_df, [POSTING_KEY]),
                    rules,
                    temp_dir,
                )
            updated_fact_df = marts.with_lifetime(snapshots, POSTING_KEY, "scraped_at")
            affected_partitions = sorted(
                {*fact_partitions, *fact_table.partitions_of(updated_fact_df)}
            )
            fact_table.merge(
                updated_fact_df,
                partial(replace_groups, keys=[POSTING_KEY]),
                partitions=affected_partitions,
            )
    require_complete_fact(history_table.read(), fact_table.read())


def _add_unseen(warehouse: Warehouse, rows: DataFrame, rules: SkillRules) -> None:
    def append_new_rows(mart_name: str, incoming_df: DataFrame, join_key: str) -> None:
        table = warehouse.mart(mart_name)
        # Filter the existing rows first so that a small batch can be broadcast, avoiding a shuffle of the table.
        existing_df = semi_join(
            table.read(), marts.base_snapshot_fact(rows), [join_key]
        )
        table.append(without_keys(incoming_df, existing_df, incoming_df.columns))

    append_tasks = [
        partial(
            append_new_rows, "dim_employer", marts.dim_employer(rows), "employer_sk"
        ),
        partial(
            append_new_rows, "dim_location", marts.dim_location(rows), "location_sk"
        ),
        partial(
            append_new_rows,
            "skill_bridge",
            marts.skill_bridge(rules.tag(distinct_descriptions(rows))),
            POSTING_KEY,
        ),
    ]
    run_concurrently(warehouse.spark, append_tasks)


def _delete_orphaned_locations(
    warehouse: Warehouse, replaced_df: DataFrame, rows: DataFrame, temp_dir: str
) -> None:
    """Delete unreferenced locations, scanning the history only if a replaced row's location is absent from `rows`."""
    location_table = warehouse.mart("dim_location")
    previous_locations = semi_join(location_table.read(), replaced_df, ["location_sk"])
    orphan_candidates = materialize(
        without_keys(
            previous_locations, marts.dim_location(rows), marts.LOCATION_COLUMNS
        ),
        temp_dir,
    )
    if not orphan_candidates.isEmpty():
        _delete_rows(
            location_table,
            without_keys(
                orphan_candidates,
                marts.dim_location(warehouse.history.read()),
                marts.LOCATION_COLUMNS,
            ),
            temp_dir,
        )


def _delete_stale_tags(
    warehouse: Warehouse, snapshots: DataFrame, rules: SkillRules, temp_dir: str
) -> None:
    """Retag postings and delete their stale skill bridge rows. `snapshots` must include all of their snapshots."""
    bridge_table = warehouse.mart("skill_bridge")
    history_table = warehouse.history
    history_df = semi_join(
        history_table.read(history_table.partitions_of(snapshots)),
        snapshots,
        [POSTING_KEY],
    )
    valid_tags = marts.skill_bridge(rules.tag(distinct_descriptions(history_df)))
    existing_tags = semi_join(bridge_table.read(), snapshots, [POSTING_KEY])
    _delete_rows(
        bridge_table,
        without_keys(existing_tags, valid_tags, existing_tags.columns),
        temp_dir,
    )


def _delete_rows(table: Table, rows: DataFrame, temp_dir: str) -> None:
    if not (stale_df := materialize(rows, temp_dir)).isEmpty():
        table.merge(stale_df, partial(without_keys, keys=stale_df.columns))
