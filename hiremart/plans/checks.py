"""Data quality checks that run after every build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from hiremart.plans.history import POSTING_KEY
from hiremart.plans.marts import LOCATION_COLUMNS
from hiremart.plans.warehouse import MARTS, Warehouse
from hiremart.quality.comparisons import grain_row_count
from hiremart.quality.constraints import constraint_checks
from hiremart.quality.keys import dimension_coverage, key_collision_guard
from hiremart.quality.report import Checks, check
from hiremart.quality.rules import not_null, with_violated_rules

# Not-null, unique, composite unique and foreign key constraints, by table.
REQUIRED_COLUMNS = {
    "job_sightings": ("job_id", "job_uid", "job_title", "employer_name"),
    "skill_lookup": ("skill_name", "skill_category", "match_text"),
    "dim_employer": ("employer_sk", "employer_name"),
    "dim_location": ("location_sk", *LOCATION_COLUMNS),
    "dim_skills": ("skill_sk", "skill_name", "skill_category"),
    "skill_bridge": (POSTING_KEY, "skill_sk"),
    "snapshot_fact": ("fct_job_postings_sk", POSTING_KEY, "employer_sk", "location_sk"),
}
UNIQUE_COLUMNS = {
    "dim_employer": ("employer_sk", "employer_name"),
    "dim_location": ("location_sk",),
    "dim_skills": ("skill_sk", "skill_name"),
    "snapshot_fact": ("fct_job_postings_sk",),
}
UNIQUE_COMBINATIONS = {
    "skill_lookup": ("skill_name", "match_text"),
    "skill_bridge": (POSTING_KEY, "skill_sk"),
    "snapshot_fact": (POSTING_KEY, "scraped_at"),
}
FOREIGN_KEYS = (
    ("skill_bridge", "skill_sk", "dim_skills"),
    ("snapshot_fact", "employer_sk", "dim_employer"),
    ("snapshot_fact", "location_sk", "dim_location"),
)


def incomplete_sightings(sightings: DataFrame) -> DataFrame:
    """Return the full rows of sightings with null required fields, listing those fields in `null_columns`."""
    not_null_rules = {
        column: not_null(column) for column in REQUIRED_COLUMNS["job_sightings"]
    }
    incomplete_df = with_violated_rules(sightings, not_null_rules, "null_columns")
    return incomplete_df.withColumn("null_columns", array_join("null_columns", ","))


def warehouse_checks(
    warehouse: Warehouse, sightings: DataFrame, taxonomy: DataFrame
) -> list[Checks]:
    """Return the checks for a built warehouse and its inputs. Most are named `kind:table:column`."""
    history = warehouse.history.read()
    tables = {"job_sightings": sightings, "skill_lookup": taxonomy}
    tables |= {name: warehouse.mart(name).read() for name in MARTS}
    return [
        check(
            "location_coverage",
            dimension_coverage(
                history, tables["dim_location"], LOCATION_COLUMNS, trim=False
            ),
        ),
        check(
            "fact_row_count",
            grain_row_count(
                history, [POSTING_KEY, "scraped_at"], tables["snapshot_fact"]
            ),
        ),
        check(
            "uid_collisions", key_collision_guard(history, "job_uid", "employer_name")
        ),
        constraint_checks(
            tables, REQUIRED_COLUMNS, UNIQUE_COLUMNS, UNIQUE_COMBINATIONS, FOREIGN_KEYS
        ),
    ]
