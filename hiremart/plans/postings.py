"""Posting data for reports and models, read from a built warehouse or derived directly from sightings."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hiremart.operators.unions import union_all
from hiremart.plans.history import (
    GRAIN,
    HISTORY_COLUMNS,
    POSTING_KEY,
    as_scrapes,
    latest_state,
    deduplicate_scrapes,
)
from hiremart.plans.roles import with_role
from hiremart.plans.skills import (
    SkillRules,
    distinct_descriptions,
    skill_names,
    skill_sets,
)
from hiremart.plans.warehouse import RULE_TABLES, Warehouse
from hiremart.sources.inputs import read_input


class Postings(ABC):
    """Interface for reading the history and skill tags of all postings."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    @abstractmethod
    def history(self, *columns: str) -> DataFrame:
        """Return the history's posting key, grain and requested columns, or all columns if none are given."""

    @abstractmethod
    def tags(self) -> DataFrame:
        """Return pairs of posting key and `skill_name`, which may contain duplicates."""

    @abstractmethod
    def traits(self) -> DataFrame:
        """Return all roles and skills as rows of posting key, nullable `job_role` and nullable `skill_name`."""

    @abstractmethod
    def skill_names(self) -> list[str]:
        """Return the sorted names of all known skills."""

    def scrapes(self) -> DataFrame:
        """Return the history's posting key and grain. Skips the cost of deduplication, so rows may repeat."""
        return self._rows.select(POSTING_KEY, *GRAIN)

    def latest(self, *columns: str) -> DataFrame:
        """Return the latest row of `history(*columns)` for each posting."""
        return latest_state(self._rows, _include_key_columns(columns))

    def skill_sets(self) -> DataFrame:
        """Return a sorted `skills` array for each posting with at least one skill."""
        return skill_sets(self.tags())


class DerivedPostings(Postings):
    """Postings derived on the fly from the input tables in a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(as_scrapes(read_input(spark, data_dir, "job_sightings")))
        self._data_dir = data_dir

    @cached_property
    def _rules(self) -> SkillRules:
        return read_rules(self._rows.sparkSession, self._data_dir)

    def history(self, *columns: str) -> DataFrame:
        return deduplicate_scrapes(self._rows, _include_key_columns(columns))

    def tags(self) -> DataFrame:
        return self._rules.tag(distinct_descriptions(self.history("job_description")))

    def traits(self) -> DataFrame:
        postings = with_role(self.history("job_title", "job_description"))
        return self._rules.tag(
            postings.select(POSTING_KEY, "job_role", "job_description").distinct(),
            keep_all=True,
        )

    def skill_names(self) -> list[str]:
        return skill_names(self._rules.taxonomy)


class StoredPostings(Postings):
    """Postings read from the history and the marts of a built warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.history.read())
        self._warehouse = warehouse

    def history(self, *columns: str) -> DataFrame:
        return self._rows.select(*_include_key_columns(columns))

    def tags(self) -> DataFrame:
        return (
            self._warehouse.mart("skill_bridge")
            .read()
            .join(self._warehouse.mart("dim_skills").read(), "skill_sk")
        )

    def traits(self) -> DataFrame:
        roles = with_role(self._warehouse.mart("snapshot_fact").read()).select(
            POSTING_KEY, "job_role"
        )
        return union_all([roles, self.tags().select(POSTING_KEY, "skill_name")])

    def skill_names(self) -> list[str]:
        return skill_names(self._warehouse.mart("dim_skills").read())


def read_postings(spark: SparkSession, folder: str) -> Postings:
    """Read postings from `folder`, which contains either a built warehouse or the input tables."""
    warehouse = Warehouse(spark, folder)
    return (
        StoredPostings(warehouse)
        if warehouse.history.exists()
        else DerivedPostings(spark, folder)
    )


def read_rules(spark: SparkSession, folder: str) -> SkillRules:
    """Read skill rules from the warehouse in `folder`, falling back to the input tables."""
    rule_tables = [Warehouse(spark, folder).rules(name) for name in RULE_TABLES]
    if any(table.exists() for table in rule_tables):
        return SkillRules(*(table.read() for table in rule_tables))
    return SkillRules(*(read_input(spark, folder, name) for name in RULE_TABLES))


def _include_key_columns(columns: tuple[str, ...]) -> list[str]:
    return [
        name
        for name in HISTORY_COLUMNS
        if not columns or name in (POSTING_KEY, *GRAIN, *columns)
    ]
