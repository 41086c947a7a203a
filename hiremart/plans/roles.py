"""Classify job titles into the roles tracked by reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from hiremart.functions.columns import ColumnOrName

# Lowercase title substrings for each role. Order matters: the first matching role is used.
ROLE_PHRASES = {
    "Analytics Engineer": ("analytics engineer",),
    "Data Engineer": ("data engineer", "data & ai engineer"),
    "BI Engineer": ("business intelligence engineer", "bi engineer"),
}
OTHER_ROLE = "Other"


def classify_role(
    title: ColumnOrName = "job_title",
    rules: Mapping[str, Sequence[str]] = ROLE_PHRASES,
    default: str = OTHER_ROLE,
) -> Column:
    """Return the first role with a phrase in the lowercased title, or `default` for null or unmatched titles."""
    lowercase_title = lower(title)
    matches = [
        when(lowercase_title.contains(phrase), role)
        for role, phrases in rules.items()
        for phrase in phrases
    ]
    return coalesce(*matches, lit(default))


def with_role(df: DataFrame) -> DataFrame:
    """Add `job_role` based on each row's title. A posting whose title changed can have multiple roles."""
    return df.withColumn("job_role", classify_role())


def filter_tracked_roles(df: DataFrame) -> DataFrame:
    """Add `job_role` and keep only the rows with a tracked role."""
    return with_role(df).filter(col("job_role") != OTHER_ROLE)
