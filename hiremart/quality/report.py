"""Run multiple data quality checks as one Spark job and evaluate the results against thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, explode, lit, when

from hiremart.functions.columns import array_literal
from hiremart.operators.unions import union_all
from hiremart.quality.rules import explode_violations


class QualityError(Exception):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class Checks:
    """One or more named checks, with rows of `check_name` and `failures` that sum to each check's failure count."""

    names: Sequence[str]
    findings: DataFrame


@dataclass(frozen=True)
class Tolerance:
    """Failure count thresholds above which a check reports a warning or an error."""

    warn_above: float = 0
    error_above: float = 0


def check(
    name: str, violations_df: DataFrame, failures: Column | None = None
) -> Checks:
    """Build a check that counts one failure per row of `violations_df`, or sums `failures` if given."""
    failure_count = lit(1) if failures is None else failures
    return Checks(
        [name],
        violations_df.select(
            lit(name).alias("check_name"), failure_count.cast("long").alias("failures")
        ),
    )


def row_checks(df: DataFrame, rules: Mapping[str, Column]) -> Checks:
    """Build one check per named rule, counting the violating rows for all rules in a single scan."""
    violations_df = explode_violations(df, rules, "check_name")
    return Checks(
        list(rules),
        violations_df.select("check_name", lit(1).cast("long").alias("failures")),
    )


def quality_report(
    checks: Sequence[Checks], tolerances: Mapping[str, Tolerance] | None = None
) -> DataFrame:
    """Return one row per check with `check_name`, `failures`, `should_warn` and `should_error`.

    A failing check does not stop the others from running.
    """
    check_names = [name for group in checks for name in group.names]
    if len(set(check_names)) < len(check_names):
        raise ValueError("Checks need distinct names.")
    if unknown_checks := set(tolerances or {}) - set(check_names):
        raise ValueError(
            f"There are tolerances for unknown checks: {sorted(unknown_checks)}"
        )
    zero_counts = (
        checks[0]
        .findings.sparkSession.range(1, numPartitions=1)
        .select(
            explode(array_literal(check_names, "string")).alias("check_name"),
            lit(0).cast("long").alias("failures"),
        )
    )
    findings = union_all([zero_counts, *(group.findings for group in checks)])
    warn_above = error_above = lit(0)
    for name, tolerance in (tolerances or {}).items():
        warn_above = when(col("check_name") == name, tolerance.warn_above).otherwise(
            warn_above
        )
        error_above = when(col("check_name") == name, tolerance.error_above).otherwise(
            error_above
        )
    failure_counts = findings.groupBy("check_name").agg(
        F.sum("failures").alias("failures")
    )
    failures = col("failures")
    return failure_counts.withColumns(
        {"should_warn": failures > warn_above, "should_error": failures > error_above}
    )


def failed_checks(report_df: DataFrame) -> list[str]:
    """Return the sorted names of checks above their error threshold. An empty list means the data passes."""
    return (
        report_df.filter("should_error")
        .agg(array_sort(collect_list("check_name")))
        .first()[0]
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise a `QualityError` with a sample row if there are any violations."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise QualityError(f"{message}: {sample_row.asDict()}")
