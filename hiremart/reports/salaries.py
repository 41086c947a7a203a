"""Annual salary reports based on the latest record for each posting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile_approx, when

from hiremart.functions.arithmetic import width_bucket
from hiremart.functions.keys import normalize_label
from hiremart.operators.medians import exact_summary
from hiremart.plans.roles import filter_tracked_roles, with_role
from hiremart.reports.skills import group_total, explode_skills_with_total

PAY_COLUMNS = ("min_salary", "max_salary", "salary_period")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def yearly_pay() -> Column:
    """Return the salary range midpoint, or null unless the range is annual and has both bounds. Outliers are kept."""
    midpoint = (col("min_salary").cast("double") + col("max_salary").cast("double")) / 2
    return when(col("salary_period") == "YEAR", midpoint)


def salary_histogram(
    latest: DataFrame, low: int = 40_000, high: int = 240_000, buckets: int = 20
) -> DataFrame:
    """Count postings per role and equal-width salary bucket, plus underflow (< `low`) and overflow (>= `high`)."""
    bucket = width_bucket("pay", low, high, buckets).alias("bucket")
    return (
        with_role(_with_known_pay(latest))
        .groupBy("job_role", bucket)
        .agg(count("*").alias("postings"))
    )


def salary_quantiles(latest: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return approximate p10, p50 and p90 salaries per role and state, with relative rank error <= 1/`accuracy`."""
    grouped = with_role(_with_known_pay(latest)).groupBy(
        "job_role", normalize_label("job_state").alias("job_state")
    )
    quantiles = percentile_approx("pay", list(QUANTILES.values()), accuracy)
    return grouped.agg(
        count("*").alias("postings"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def salary_by_role_and_skill(latest: DataFrame, skill_sets: DataFrame) -> DataFrame:
    """Return the exact median salary per tracked role and skill, compared with the role's overall median."""
    exploded = explode_skills_with_total(
        filter_tracked_roles(_with_known_pay(latest)), skill_sets
    )
    medians = exact_summary(exploded, ["job_role", "skill_name"], "pay").select(
        "job_role",
        "skill_name",
        col("count").alias("postings"),
        col("median").alias("median_pay"),
        group_total("median", "job_role").alias("role_median_pay"),
    )
    difference = col("median_pay") - col("role_median_pay")
    return medians.filter(col("skill_name").isNotNull()).withColumn(
        "pay_difference", difference
    )


def _with_known_pay(latest: DataFrame) -> DataFrame:
    return latest.withColumn("pay", yearly_pay()).filter(col("pay").isNotNull())
