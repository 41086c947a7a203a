"""Skill demand reports. `skill_sets` always contains the posting key and a sorted `skills` array."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    size,
    struct,
    trunc,
    try_element_at,
    when,
)

from hiremart.functions.arithmetic import or_zero, percentage
from hiremart.functions.columns import array_literal
from hiremart.functions.keys import normalize_label
from hiremart.functions.text import has_text
from hiremart.operators.itemsets import cooccurrence, frequent_itemsets
from hiremart.operators.ranking import top_per_group
from hiremart.operators.reshape import pivot
from hiremart.operators.unions import union_all
from hiremart.plans.history import POSTING_KEY
from hiremart.plans.roles import OTHER_ROLE
from hiremart.plans.skills import SkillRules, ExclusionScope, distinct_descriptions
from hiremart.reports.activity import lifetimes
from hiremart.reports.trends import change_since

DEMAND_COLUMNS = {
    "Data Engineer": "data_engineer",
    "Analytics Engineer": "analytics_engineer",
    "BI Engineer": "bi_engineer",
}


def explode_skills_with_total(postings: DataFrame, skill_sets: DataFrame) -> DataFrame:
    """Explode each row into one row per skill of its posting, plus a total row with a null `skill_name`.

    A single aggregation then yields both per-skill metrics and a baseline that includes postings without skills.
    """
    return _explode_with_total_row(postings.join(skill_sets, POSTING_KEY, "left"))


def group_total(metric_col: str, group_col: str) -> Column:
    """Return `metric_col` from the group's total row (null `skill_name`). Window size is bounded by the taxonomy."""
    return F.max(when(col("skill_name").isNull(), col(metric_col))).over(
        Window.partitionBy(group_col)
    )


def skill_share(traits: DataFrame) -> DataFrame:
    """Return the posting count per skill and tracked role, with the role's total and the resulting percentage.

    `traits` is the output of `Postings.traits`. The sets collected per posting are bounded by the roles and taxonomy.
    """
    postings = traits.groupBy(POSTING_KEY).agg(
        array_remove(collect_set("job_role"), OTHER_ROLE).alias("roles"),
        collect_set(when(has_text("skill_name"), col("skill_name"))).alias("skills"),
    )
    exploded = _explode_with_total_row(
        postings.select(explode("roles").alias("job_role"), "skills")
    )
    counts = exploded.groupBy("job_role", "skill_name").agg(
        count("*").alias("skill_postings")
    )
    return _with_total_postings(counts, "job_role").select(
        "skill_name",
        "job_role",
        col("skill_postings").alias("jobs_pr_skill"),
        col("all_postings").alias("jobs_pr_title"),
        percentage("skill_postings", "all_postings")
        .cast("double")
        .alias("skill_percentage"),
    )


def skill_demand_by_role(shares: DataFrame) -> DataFrame:
    """Pivot the `skill_share` percentages to one column per role, sorted by demand descending."""
    pivoted = pivot(
        shares,
        ["skill_name"],
        "job_role",
        DEMAND_COLUMNS,
        then_value=col("skill_percentage"),
    )
    return pivoted.toDF("skill", *DEMAND_COLUMNS.values()).orderBy(
        *map(desc, DEMAND_COLUMNS.values()), "skill"
    )


def top_skills_by_employer(
    scrapes: DataFrame, skill_sets: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` skills for each employer, ranked by posting count."""
    normalized = scrapes.withColumn("employer_name", normalize_label("employer_name"))
    counts = _count_postings_by_skill(normalized, "employer_name", skill_sets)
    top_skills = top_per_group(
        counts, ["employer_name"], [desc("skill_postings"), "skill_name"], top_n
    )
    return top_skills.select(
        "employer_name",
        "position",
        "skill_name",
        "skill_postings",
        col("all_postings").alias("employer_postings"),
    )


def skill_demand_trend(
    scrapes: DataFrame, skill_sets: DataFrame, skill_names: Sequence[str]
) -> DataFrame:
    """Return the monthly share of new postings that mention each skill, and its month-over-month change."""
    new_postings = lifetimes(scrapes).select(
        POSTING_KEY, trunc("first_day", "month").alias("month_start")
    )
    skill = col("skill_name")
    postings = col("skill_postings")
    monthly = (
        _counts(new_postings, "month_start", skill_sets)
        .groupBy("month_start")
        .agg(
            F.max(postings).alias("month_postings"),
            map_from_entries(
                collect_list(when(skill.isNotNull(), struct(skill, postings)))
            ).alias("by_skill"),
        )
    )
    skill_months = monthly.withColumn(
        "skill_name", explode(array_literal(skill_names, "string"))
    ).select(
        skill,
        "month_start",
        or_zero(try_element_at("by_skill", skill)).alias("skill_postings"),
        "month_postings",
    )
    share = percentage(postings, "month_postings")
    return skill_months.withColumns(
        {
            "skill_percentage": share.cast("double"),
            "change_points": change_since(
                share, "skill_name", "month_start", add_months("month_start", -1)
            ),
        }
    )


def skill_cooccurrence(
    scrapes: DataFrame, skill_sets: DataFrame, skill_names: Sequence[str]
) -> DataFrame:
    """Return co-occurring skill pairs with their `lift`: observed frequency over that expected under independence."""
    matrix = cooccurrence(skill_sets, "skills", skill_names).toDF(
        "skill_a", "skill_b", "postings_both"
    )
    # The maximum of each matrix row or column is on the diagonal and equals that skill's total posting count.
    marginals = {
        f"postings_{side}": F.max("postings_both").over(
            Window.partitionBy(f"skill_{side}")
        )
        for side in "ab"
    }
    total_postings = scrapes.select(count_distinct(POSTING_KEY)).scalar()
    count_both, count_a, count_b = (
        col(f"postings_{suffix}").cast("double") for suffix in ("both", "a", "b")
    )
    lift = count_both * total_postings / (count_a * count_b)
    return (
        matrix.withColumns(marginals)
        .filter(col("skill_a") < col("skill_b"))
        .withColumn("lift", lift)
    )


def frequent_skill_sets(
    scrapes: DataFrame, skill_sets: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Return every itemset of two or more skills that appears in at least `min_support` of all postings."""
    total_postings = scrapes.select(count_distinct(POSTING_KEY)).first()[0]
    itemsets = frequent_itemsets(
        skill_sets, "skills", math.ceil(min_support * total_postings)
    ).toDF("skills", "postings")
    return itemsets.filter(size("skills") > 1).select(
        "skills",
        size("skills").alias("set_size"),
        "postings",
        (col("postings") / total_postings).alias("support"),
    )


def exclusion_audit(history: DataFrame, rules: SkillRules) -> DataFrame:
    """For each skill, count the postings matched by each match type and those retained under each exclusion scope."""
    conditions = {
        "standard_hits": col("ignore_case"),
        "contextual_hits": ~col("ignore_case"),
        "any_hits": lit(True),
        "kept_whole": ~col("vetoed_whole"),
        "kept_contains": ~col("vetoed_anywhere"),
    }
    hits = rules.hits(distinct_descriptions(history))
    for scope in ExclusionScope:
        hits = rules.with_veto(hits, f"vetoed_{scope.value}", scope)
    postings = hits.groupBy("skill_name", POSTING_KEY).agg(
        *(bool_or(flag).alias(n) for n, flag in conditions.items())
    )
    all_skills = union_all([postings, rules.taxonomy.select("skill_name")]).filter(
        has_text("skill_name")
    )
    return all_skills.groupBy("skill_name").agg(
        *(count_if(name).alias(name) for name in conditions)
    )


def _explode_with_total_row(postings: DataFrame) -> DataFrame:
    skills_with_total = concat(coalesce("skills", array()), array(lit(None)))
    return postings.withColumn("skill_name", explode(skills_with_total)).drop("skills")


def _counts(postings: DataFrame, group_col: str, skill_sets: DataFrame) -> DataFrame:
    exploded = explode_skills_with_total(postings, skill_sets)
    return exploded.groupBy(group_col, "skill_name").agg(
        count("*").alias("skill_postings")
    )


def _count_postings_by_skill(
    df: DataFrame, group_col: str, skill_sets: DataFrame
) -> DataFrame:
    """Compute `skill_postings` and `all_postings` per group and skill, deduplicating scrapes before the join."""
    return _with_total_postings(
        _counts(df.select(POSTING_KEY, group_col).distinct(), group_col, skill_sets),
        group_col,
    )


def _with_total_postings(counts: DataFrame, group_col: str) -> DataFrame:
    return counts.withColumn(
        "all_postings", group_total("skill_postings", group_col)
    ).filter(col("skill_name").isNotNull())
