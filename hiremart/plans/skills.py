"""Tag job descriptions with skills from a manually maintained taxonomy."""

import logging
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    format_string,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    sort_array,
    try_reflect,
    when,
)

from hiremart.functions.text import has_text
from hiremart.operators.bounded import collect_bounded, collect_if_within_limit
from hiremart.operators.joins import join_null_safe
from hiremart.operators.matching import (
    MAX_LITERAL_PATTERNS,
    match_patterns,
    match_phrases,
)
from hiremart.operators.unions import union_all
from hiremart.plans.history import POSTING_KEY

MAX_SKILLS = 100_000

log = logging.getLogger(__name__)


class ExclusionScope(Enum):
    """Whether an exclusion regex must match the whole description or any part of it to exclude a skill."""

    WHOLE = "whole"
    ANYWHERE = "anywhere"

    def pattern(self, regex: Column) -> Column:
        """Build the Spark search pattern for this scope: case-sensitive, with dots matching line breaks."""
        if self is ExclusionScope.WHOLE:
            return format_string(r"(?s)\A(?:%s)\z", regex)
        # Strip a leading '.*': it is redundant in a search and makes failed matches take quadratic time.
        return concat(lit("(?s)"), regexp_replace(regex, r"\A\.\*\??(?![+?{*])", ""))


@dataclass(frozen=True)
class SkillRules:
    """One version of the tagging rules: phrases from `skill_lookup` and exclusions from `skill_exclusions`.

    Phrases are matched literally, or as regular expressions if `regex` is true.
    """

    taxonomy: DataFrame
    exclusions: DataFrame
    regex: bool = False

    def phrases(self) -> DataFrame:
        """Return the phrases to match, each with an `ignore_case` flag.

        'standard' phrases ignore case. 'contextual' phrases, used for skill names that are also common words,
        are case-sensitive.
        """
        return self.taxonomy.filter(
            col("match_type").isin("standard", "contextual")
        ).select(
            "skill_name",
            col("match_text").alias("phrase"),
            (col("match_type") == "standard").alias("ignore_case"),
        )

    def hits(self, df: DataFrame, keep_all: bool = False) -> DataFrame:
        """Return each row once per phrase found in its `job_description`, before applying exclusions."""
        match_fn = match_patterns if self.regex else match_phrases
        return match_fn(df, "job_description", self.phrases(), keep_all=keep_all)

    def tag(
        self,
        df: DataFrame,
        scope: ExclusionScope = ExclusionScope.WHOLE,
        keep_all: bool = False,
    ) -> DataFrame:
        """Return non-excluded matches, with `skill_name` in place of the description. May contain duplicates.

        With `keep_all`, every input row also appears once with a null skill.
        """
        flagged = self.with_veto(self.hits(df, keep_all), "_vetoed", scope)
        return flagged.filter(~col("_vetoed")).drop(
            "job_description", "phrase", "ignore_case", "_vetoed"
        )

    def with_veto(
        self,
        matches: DataFrame,
        flag_col: str,
        scope: ExclusionScope = ExclusionScope.WHOLE,
    ) -> DataFrame:
        """Add the boolean column `flag_col`, indicating whether an exclusion applies to each match.

        Small exclusion sets are inlined as literals so that each regex is compiled once. Larger sets are
        joined on skill name.
        """
        description = col("job_description")
        if self._few_vetoes is not None:
            excluded = when(lit(False), False)
            for rule in self._few_vetoes:
                applies = (col("skill_name") == rule.skill_name) & description.rlike(
                    rule[scope.value]
                )
                excluded = excluded.when(applies, True)
            return matches.withColumn(flag_col, excluded.otherwise(False))
        lookup = (
            self._vetoes()
            .filter("is_valid")
            .groupBy("skill_name")
            .agg(collect_set(scope.value).alias("_vetoes"))
        )
        excluded = exists(
            "_vetoes", lambda pattern: regexp_like(description, pattern)
        ).eqNullSafe(True)
        return (
            join_null_safe(matches, lookup, ["skill_name"], "left")
            .withColumn(flag_col, excluded)
            .drop("_vetoes")
        )

    def _vetoes(self) -> DataFrame:
        """Return exclusions with a pattern per scope and an `is_valid` flag, checked by compiling them on the JVM."""
        all_rules = self.exclusions.select("skill_name", "exclusion_regex")
        complete_rules = all_rules.filter(
            col("skill_name").isNotNull() & has_text("exclusion_regex")
        )
        patterns = {
            scope.value: scope.pattern(col("exclusion_regex"))
            for scope in ExclusionScope
        }
        compile_results = [
            try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
            for pattern in (col("exclusion_regex"), *patterns.values())
        ]
        return complete_rules.withColumns(
            {**patterns, "is_valid": concat(*compile_results).isNotNull()}
        )

    @cached_property
    def _few_vetoes(self) -> list[Row] | None:
        rules = collect_if_within_limit(self._vetoes(), MAX_LITERAL_PATTERNS)
        rules_to_check = (
            self._vetoes().filter(~col("is_valid")).take(MAX_LITERAL_PATTERNS)
            if rules is None
            else rules
        )
        if invalid_patterns := {
            rule.exclusion_regex for rule in rules_to_check if not rule.is_valid
        }:
            log.warning(
                "Ignoring vetoes that aren't valid regular expressions, such as %s",
                sorted(invalid_patterns),
            )
        return rules and sorted({rule for rule in rules if rule.is_valid})


def distinct_descriptions(history: DataFrame) -> DataFrame:
    """Deduplicate descriptions per posting. Most scrapes repeat the same text, which only needs searching once."""
    return history.select(POSTING_KEY, "job_description").distinct()


def skill_names(taxonomy: DataFrame) -> list[str]:
    """Return the sorted, distinct names in the skill dimension."""
    skills = taxonomy.filter(has_text("skill_name")).select("skill_name").distinct()
    return sorted(name for (name,) in collect_bounded(skills, MAX_SKILLS, "skills"))


def skill_sets(tags: DataFrame) -> DataFrame:
    """Collect each posting's distinct, non-blank skill names into a sorted `skills` array.

    Postings without skills are omitted. The array size is bounded by the size of the taxonomy.
    """
    valid_tags = tags.filter(has_text("skill_name"))
    return valid_tags.groupBy(POSTING_KEY).agg(
        sort_array(collect_set("skill_name")).alias("skills")
    )


def tag_case_insensitive(history: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count the distinct matching `phrases` per posting and skill, ignoring case, match types and exclusions."""
    phrases = taxonomy.select(
        "skill_name",
        lower("match_text").alias("phrase"),
        lit(True).alias("ignore_case"),
    )
    matches = match_phrases(distinct_descriptions(history), "job_description", phrases)
    return matches.groupBy(POSTING_KEY, "skill_name").agg(
        count_distinct("phrase").alias("phrases")
    )


def compare_rule_versions(
    history: DataFrame, old: SkillRules, new: SkillRules
) -> DataFrame:
    """Return each posting and skill matched by either rule version, flagged `in_old` and `in_new` after exclusions.

    Descriptions are scanned in a single pass, and phrases shared by both versions are matched only once.
    """
    if old.regex or new.regex:
        raise ValueError("Only editions of literal phrases can be compared.")
    versions = {"in_old": old, "in_new": new}
    all_phrases = union_all(
        rules.phrases().withColumn(flag, lit(True)) for flag, rules in versions.items()
    )
    phrases = all_phrases.groupBy(*old.phrases().columns).agg(
        *((count(flag) > 0).alias(flag) for flag in versions)
    )
    matches = match_phrases(distinct_descriptions(history), "job_description", phrases)
    for flag, rules in versions.items():
        matches = rules.with_veto(matches, f"vetoed_{flag}")
    return matches.groupBy(POSTING_KEY, "skill_name").agg(
        *(bool_or(col(flag) & ~col(f"vetoed_{flag}")).alias(flag) for flag in versions)
    )


def combine_exclusions(exclusions: DataFrame) -> DataFrame:
    """Combine each skill's non-blank exclusion patterns into one sorted regex alternation, and count them."""
    patterns = sort_array(collect_list("exclusion_regex"))
    alternation = concat(lit("("), array_join(patterns, ")|("), lit(")"))
    return (
        exclusions.filter(has_text("exclusion_regex"))
        .groupBy("skill_name")
        .agg(
            alternation.alias("combined_exclusion_regex"), count("*").alias("patterns")
        )
    )
