"""Entity resolution for employer names.

Names are merged only by explicit rules. Edit distance is deliberately not used: names that differ by one letter
usually belong to different employers. A shared prefix alone is not enough, nor is a shared job id, because agencies
repost other employers' jobs. Together, the two signals identify a division.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from hiremart.functions.keys import surrogate_key
from hiremart.functions.text import has_text, strip_accents
from hiremart.operators.components import connected_components
from hiremart.operators.joins import join_null_safe, with_group_aggregates, semi_join
from hiremart.scratch import materialize

LEGAL_FORMS = (
    "AB AG BV CO COMPANY CORP CORPORATION GMBH INC INCORPORATED KG LIMITED LLC LLP LP LTD NV PC PLC PTE PTY PVT SA"
    " SARL SAS SE SPA SRL"
).split()

# Generic words that denote a business unit and don't distinguish one employer from another.
DIVISION_WORDS = (
    "ADVISORS ADVISORY AMERICAS APAC EMEA ENTERPRISES EUROPE GLOBAL GROUP HOLDING HOLDINGS INTERNATIONAL OPERATIONS"
    " SERVICES UK US USA WORLDWIDE"
).split()

# Values that job boards use when the employer isn't named.
PLACEHOLDERS = ("", "ANONYMOUS", "CONFIDENTIAL", "N A", "UNDISCLOSED", "UNKNOWN")

# A longer name counts as a division of a known employer only if they share at least this many leading words.
MIN_SHARED_WORDS = 2

# Shorter descriptions can be boilerplate shared by unrelated employers, such as "See our website".
MIN_DESCRIPTION_LENGTH = 200


def resolve_names(sightings: DataFrame) -> DataFrame:
    """Return one row per raw `employer_name`, with its canonical `resolved_name` and `resolved_sk`.

    The canonical name is one of the employer's observed names. `difference` classifies how the raw name differs:
    'none', 'spelling', 'legal_form' or 'division'. A 'placeholder' identifies no employer and is never merged.
    """
    by_name = sightings.filter(col("employer_name").isNotNull()).groupBy(
        "employer_name"
    )
    names = materialize(
        by_name.agg(count("*").alias("sightings"))
        .withColumn("plain", _normalize_name(col("employer_name")))
        .withColumn("trading", _strip_suffixes("plain", LEGAL_FORMS))
        .withColumn("stem", _strip_suffixes("trading", [*LEGAL_FORMS, *DIVISION_WORDS]))
    )
    is_placeholder = col("stem").isin(*PLACEHOLDERS)
    match_key = when(is_placeholder, concat(lit("?"), "employer_name")).otherwise(
        coalesce("parent", "stem")
    )
    with_parents = join_null_safe(
        names,
        _find_parent_employers(names.filter(~is_placeholder), sightings),
        ["stem"],
        "left",
    )
    groups = with_group_aggregates(
        with_parents.withColumn("resolved_sk", surrogate_key(match_key)),
        ["resolved_sk"],
        {"main": (F.min, _name_sort_key()), "group_names": (F.sum, lit(1))},
        spread_by=["employer_name"],
    )
    difference = when(is_placeholder, "placeholder")
    for column, label in (
        ("employer_name", "none"),
        ("plain", "spelling"),
        ("trading", "legal_form"),
    ):
        difference = difference.when(col(column) == col("main")[column], label)
    return groups.select(
        "employer_name",
        col("main.employer_name").alias("resolved_name"),
        "resolved_sk",
        difference.otherwise("division").alias("difference"),
        "sightings",
        "group_names",
    )


def _name_sort_key() -> Column:
    """Return a sort key that prefers the shortest normalized name, then clean formatting, then the most sightings."""
    name = col("employer_name")
    is_poorly_formatted = name.rlike(r"\A\s|\s\z") | name.isin(upper(name), lower(name))
    return struct(
        length("plain"),
        is_poorly_formatted,
        -col("sightings"),
        name,
        "plain",
        "trading",
    )


def _normalize_name(name: Column) -> Column:
    """Uppercase the name, collapse whitespace and remove accents, punctuation, '.com' and a leading 'The'."""
    stripped = regexp_replace(strip_accents(upper(name)), r"\.COM\b|[.'’]", "")
    normalized = regexp_replace(
        replace(stripped, lit("&"), lit(" AND ")), r"[^\p{L}\p{M}\p{N}+]+", " "
    )
    return regexp_replace(trim(normalized), r"\ATHE ", "")


def _strip_suffixes(column: str, suffixes: list[str]) -> Column:
    """Remove any trailing sequence of `suffixes` from a name, always keeping the first word."""
    return regexp_replace(
        column, rf"(?: (?:AND )?(?:{'|'.join(suffixes)})(?!\S))++\z", ""
    )


def _find_parent_employers(names: DataFrame, sightings: DataFrame) -> DataFrame:
    """Map each division's `stem` to its `parent`: another stem that prefixes it and shares a job id or description.

    A prefix join generates the candidates. Nested divisions resolve to the shortest stem in the chain.
    """
    stems = names.select("stem").distinct()
    word_count = size(split("stem", " "))
    prefixes = stems.filter(word_count > MIN_SHARED_WORDS).select(
        "stem", explode(sequence(lit(MIN_SHARED_WORDS), word_count - 1)).alias("words")
    )
    candidates = prefixes.select(
        "stem", array_join(F.slice(split("stem", " "), 1, "words"), " ").alias("parent")
    )
    prefix_matches = join_null_safe(
        candidates, stems.toDF("parent"), ["parent"], "left_semi"
    )
    hashes = join_null_safe(
        _hash_job_ids_and_descriptions(sightings), names, ["employer_name"]
    ).select("stem", "trace")
    edges = semi_join(
        join_null_safe(prefix_matches, hashes, ["stem"]),
        hashes.toDF("parent", "trace"),
        ["parent", "trace"],
    )
    return connected_components(edges.select("stem", "parent")).toDF("stem", "parent")


def _hash_job_ids_and_descriptions(sightings: DataFrame) -> DataFrame:
    """Return the distinct job id and description hashes for each raw employer name."""
    job_id_hash = when(has_text("job_uid"), xxhash64(lit("job"), "job_uid"))
    description_hash = when(
        length(trim("job_description")) >= MIN_DESCRIPTION_LENGTH,
        xxhash64("job_description"),
    )
    return (
        sightings.select(
            "employer_name",
            explode(array(job_id_hash, description_hash)).alias("trace"),
        )
        .dropna()
        .distinct()
    )
