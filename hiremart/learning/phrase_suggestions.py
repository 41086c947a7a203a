"""Suggest additions to the skill taxonomy for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    left,
    lit,
    lower,
    mode,
    posexplode,
    regexp_replace,
    right,
    sequence,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from hiremart.functions.text import has_text, strip_accents, distinct_words
from hiremart.operators.joins import join_null_safe, without_keys
from hiremart.operators.ranking import deduplicate
from hiremart.operators.spreading import repartition_if_small
from hiremart.operators.unions import union_all
from hiremart.scratch import materialize

# Words that introduce or end a list and are never part of a list item.
STOP_WORDS = (
    "a an are as at equivalent etc for from in including is like of on other preferred required should similar such"
    " that the to using we will with you"
).split()

_CLAUSE_DELIMITER = (
    rf"[\r\n\t():;•]|[.!?](?!\S)|(?<!\S)(?:[-*]|{'|'.join(STOP_WORDS)})(?![^\s.,])"
)
_ITEM_DELIMITER = r" (?:and|or) |[,/]"


def suggest_phrases(
    observations: DataFrame,
    taxonomy: DataFrame,
    min_descriptions: int = 3,
    min_cooccurrence: float = 0.5,
    max_tool_words: int | None = 3,
    min_stem: int = 4,
    max_affix: int | None = 8,
) -> DataFrame:
    """Return lowercase phrases missing from the taxonomy, best candidates first.

    The `kind` column is one of:

    - 'new_tool': listed alongside known skills; `related_skill` is the most frequent adjacent skill;
    - 'spelling': a known phrase with different spacing, punctuation or accents;
    - 'look_alike': a word that starts or ends with a known phrase, but is not necessarily a synonym.

    `descriptions` counts the distinct supporting descriptions, so duplicate postings do not inflate it. `score` is
    at most 1. For a new tool, it is the fraction of those descriptions in which the phrase is adjacent to a known
    skill. Otherwise, it is the fraction of the phrase covered by the known phrase.

    The remaining arguments set the thresholds for each kind. A new tool needs a score of at least `min_cooccurrence`
    and at most `max_tool_words` words, since longer items are usually clauses. A look-alike adds at most `max_affix`
    characters to a known phrase of at least `min_stem` characters, since shorter phrases match by chance. Pass None
    to disable either maximum. Spelling variants have no length limit.
    """
    texts = repartition_if_small(observations.select("job_description").distinct())
    known = materialize(_extract_known_phrases(taxonomy))
    list_candidates = _suggest_from_lists(
        texts, known, min_cooccurrence, max_tool_words
    )
    candidates = union_all(
        [list_candidates, _find_affix_variants(texts, known, min_stem, max_affix)]
    )
    frequent = candidates.filter(col("descriptions") >= min_descriptions)
    sort_keys = [col("kind") == "look_alike", desc(col("descriptions") * col("score"))]
    return deduplicate(frequent, ["phrase"], [*sort_keys, "related_skill"]).orderBy(
        *sort_keys, "phrase"
    )


def _extract_known_phrases(taxonomy: DataFrame) -> DataFrame:
    """Split match texts and skill names the same way as descriptions, and return each `phrase` with its `skill`."""
    texts = taxonomy.select(
        "skill_name", explode(array("match_text", "skill_name")).alias("text")
    )
    phrases = _split_clause_items(texts, "text").select(
        "skill_name", explode("items").alias("phrase")
    )
    return phrases.groupBy("phrase").agg(
        F.min(when(has_text("skill_name"), col("skill_name"))).alias("skill")
    )


def _split_clause_items(df: DataFrame, text_col: str) -> DataFrame:
    """Explode the text into one row per clause and split each clause into lowercase `items`."""
    clauses = df.withColumn(
        text_col, explode(split(lower(text_col), _CLAUSE_DELIMITER))
    )
    items = transform(split(text_col, _ITEM_DELIMITER), lambda item: trim(item))
    return clauses.withColumn("items", array_remove(items, "")).drop(text_col)


def _find_unknown_items(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Return one row per text and unknown list item (`phrase`), with an adjacent skill, if any, as `neighbour`."""
    lists = _split_clause_items(
        texts.withColumn("text_id", xxhash64("job_description")), "job_description"
    )
    exploded = lists.select(
        "*", posexplode(when(F.size("items") > 1, col("items"))).alias("at", "phrase")
    )
    mentions = without_keys(exploded, known, ["phrase"])
    for side, offset in (("before", -1), ("after", 1)):
        adjacent = mentions.withColumn("item", get("items", col("at") + offset))
        mentions = join_null_safe(adjacent, known.toDF("item", side), ["item"], "left")
    return mentions.groupBy("phrase", "text_id").agg(
        F.min(coalesce("before", "after")).alias("neighbour")
    )


def _suggest_from_lists(
    texts: DataFrame, known: DataFrame, min_cooccurrence: float, max_words: int | None
) -> DataFrame:
    """Find new tools and spelling variants among the unknown list items.

    Individual words of known phrases are excluded, since a line break can split them from the rest of the phrase.
    """
    items = (
        _find_unknown_items(texts, known)
        .groupBy("phrase")
        .agg(
            count("*").alias("descriptions"),
            (count("neighbour") / count("*")).alias("company"),
            mode("neighbour", deterministic=True).alias("neighbour"),
        )
    )
    known_words = known.select(explode(split("phrase", " ")).alias("phrase"))
    spellings = known.groupBy(_normalize_phrase("phrase").alias("letters")).agg(
        F.min("skill").alias("skill")
    )
    candidates = without_keys(items, known_words, ["phrase"]).withColumn(
        "letters", _normalize_phrase("phrase")
    )
    is_spelling = col("skill").isNotNull()
    is_tool = col("company") >= min_cooccurrence
    if max_words is not None:
        is_tool &= F.size(split("phrase", " +")) <= max_words
    is_truncated = col("phrase").endswith("…")
    suggestions = candidates.join(spellings, "letters", "left").filter(
        (is_spelling | is_tool) & ~is_truncated
    )
    return suggestions.select(
        "phrase",
        when(is_spelling, "spelling").otherwise("new_tool").alias("kind"),
        coalesce("skill", "neighbour").alias("related_skill"),
        "descriptions",
        when(is_spelling, 1.0).otherwise(col("company")).alias("score"),
    )


def _find_affix_variants(
    texts: DataFrame, known: DataFrame, min_stem: int, max_affix: int | None
) -> DataFrame:
    """Find unknown words that consist of a known phrase plus a prefix or suffix."""
    length = F.length("phrase")
    mentions = texts.select(
        explode(distinct_words("job_description")).alias("phrase")
    ).filter(length > min_stem)
    vocabulary = without_keys(
        mentions.groupBy("phrase").agg(count("*").alias("descriptions")),
        known,
        ["phrase"],
    )
    min_size = (
        lit(min_stem)
        if max_affix is None
        else greatest(length - max_affix, lit(min_stem))
    )
    max_size = least(length - 1, lit(known.select(F.max(length)).first()[0] or 0))
    sizes = when(min_size <= max_size, sequence(min_size, max_size))
    stems = flatten(
        transform(
            sizes, lambda size: array(left("phrase", size), right("phrase", size))
        )
    )
    skills = known.dropna().toDF("core", "related_skill")
    matches = join_null_safe(
        vocabulary.withColumn("core", explode(stems)), skills, ["core"]
    )
    return matches.withColumns(
        {"kind": lit("look_alike"), "score": F.length("core") / length}
    ).drop("core")


def _normalize_phrase(phrase_col: str) -> Column:
    return regexp_replace(strip_accents(phrase_col), r"[^\p{L}\p{N}+#]", "")
