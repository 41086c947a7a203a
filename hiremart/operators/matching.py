"""Match a table of literal phrases or regular expressions against a text column."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    format_string,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_like,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from hiremart.operators.bounded import (
    MAX_BROADCAST_BYTES,
    collect_if_within_limit,
    fits_broadcast,
)
from hiremart.operators.joins import join_null_safe
from hiremart.operators.spreading import repartition_if_small
from hiremart.operators.unions import union_all

# Maximum number of regexes to inline as plan literals, each compiled once. Larger sets are joined in as data.
MAX_LITERAL_PATTERNS = 500

# The only non-ASCII characters whose lowercase form contains an ASCII letter: dotted I and the Kelvin sign.
_LOWER_TO_ASCII = "\u0130\u212a"

# Unicode noncharacters used as sentinels for where a phrase may start and end.
_MAY_START, _MAY_END = "\ufdd0", "\ufdd1"


def match_phrases(
    texts: DataFrame,
    text: str,
    phrases: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    keep_all: bool = False,
) -> DataFrame:
    """Join each text to the phrases that occur in it with no adjacent ASCII letter, digit or underscore.

    `phrases` needs the columns `phrase` and `ignore_case`; the result has the columns of both tables. Phrases
    are literal, may overlap, and never match if null or empty. With `keep_all`, every row of `texts` also appears
    once with a null phrase. `texts` may be a streaming DataFrame.

    To avoid a cross join, each text is tokenized once and joined to the phrases on their longest word (the
    anchor). Only those candidate pairs are checked for a full match.
    """
    valid_phrases = phrases.filter(col("phrase") != "")
    anchored = _with_anchor_word(valid_phrases)
    if keep_all:
        anchored = union_all([anchored, _single_row_frame(phrases, _anchor="")])
    content = coalesce(text, lit(""))
    lowercased = _with_lowercase_text(
        texts if texts.isStreaming else repartition_if_small(texts), content
    )
    anchors = explode(_extract_anchors(content)).alias("_anchor")
    if fits_broadcast(valid_phrases, max_broadcast_bytes):
        candidates = lowercased.select("*", anchors).join(
            broadcast(anchored), "_anchor"
        )
    elif texts.isStreaming:
        candidates = lowercased.select("*", anchors).join(anchored, "_anchor")
    else:
        # Shuffle tokens with a hash instead of the full text, and tokenize duplicate texts only once.
        hashed = lowercased.withColumn("_digest", sha2(text, 256))
        tokens = (
            hashed.select("_digest", text, "_folded", "_words_moved")
            .distinct()
            .select("_digest", anchors)
        )
        candidates = join_null_safe(
            hashed, join_null_safe(tokens, anchored, ["_anchor"]), ["_digest"]
        )
    search_text = when(col("ignore_case"), col("_folded")).otherwise(content)
    skip_verification = col("phrase").isNull() | (
        col("_is_one_word") & ~col("_words_moved")
    )
    matches = candidates.filter(
        skip_verification | _matches_whole_phrase(col("_sought"), search_text)
    )
    return matches.select(*texts.columns, *phrases.columns)


def match_patterns(
    texts: DataFrame,
    text: str,
    phrases: DataFrame,
    max_literal: int = MAX_LITERAL_PATTERNS,
    keep_all: bool = False,
) -> DataFrame:
    """Like `match_phrases`, but for regular expressions. Every pattern is evaluated against every text.

    Above `max_literal` patterns, they are hashed into blocks of about that size and each text is joined to each block.
    """
    valid_phrases = phrases.filter(col("phrase") != "")
    flags = when(col("ignore_case"), "siu").otherwise("s")
    whole_word_regex = format_string(r"(?%s)(?<!\w)(?:%s)(?!\w)", flags, "phrase")
    patterns = valid_phrases.select(whole_word_regex.alias("_pattern")).distinct()
    if (literals := collect_if_within_limit(patterns, max_literal)) is not None:
        hits = array(
            *(when(col(text).rlike(pattern), pattern) for (pattern,) in literals)
        ).cast("array<string>")
        evaluated = texts.withColumns({"_hits": array_compact(hits), "_block": lit(0)})
    else:
        n_blocks = math.ceil(patterns.count() / max(max_literal, 1))
        blocks = patterns.groupBy(
            pmod(F.hash("_pattern"), lit(n_blocks)).alias("_block")
        )
        replicated = texts.withColumn(
            "_block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        joined = replicated.join(
            blocks.agg(collect_list("_pattern").alias("_patterns")), "_block", "left"
        )
        hits = F.filter(
            coalesce("_patterns", array()), lambda pattern: regexp_like(text, pattern)
        )
        evaluated = joined.withColumn("_hits", hits)
    phrase_lookup = valid_phrases.withColumn("_pattern", whole_word_regex)
    if keep_all:
        phrase_lookup = union_all(
            [phrase_lookup, _single_row_frame(phrases, _pattern="")]
        )
    matched_patterns = when(col("_block") == 0, array_append("_hits", "")).otherwise(
        col("_hits")
    )
    matches = evaluated.select(
        *texts.columns, explode(matched_patterns).alias("_pattern")
    )
    return matches.join(phrase_lookup, "_pattern").select(
        *texts.columns, *phrases.columns
    )


def _single_row_frame(df: DataFrame, **values: str) -> DataFrame:
    return df.sparkSession.sql("VALUES (0)").select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def _with_anchor_word(phrases: DataFrame) -> DataFrame:
    """Add the search phrase, the anchor word used as the join key, and whether matching the anchor is sufficient."""
    search_phrase = when(col("ignore_case"), lower("phrase")).otherwise(col("phrase"))
    by_length = transform(
        _tokenize(search_phrase), lambda word: struct(length(word), word.alias("word"))
    )
    anchor = lower(array_max(by_length)["word"])
    is_one_word = col("ignore_case") & (anchor == search_phrase)
    return phrases.withColumns(
        {"_sought": search_phrase, "_anchor": anchor, "_is_one_word": is_one_word}
    )


def _matches_whole_phrase(phrase: Column, text: Column) -> Column:
    """Check whether the phrase occurs with no adjacent word character. Testing the first occurrence usually suffices."""

    def mark_boundaries(value: Column) -> Column:
        marked = regexp_replace(value, r"\W", f"{_MAY_END}$0{_MAY_START}")
        return concat(lit(_MAY_START), marked, lit(_MAY_END))

    padded = concat(lit(" "), text, lit(" "))
    first_match = substr(padded, position(phrase, text), length(phrase) + 2)
    return text.contains(phrase) & (
        first_match.rlike(r"(?s)\A\W.*\W\z")
        | mark_boundaries(text).contains(mark_boundaries(phrase))
    )


def _with_lowercase_text(texts: DataFrame, text: Column) -> DataFrame:
    """Add the lowercased text and a flag for whether lowercasing changes any word boundaries."""
    dotted_i, kelvin = _LOWER_TO_ASCII
    boundaries_changed = text.contains(dotted_i) | text.contains(kelvin)
    return texts.withColumns(
        {"_folded": lower(text), "_words_moved": boundaries_changed}
    )


def _extract_anchors(text: Column) -> Column:
    """Return a text's distinct lowercase tokens, plus the empty anchor for phrases that contain no words."""
    # Case-sensitive phrases need the word boundaries from before lowercasing.
    both_variants = concat_ws(
        " ", "_folded", lower(translate(text, _LOWER_TO_ASCII, "  "))
    )
    source = when(col("_words_moved"), both_variants).otherwise(col("_folded"))
    return array_distinct(_tokenize(concat(lit(" "), source)))


def _tokenize(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and underscores. A leading delimiter yields an empty token."""
    return split(text, r"\W++")
