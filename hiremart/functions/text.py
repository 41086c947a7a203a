"""Helper expressions for string columns."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    translate,
    trim,
)

from hiremart.functions.columns import ColumnOrName

# Map accented Latin letters to base letters. Letters with a stroke have no Unicode decomposition, so list them by hand.
_ACCENT_FOLDING_MAP = {
    chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in range(0xC0, 0x250)
}
_ACCENT_FOLDING_MAP |= dict(zip("ØøĐđŁł", "OoDdLl", strict=True))


def has_text(column: ColumnOrName) -> Column:
    """Check whether the string is non-empty after trimming spaces. Null input returns null."""
    return trim(column) != ""


def distinct_words(column: ColumnOrName) -> Column:
    """Extract the distinct lowercase words from text in any script. Null input returns an empty array."""
    words = regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{N}]++[+#]*+"), 0
    )
    return array_distinct(words)


def strip_accents(column: ColumnOrName) -> Column:
    """Replace accented Latin letters with their unaccented equivalents."""
    return translate(
        column, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
