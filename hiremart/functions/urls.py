"""URL parsing for job board links. Unlike `parse_url`, these functions accept URLs without a scheme."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from hiremart.functions.columns import ColumnOrName, as_column

# Schemes to strip from a URL, in this order.
APP_SCHEME = "android-app://"
WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, including any port: the text between the scheme and the first '/' or '?'."""
    return regexp_extract(_strip_schemes(url, APP_SCHEME, *WEB_SCHEMES), r"\A[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path after the first '/', up to the query string. Empty for 'host?query' and null for a bare host."""
    stripped_url = _strip_schemes(url, *WEB_SCHEMES)
    return when(stripped_url.rlike("[/?]"), regexp_extract(stripped_url, "/([^?]*)", 1))


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the undecoded parameter value after the first 'name=', or null if it is missing or empty.

    This uses a plain substring match, so 'id' also matches 'uid='.
    """
    remainder = split_part(as_column(url), lit(f"{name}="), lit(2))
    return nullif(substring_index(remainder, "&", 1), lit(""))


def _strip_schemes(url: ColumnOrName, *schemes: str) -> Column:
    for scheme in schemes:
        url = replace(url, lit(scheme))
    return url
