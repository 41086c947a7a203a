"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ("ta", "ri", "mon", "el", "sa", "ko", "ni", "ul"),
    "bb": ("zß", "üv", "pf", "och", "gr", "äx", "wey", "dt"),
}

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "score predicted statistics key label bits fingerprint component_id Size copies copy rate target tree pii n_pii"
    " token_ids n_tokens decoded lang_pred document license digest scope node vector root kept a.b"
).split()


def generate_text(seed: int, words: int = 80, language: str = "aa") -> str:
    """Generate deterministic text from synthetic words, split into sentences and lines."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [16, 2, 1])[0] for word in random_words
    ).strip()


LONG_TEXT = generate_text(1000, words=60_000)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "", 0),
    (3, " \t\n", "aa", "s1", 3),
    (4, LONG_TEXT, "aa", "s1", len(LONG_TEXT)),
    (5, generate_text(5), "aa", "s2", None),
    (5, generate_text(5), "aa", "s2", None),
    (-6, generate_text(5), None, "s2", 1),
    (None, generate_text(7, language="bb"), "bb", None, 1),
    (2**63 - 1, "12 + 3 = 15 \N{GRINNING FACE}\0", "bb", "s3", 1),
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` with the conflicting columns added."""
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


def reference_connected_components(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
