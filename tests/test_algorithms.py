"""Tests for phrase matching, connected components, nearest sites and itemsets against brute-force implementations."""

import itertools
import math
import random
import string
from collections import Counter

import pytest

from hiremart.operators.components import connected_components
from hiremart.operators.itemsets import cooccurrence, frequent_itemsets
from hiremart.operators.matching import match_phrases
from hiremart.operators.nearest import nearest_site
from tests.support import assert_rows_equal, make_df

WORD_CHARACTERS = set(string.ascii_letters + string.digits + "_")


def contains_phrase(phrase, text, ignore_case):
    if not phrase or text is None:
        return False
    if ignore_case:
        phrase, text = phrase.lower(), text.lower()
    padded = f" {text} "
    return any(
        text.startswith(phrase, i)
        and not {padded[i], padded[i + len(phrase) + 1]} & WORD_CHARACTERS
        for i in range(len(text))
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_phrase_matching(spark, max_broadcast_bytes):
    rng = random.Random(4)
    fragments = [*"aAik_1é  +.\n\\(", "\\E", "\N{ROCKET}", "\N{KELVIN SIGN}", "İ"]

    def generate_string(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    texts = [
        None,
        "a a",
        "a a",
        "b" * 60_000 + " a.",
        *(generate_string(14) for _ in range(400)),
    ]
    phrases = sorted({(generate_string(3), rng.random() < 0.5) for _ in range(400)}) + [
        (None, True)
    ]
    matches_df = match_phrases(
        make_df(spark, enumerate(texts), "id int, text string"),
        "text",
        make_df(spark, phrases, "phrase string, ignore_case boolean"),
        max_broadcast_bytes,
    )
    expected = [
        (i, p, ignore_case)
        for i, text in enumerate(texts)
        for p, ignore_case in phrases
        if contains_phrase(p, text, ignore_case)
    ]
    assert len(expected) > 1000
    assert_rows_equal(matches_df.drop("text"), expected)


def reference_connected_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_chain = list(itertools.pairwise(rng.sample(range(1000, 1200), 200)))
    sorted_chain = list(itertools.pairwise(range(2000, 2130)))
    star = [(3999, leaf) for leaf in range(3000, 3100)]
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges = [*shuffled_chain, *sorted_chain, *star, *star, *random_edges, (5000, 5000)]
    assert_rows_equal(
        connected_components(make_df(spark, [*edges, (1, None)], "a int, b int")),
        reference_connected_components(edges),
    )


def great_circle_miles(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return 2 * 3961 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


@pytest.mark.parametrize("max_inline_sites", [100, 0], ids=["inline", "grid"])
def test_nearest_site(spark, max_inline_sites):
    rng = random.Random(6)
    site_coords = [(rng.uniform(30, 45), rng.uniform(-120, -70)) for _ in range(40)] + [
        (10.0, 179.99),
        (89.9, 5.0),
    ]
    sites = list(enumerate([*site_coords, site_coords[0]]))
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    points += [
        site_coords[0],
        site_coords[0],
        (10.0, -179.99),
        (90.0, -170.0),
        (-90.0, 0.0),
    ]
    nearest_df = nearest_site(
        make_df(spark, points, "latitude double, longitude double"),
        make_df(
            spark,
            [(site_id, *coords) for site_id, coords in sites],
            "site_id int, latitude double, longitude double",
        ),
        max_inline_sites,
    )
    assert_rows_equal(
        nearest_df,
        [
            (
                *p,
                *reversed(
                    min(
                        (great_circle_miles(p, coords), site_id)
                        for site_id, coords in sites
                    )
                ),
            )
            for p in points
        ],
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(7)
    return [
        sorted(rng.sample("abcdefghiZé", rng.randint(0, 6))) for _ in range(150)
    ] + [list("Zabcdeé")] * 6


@pytest.mark.parametrize("min_baskets", [6, 7, 1000])
def test_frequent_itemsets(spark, baskets, min_baskets):
    counts = Counter(
        c
        for basket in baskets
        for size in range(1, 8)
        for c in itertools.combinations(basket, size)
    )
    itemsets_df = frequent_itemsets(
        make_df(spark, [(b,) for b in baskets], "items array<string>"),
        "items",
        min_baskets,
    )
    assert_rows_equal(
        itemsets_df,
        [(itemset, count) for itemset, count in counts.items() if count >= min_baskets],
    )


def test_cooccurrence(spark, baskets):
    counts = Counter(
        pair for basket in baskets for pair in itertools.product(basket, repeat=2)
    )
    pair_counts_df = cooccurrence(
        make_df(spark, [(b,) for b in baskets], "items array<string>"),
        "items",
        "Zabcdefghijé",
    )
    assert_rows_equal(
        pair_counts_df, [(*pair, count) for pair, count in counts.items()]
    )
