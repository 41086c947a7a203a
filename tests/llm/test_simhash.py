"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups against reference implementations."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hiremart.llm import gray_index, simhash
from hiremart.llm.gray_index import GrayIndex, gray_rank
from hiremart.llm.grouping import find_connected_components
from hiremart.session import default_settings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_connected_components,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import (
    as_tuples,
    assert_rows_equal,
    make_df,
    simulate_executor_loss,
    get_physical_plan,
)


def plain_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    return {
        (low, high)
        for low, high in combinations(sorted(fingerprints), 2)
        if (low ^ high).bit_count() <= max_distance
    }


def generate_clustered_fingerprints():
    """Generate unrelated fingerprints, a long chain of neighbours and a dense cluster differing in only a few bits."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(150)] + [0, 2**63, 2**64 - 1]
    for _ in range(150):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted(
        {
            *values,
            *(
                values[0] ^ sum(1 << 3 * bit for bit in rng.sample(range(21), 3))
                for _ in range(200)
            ),
        }
    )


def test_gray_rank_inverts_gray_encoding():
    ranks = np.array([0, 1, 2, 3, 2**40 + 5, 2**64 - 1], dtype=np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize(
    ("distance", "agreed"), [(0, 0), (1, 0), (2, 0), (5, 0), (2, 0xF0F0F0F0F0F0F0F0)]
)
def test_index_finds_each_pair_within_hamming_distance_once(
    monkeypatch, distance, agreed
):
    monkeypatch.setattr(gray_index, "VISITS_AT_ONCE", 100)
    fingerprints = generate_clustered_fingerprints()
    index = GrayIndex(np.array(fingerprints, dtype=np.uint64), agreed)
    positions = np.hstack([np.stack(pairs) for pairs in index.close_pairs(distance)]).T
    actual = sorted(
        tuple(sorted(pair)) for pair in index.fingerprints[positions].tolist()
    )
    assert actual == sorted(
        (low, high)
        for low, high in close_pairs(fingerprints, distance)
        if not (low ^ high) & agreed
    )


def test_each_bit_is_stored_once_per_root_to_leaf_path():
    index = GrayIndex(np.array(generate_clustered_fingerprints(), dtype=np.uint64))
    positions = np.arange(len(index.fingerprints))
    assert (
        sum(
            np.bitwise_count(level.masks[positions // level.span])
            for level in index.levels
        )
        == 64
    ).all()
    assert (
        sum(level.patterns[positions // level.span] for level in index.levels)
        == index.fingerprints
    ).all()


@pytest.mark.parametrize("bucket_size", [40, 100_000])
def test_bucket_splitting_preserves_connected_components(spark, tmp_path, bucket_size):
    fingerprints = generate_clustered_fingerprints()
    to_signed = dict(
        zip(
            fingerprints,
            np.array(fingerprints, dtype=np.uint64).view(np.int64).tolist(),
        )
    )
    fingerprints_df = make_df(
        spark, [(value,) for value in to_signed.values()], "bits long"
    )
    edges_df = simhash.build_fingerprint_edges(
        fingerprints_df, simhash.SimHashSettings(bucket_size=bucket_size), str(tmp_path)
    )
    expected = [
        (to_signed[low], to_signed[high]) for low, high in close_pairs(fingerprints, 2)
    ]
    assert reference_connected_components(
        to_signed.values(), as_tuples(edges_df)
    ) == reference_connected_components(to_signed.values(), expected)


def test_chain_across_partitions_forms_one_component(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = make_df(spark, zip(nodes, nodes[1:]), "a long, b long").repartition(4)
    assert_rows_equal(
        find_connected_components(edges_df), [(node, 0) for node in range(1, 60)]
    )


def test_fingerprints_and_groups_match_reference(spark):
    base_text = generate_text(0, 1500)
    texts = [
        None,
        "",
        "one",
        "One\x0bTWO",
        "one two ",
        "É é\xa0x y",
        "a a a a b",
        LONG_TEXT + " " + LONG_TEXT,
    ]
    texts += [f"{base_text} {generate_text(seed, seed)}" for seed in range(12)] + [
        generate_text(seed) for seed in range(20)
    ] * 2
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    groups_df = simhash.simhash_groups(make_documents_df(spark, texts))
    simulate_executor_loss(spark)
    roots = reference_connected_components(range(len(texts)), edges)
    assert_rows_equal(
        groups_df,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", root)
            for doc_id, root in roots.items()
        ],
    )


def test_groups_edge_case_rows(spark):
    groups_df = simhash.simhash_groups(make_edge_case_documents_df(spark)).drop(
        "fingerprint"
    )
    assert_rows_equal(
        groups_df,
        zip(
            (row[0] for row in EDGE_CASE_ROWS),
            [1, 1, 1, 4, -6, -6, -6, None, 2**63 - 1],
            strict=True,
        ),
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = make_edge_case_documents_df(spark)
    duplicate_id_df = docs_df.filter("doc_id = 2").replace("", generate_text(8), "text")
    deduplicated_df = simhash.drop_near_duplicates(
        docs_df.union(docs_df).union(duplicate_id_df)
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(deduplicated_df).count("Exchange") == 2
        ), "one shuffle of the texts, and one of the leaders"
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[i][:2] for i in (0, 3, 6, 7, 8)] + [
        (2, generate_text(8))
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "bits"),
        [(*row, "theirs") for row in expected],
    )


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_deduplication_tie_break_is_independent_of_row_order(spark, sources):
    docs_df = make_df(
        spark,
        [(1, generate_text(1), source) for source in sources],
        "doc_id long, text string, source string",
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df.coalesce(1)), [(1, generate_text(1), "a")]
    )
