"""Near-duplicate detection using SimHash (Charikar, STOC 2002) with an exact Hamming distance search.

Texts are fingerprinted in one pass. The search then shuffles only distinct fingerprints, so any number of exact
duplicates collapses to one row. When the bits are split into d + 1 blocks, fingerprints within Hamming distance d
match on at least one block, so every such pair shares a bucket. Buckets are hashed into shards, and each shard is
searched with a `GrayIndex`.
"""

import math
from functools import reduce
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hiremart.functions.columns import ColumnOrName, as_column, quote_identifier
from hiremart.llm.gray_index import GrayIndex
from hiremart.llm.grouping import find_connected_components, merge_components
from hiremart.llm.tasks import batched_udf, temp_column_name
from hiremart.operators.ranking import top_per_group
from hiremart.scratch import materialize, temporary_folder

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


class SimHashSettings(NamedTuple):
    """Words per shingle, maximum Hamming distance for a match, and maximum fingerprints per bucket.

    `bucket_size` only bounds task memory. Oversized buckets are split further without losing any matches.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 100_000


def simhash(text_col: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the XXH64 of
    more than half of the shingles, counting duplicates. A text shorter than `shingle_words` is a single shingle. Null
    texts and texts without words return 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, dtype=np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return batched_udf(fingerprint, "long")(
        as_column(text_col).cast("string").cast("binary")
    )


def simhash_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    text_col: str = "text",
    key_col: str = "doc_id",
) -> DataFrame:
    """Return each row's key, `fingerprint` (16 hex digits) and `component_id` (the minimum key in its component).

    Texts without words have fingerprint 0 and are matched like any other. Rows with null keys are also matched, but
    `component_id` is null only if every key in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            col(key_col).alias("key"),
            simhash(text_col, settings.shingle_words).alias("bits"),
        )
    )
    components = fingerprints.join(
        _min_component_keys(fingerprints, settings), "bits", "left"
    )
    fingerprint_hex = lower(lpad(F.hex("bits"), 16, "0"))
    return components.select(
        col("key").alias(key_col),
        fingerprint_hex.alias("fingerprint"),
        col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    text_col: str = "text",
    key_col: str = "doc_id",
) -> DataFrame:
    """Keep exactly one unchanged row per `simhash_groups` component: the one with the minimum key, nulls last.

    Ties on key and text are broken by the other columns cast to a string, so the result doesn't depend on input
    order. Unrelated texts that share a key are all kept.
    """

    def build_join_key(id_struct: Column) -> Column:
        return concat_ws(":", id_struct["text"], id_struct["key"])

    row_id = struct(
        col(key_col).isNull().alias("keyless"),
        col(key_col).alias("key"),
        xxhash64(text_col).alias("text"),
    )
    fingerprints = docs.select(
        row_id.alias("key"), simhash(text_col, settings.shingle_words).alias("bits")
    )
    join_col = temp_column_name()
    rank_col = temp_column_name()
    representatives = (
        _min_component_keys(fingerprints, settings)
        .filter("leads")
        .select(build_join_key(col("least")).alias(join_col))
    )
    tiebreaker = struct(
        *(quote_identifier(name) for name in docs.drop(text_col).columns)
    ).cast("string")
    # Duplicate rows are pruned before the only shuffle of the texts. The join reuses that partitioning as long as the
    # join key is not a struct.
    deduplicated_df = top_per_group(
        docs.withColumn(join_col, build_join_key(row_id)),
        [join_col],
        [tiebreaker],
        1,
        rank_col,
    )
    return deduplicated_df.join(representatives, join_col).drop(join_col, rank_col)


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings, temp_dir: str
) -> DataFrame:
    """Build edges between distinct `bits` that yield the same connected components as all near-duplicate pairs.

    Emits at most one edge per fingerprint and shard.
    """
    if not 0 <= settings.max_distance < 32:
        raise ValueError("The distance must be between 0 and 31 bits.")
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(n_partitions, math.ceil(fingerprints.count() / settings.bucket_size))

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(
            shard["bits"].to_numpy().view(np.uint64),
            agreed=shard["mask"][0].as_py() % 2**64,
        )
        roots = np.arange(len(shard))
        for left, right in index.close_pairs(settings.max_distance):
            roots = merge_components(roots, left, right)
        bits = index.fingerprints.view(np.int64)
        is_non_root = bits != bits[roots]
        return pa.table({"node": bits[is_non_root], "root": bits[roots][is_non_root]})

    bucketed_df = _assign_buckets(fingerprints, settings, temp_dir)
    sharded_df = bucketed_df.select(
        "bits", "mask", pmod(xxhash64("bucket"), lit(n_shards)).alias("shard")
    )
    return sharded_df.groupBy("mask", "shard").applyInArrow(
        find_shard_edges, "node long, root long"
    )


def _min_component_keys(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """For each distinct `bits`, return its component's minimum key (`least`) and whether it has that key (`leads`)."""
    with temporary_folder(fingerprints.sparkSession, "simhash") as temp_dir:
        distinct_df = materialize(
            fingerprints.groupBy("bits").agg(F.min("key").alias("key")), temp_dir
        )
        edges = build_fingerprint_edges(distinct_df.select("bits"), settings, temp_dir)
        roots = find_connected_components(
            edges.hint("rebalance", "root")
        ).withColumnRenamed("node", "bits")
        components = distinct_df.join(roots, "bits", "left").withColumn(
            "root", coalesce("root", "bits")
        )
        components = materialize(components, temp_dir)
        # Materialize both sides so that AQE's skew join optimization can split a very large component.
        min_keys = materialize(
            components.groupBy("root").agg(F.min("key").alias("least")), temp_dir
        )
        component_keys = components.join(min_keys, "root").select(
            "bits", "least", (col("key") == col("least")).alias("leads")
        )
        return materialize(component_keys)


def _assign_buckets(
    fingerprints: DataFrame, settings: SimHashSettings, temp_dir: str
) -> DataFrame:
    """Return `bits`, `mask` and `bucket` (the masked bits) such that every near-duplicate pair shares a bucket.

    Fingerprints in a bucket differ only outside its mask, so an oversized bucket is split by applying the same
    pigeonhole argument to the unmasked bits. Splitting stops when too few bits remain for a bucket to hold many
    distinct fingerprints.
    """
    n_blocks = settings.max_distance + 1
    bucket_cols = ["mask", "bucket"]
    assigned_dfs, masks = [], [0]
    pending_df = fingerprints.withColumn("mask", lit(0).cast("long"))
    while masks:
        extended_masks = [
            when(col("mask") == mask, lit(_extend_masks(mask, n_blocks)))
            for mask in masks
        ]
        exploded_df = pending_df.select(
            "bits", explode(coalesce(*extended_masks)).alias("mask")
        )
        bucketed_df = exploded_df.withColumn(
            "bucket", col("bits").bitwiseAND(col("mask"))
        )
        can_split = 64 - bit_count("mask") > n_blocks
        bucket_sizes = bucketed_df.groupBy(*bucket_cols).count()
        oversized_buckets = materialize(
            bucket_sizes.filter((col("count") > settings.bucket_size) & can_split),
            temp_dir,
        )
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        assigned_dfs.append(
            bucketed_df.join(oversized_buckets, bucket_cols, "left_anti")
            if masks
            else bucketed_df
        )
        if masks:
            pending_df = materialize(
                bucketed_df.join(oversized_buckets, bucket_cols, "left_semi"), temp_dir
            )
    return reduce(DataFrame.unionByName, assigned_dfs)


def _extend_masks(mask: int, n_blocks: int) -> np.ndarray:
    """Split the unmasked bits into `n_blocks` disjoint blocks and return `mask` extended by each, as signed longs."""
    unmasked_bits = [
        1 << position for position in range(64) if not mask >> position & 1
    ]
    return np.array(
        [
            mask % 2**64 + sum(unmasked_bits[block::n_blocks])
            for block in range(n_blocks)
        ],
        np.uint64,
    ).view(np.int64)
