"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing subtrees locate the edits.

The root hashes the section digests, each section its paragraph digests, and each paragraph its sentence digests.
A paragraph ends at a line break. A section ends before a Markdown heading, or after about one paragraph in eight,
chosen by its digest (content-defined chunking), so that an insertion doesn't shift the sections that follow. The
leaves cover every character.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from hiremart.functions.columns import ColumnOrName
from hiremart.llm.tasks import batched_udf, sanitize_text, with_struct_fields
from hiremart.operators.joins import join_null_safe
from hiremart.operators.ranking import deduplicate
from hiremart.operators.unions import union_all
from hiremart.scratch import materialize

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 8

# Ordered top-down. Each level stores its nodes' concatenated digests and their end offsets in code points.
LEVELS = ("sections", "paragraphs", "sentences")
TREE_TYPE = "root string, " + ", ".join(
    f"{level} struct<digests: binary, ends: array<int>>" for level in LEVELS
)
DIFFERENCE_TYPE = "is_equal boolean, likeness double, edits array<struct<kind: string, start: int, end: int>>"

_SENTENCE_END = re.compile(r"[.!?。！？\n](?:(?<![.!?])|(?=\s))\s*")
_HEADING = re.compile(r"#{1,6} ")


class _Node(NamedTuple):
    digest: bytes
    start: int
    end: int


def merkle_tree(text: ColumnOrName) -> Column:
    """Build the Merkle tree of a full text as a struct of `root` (32 hex digits) and `LEVELS`. Null is treated as empty."""
    return batched_udf(_build_tree, TREE_TYPE)(sanitize_text(text))


def with_fingerprints(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's `tree`, and its root as `fingerprint`, without a shuffle. Null is treated as empty."""
    trees_df = with_struct_fields(docs_df, struct(merkle_tree(text).alias("tree")))
    return trees_df.withColumn("fingerprint", col("tree")["root"])


def diff_trees(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Compare two trees without their texts, descending only where they differ. Returns null if either tree is null.

    `likeness` is the fraction of both texts' characters covered by shared subtrees: 1 for equal texts, even empty
    ones. `edits` lists spans of code points: those `removed` from the old text or `moved` within it, then those
    `added` in the new one. Duplicate subtrees are matched in order.
    """
    return batched_udf(_compare_trees, DIFFERENCE_TYPE)(old, new)


def find_changed_documents(
    old: DataFrame, new: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the keys that differ between two stored results of `with_fingerprints`, with their `diff_trees` output.

    `change` is 'added', 'removed' or 'edited'. Roots are compared first, so unchanged trees aren't shuffled when few
    differ. Keys are matched null-safely, and rows with the same key are deduplicated by keeping the smallest root.
    """
    snapshots = {"old": old, "new": new}
    roots_df = union_all(
        df.select(key, col("fingerprint").alias(side)) for side, df in snapshots.items()
    )
    root_comparison_df = roots_df.groupBy(key).agg(
        F.min("old").eqNullSafe(F.min("new")).alias("is_equal")
    )
    changed_keys_df = materialize(
        root_comparison_df.filter(~col("is_equal")).select(key)
    )
    old_trees_df, new_trees_df = (
        deduplicate(
            join_null_safe(
                df.select(key, col("tree").alias(side)), changed_keys_df, [key]
            ),
            [key],
            [side],
        )
        for side, df in snapshots.items()
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("edited")
    )
    diff_df = with_struct_fields(
        join_null_safe(old_trees_df, new_trees_df, [key], "full"),
        diff_trees("old", "new"),
    )
    return diff_df.select(key, change_type.alias("change"), "likeness", "edits")


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(content, digest_size=DIGEST_BYTES, person=level).digest()


def _build_tree(text: str) -> tuple:
    breaks = [
        match.span()
        for match in _SENTENCE_END.finditer(text)
        if match.end() < len(text)
    ]
    ends = [end for _, end in breaks] + [len(text)] * bool(text)
    sentences = [
        _digest(b"sentence", text[start:end].encode())
        for start, end in pairwise([0, *ends])
    ], ends
    paragraphs = _build_parent_level(
        b"paragraph",
        *sentences,
        (text.find("\n", start, end) >= 0 for start, end in breaks),
    )
    boundary_flags = (
        digest[0] % PARAGRAPHS_PER_SECTION == 0 or _HEADING.match(text, end)
        for digest, end in zip(*paragraphs)
    )
    sections = _build_parent_level(b"section", *paragraphs, boundary_flags)
    levels = [
        (b"".join(digests), ends) for digests, ends in (sections, paragraphs, sentences)
    ]
    return _digest(b"root", levels[0][0]).hex(), *levels


def _build_parent_level(
    level: bytes, digests: list[bytes], ends: list[int], boundary_flags: Iterable
) -> tuple[list[bytes], list[int]]:
    """Return the parent level's digests and end offsets. A parent ends at each flagged child and at the last child."""
    boundaries = sorted(
        {
            0,
            len(digests),
            *(
                position
                for position, is_boundary in enumerate(boundary_flags, 1)
                if is_boundary
            ),
        }
    )
    parent_digests = [
        _digest(level, b"".join(digests[start:stop]))
        for start, stop in pairwise(boundaries)
    ]
    return parent_digests, [ends[stop - 1] for stop in boundaries[1:]]


def _compare_trees(old: dict | None, new: dict | None) -> tuple | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return True, 1.0, []
    lengths = [max(tree[LEVELS[0]]["ends"], default=0) for tree in (old, new)]
    removed, added = ([_Node(b"", 0, length)] for length in lengths)
    matched_pairs: list[tuple[_Node, _Node]] = []
    for level in LEVELS:
        pairs, removed, added = _match_by_digest(
            _get_children(old[level], removed), _get_children(new[level], added)
        )
        matched_pairs += pairs
    similarity = (
        2 * sum(node.end - node.start for node, _ in matched_pairs) / sum(lengths)
    )
    return (
        False,
        similarity,
        [
            *_build_edit_spans("removed", removed),
            *_build_edit_spans("moved", _find_moved_nodes(matched_pairs)),
            *_build_edit_spans("added", added),
        ],
    )


def _get_children(level: dict, parents: list[_Node]) -> list[_Node]:
    digests = level["digests"]
    offsets = [0, *level["ends"]]
    return [
        _Node(
            digests[i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES],
            offsets[i],
            offsets[i + 1],
        )
        for parent in parents
        for i in range(
            bisect_left(offsets, parent.start), bisect_left(offsets, parent.end)
        )
    ]


def _match_by_digest(
    old: list[_Node], new: list[_Node]
) -> tuple[list[tuple[_Node, _Node]], list[_Node], list[_Node]]:
    """Return the pairs of nodes with equal digests, the unmatched old nodes and the unmatched new nodes."""
    new_by_digest = defaultdict(list)
    for node in reversed(new):
        new_by_digest[node.digest].append(node)
    pairs, unmatched_old = [], []
    for node in old:
        if candidates := new_by_digest.get(node.digest):
            pairs.append((node, candidates.pop()))
        else:
            unmatched_old.append(node)
    matched_starts = {new_node.start for _, new_node in pairs}
    return (
        pairs,
        unmatched_old,
        [node for node in new if node.start not in matched_starts],
    )


def _find_moved_nodes(matched_pairs: list[tuple[_Node, _Node]]) -> list[_Node]:
    """Return the old nodes outside a longest increasing subsequence of their positions in the new text."""
    matched_pairs = sorted(matched_pairs, key=lambda pair: pair[0].start)
    tails, ranks = [], []
    for _, new_node in matched_pairs:
        ranks.append(bisect_right(tails, new_node.start))
        tails[ranks[-1] : ranks[-1] + 1] = [new_node.start]
    moved, expected_rank = [], len(tails) - 1
    for (old_node, _), rank in zip(reversed(matched_pairs), reversed(ranks)):
        if rank == expected_rank:
            expected_rank -= 1
        else:
            moved.append(old_node)
    return moved[::-1]


def _build_edit_spans(kind: str, nodes: list[_Node]) -> list[tuple[str, int, int]]:
    spans: list[tuple[str, int, int]] = []
    for node in nodes:
        start = spans.pop()[1] if spans and spans[-1][2] == node.start else node.start
        spans.append((kind, start, node.end))
    return spans
