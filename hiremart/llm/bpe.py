"""Byte-level BPE as a tree reduction.

Encodings form a monoid: combining the encodings of two adjacent texts gives the encoding of their concatenation, so a
text can be split at any position. The combine step re-encodes a window around the boundary and doubles it until the
tokens outside it are provably unchanged. This happens at two levels:

- A text is a sequence of *pieces*, the matches of the split pattern. A match never looks behind its start or beyond
  the second piece after it. Appending text can therefore only change the last two pieces, and once a stable piece in
  the window ends on a piece boundary of the right half, the rest of that half is unchanged.
- A piece is a sequence of tokens. That sequence is the BPE encoding of its bytes if and only if every adjacent pair is
  the BPE encoding of its own bytes, because the first merge across a boundary would also occur for that pair alone.
  A window is therefore wide enough once the pairs spanning both of its edges are stable.

The token IDs match tiktoken's `encode_ordinary` for the same ranks.
"""

import base64
import heapq
import os
import re
import struct
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise
from operator import concat
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hiremart.llm.tasks import (
    batched_udf,
    broadcast_model,
    sanitize_text,
    with_struct_fields,
)

# GPT-2's pre-tokenization pattern. The correctness proof for combining pieces is specific to this pattern.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNSTABLE_BOUNDARY_PIECES = 2

# Letters and digits recognized by the `regex` module but not by tiktoken 0.14. They are split as symbols.
NEWER_UNICODE_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The first character class is a cheap prefilter that lets most characters skip the large one.
_NEWER_UNICODE_PATTERN = re.compile(f"[^\0-\u0557](?<=[{NEWER_UNICODE_CHARS}])")

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 32

Part = TypeVar("Part")


def tree_reduce(
    items: Sequence,
    leaf_size: int,
    map_leaf: Callable[[Sequence], Part],
    combine: Callable[[Part, Part], Part],
) -> Part:
    """Recursively halve `items` down to `leaf_size`, apply `map_leaf` to each leaf and `combine` adjacent results."""
    if len(items) <= leaf_size:
        return map_leaf(items)
    middle = len(items) // 2
    left, right = items[:middle], items[middle:]
    return combine(
        tree_reduce(left, leaf_size, map_leaf, combine),
        tree_reduce(right, leaf_size, map_leaf, combine),
    )


def pretokenize(text: str) -> list[str]:
    """Split text into pieces with `SPLIT_PATTERN`, treating `NEWER_UNICODE_CHARS` as symbols."""
    masked, n_replaced = _NEWER_UNICODE_PATTERN.subn("?", text)
    pieces = SPLIT_PATTERN.findall(masked, concurrent=False)
    if not n_replaced:
        return pieces
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pieces), initial=0))
    ]


class _EncodedSpan(NamedTuple):
    """The pieces of a text span and the packed token IDs of each piece."""

    pieces: list[str]
    ids: list[bytes]


class _PieceIdCache(dict):
    """Maps pieces to packed token IDs on demand. Short pieces are cached, with a size limit to bound worker memory."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int):
        super().__init__()
        self._ranks = dict(ranks)
        self._leaf_bytes = leaf_bytes

    def __missing__(self, piece: str) -> bytes:
        content = piece.encode()
        if content in self._ranks:
            tokens = [content]
        else:
            tokens = tree_reduce(
                content, self._leaf_bytes, self._merge, self._join_tokens
            )
        ids = struct.pack(f"<{len(tokens)}i", *map(self._ranks.__getitem__, tokens))
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                # Evict the newest entries, since frequent pieces tend to be cached early.
                for _ in range(MAX_CACHED_PIECES // 8):
                    self.popitem()
            self[piece] = ids
        return ids

    def _join_tokens(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        n_left = n_right = 1
        while True:
            window = self._merge(b"".join(left[-n_left:] + right[:n_right]))
            left_stable = n_left >= len(left) or self._stay_apart(
                left[-n_left - 1], window[0]
            )
            right_stable = n_right >= len(right) or self._stay_apart(
                window[-1], right[n_right]
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _stay_apart(self, first: bytes, second: bytes) -> bool:
        return self._merge(first + second) == [first, second]

    def _merge(self, content: bytes) -> list[bytes]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no pair can be merged."""
        get_rank, size = self._ranks.get, len(content)
        # `ends[i]` is the end offset of the token starting at i, or 0 if no token starts there any more.
        ends = list(range(1, size + 1)) + [0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(content[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(content[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(content[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, ends[end]))
        return [content[start:end] for start, end in enumerate(ends) if end]


class Tokenizer:
    """Encodes and decodes individual texts. Leaf sizes affect the shape of the reduction trees, never the output."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        leaf_chars: int = 1024,
        leaf_bytes: int = 32,
        leaf_ids: int = 1024,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        if min(leaf_chars, leaf_bytes, leaf_ids) < 1:
            raise ValueError("Leaf sizes must be positive.")
        self._leaf_chars = leaf_chars
        self._leaf_ids = leaf_ids
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = np.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            dtype=object,
        )
        self._known = np.not_equal(self._tokens, None)
        self._piece_ids = _PieceIdCache(ranks, leaf_bytes)

    @classmethod
    def from_rank_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(read_ranks(Path(folder or os.environ["TOKENIZER_DIR"]) / name))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs."""
        encoded = tree_reduce(text, self._leaf_chars, self._split, self._join_pieces)
        return np.frombuffer(b"".join(encoded.ids), "<i4")

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token IDs to bytes, or return None if any ID is out of vocabulary."""
        if len(ids) and (
            ids.min() < 0 or ids.max() >= len(self._known) or not self._known[ids].all()
        ):
            return None
        return tree_reduce(
            ids,
            self._leaf_ids,
            lambda chunk: b"".join(self._tokens[chunk].tolist()),
            concat,
        )

    def _split(self, text: str) -> _EncodedSpan:
        pieces = pretokenize(text)
        return _EncodedSpan(pieces, list(map(self._piece_ids.__getitem__, pieces)))

    def _join_pieces(self, left: _EncodedSpan, right: _EncodedSpan) -> _EncodedSpan:
        tail = "".join(left.pieces[-UNSTABLE_BOUNDARY_PIECES:])
        n_right = UNSTABLE_BOUNDARY_PIECES + 1
        while True:
            head = right.pieces[:n_right]
            window = self._split(tail + "".join(head))
            if (
                n_right >= len(right.pieces)
                or window.pieces[-UNSTABLE_BOUNDARY_PIECES:]
                == head[-UNSTABLE_BOUNDARY_PIECES:]
            ):
                break
            n_right *= 2
        for left_items, window_items, right_items in zip(left, window, right):
            left_items[-UNSTABLE_BOUNDARY_PIECES:] = window_items
            left_items += right_items[n_right:]
        return left


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full and add `token_ids`, `packed_ids` and `n_tokens`, without a shuffle.

    `packed_ids` holds the IDs as little-endian unsigned 32-bit integers, the format used by training shards. With
    `round_trip`, the same task also decodes them into `decoded`, avoiding the second worker that `decode_ids` needs.

    Null and empty texts produce no tokens. Special token strings are encoded as ordinary text. Runtime is roughly
    linear in text length, even for a single very long word.
    """
    broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def encode(text: str) -> tuple:
        ids = broadcast.value.encode(text)
        return (
            (ids, ids.tobytes(), broadcast.value.decode(ids))
            if round_trip
            else (ids, ids.tobytes())
        )

    result_schema = "token_ids array<int>, packed_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    encoded = with_struct_fields(
        docs, batched_udf(encode, result_schema)(sanitize_text(text_col))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each ID list into a binary `decoded` column, null if the list is null or has a null or unknown ID."""
    broadcast = broadcast_model(df.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_pylist()
        spans = zip(id_lists.is_valid().to_pylist(), offsets, offsets[1:])
        decoded = [
            broadcast.value.decode(values[start:end]) if valid else None
            for valid, start, end in spans
        ]
        return pa.array(decoded, pa.binary())

    return df.withColumn("decoded", decode(ids_col))
