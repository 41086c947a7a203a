"""Keyed permutations of `range(size)` for any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (CT-RSA 2002).
"""

import hashlib
from collections.abc import Iterable

ROUNDS = 10
MIN_KEY_BYTES = 16


class FeistelCycle:
    """A pseudorandom cyclic permutation of an integer range, determined by a secret key.

    Advancing one step along the cycle has no fixed points, so no value is its own pseudonym.
    """

    def __init__(self, key: bytes):
        if len(key) < MIN_KEY_BYTES:
            raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes.")
        self._key = hashlib.sha256(key).digest()

    def step(self, value: int, domain_size: int, tweak: str, steps: int = 1) -> int:
        """Advance `value` by `steps` positions. Each (`domain_size`, `tweak`) pair defines its own cycle."""
        keyed_hash = hashlib.shake_256(
            self._key + hashlib.sha256(f"{domain_size}:{tweak}".encode()).digest()
        )
        half_bits = ((domain_size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        half_bytes = half_bits // 8 + 1

        def permute(block: int, rounds: Iterable[int]) -> int:
            while True:
                left, right = block >> half_bits, block & mask
                for round_index in rounds:
                    round_hash = keyed_hash.copy()
                    round_hash.update(bytes([round_index]) + right.to_bytes(half_bytes))
                    left, right = (
                        right,
                        left ^ int.from_bytes(round_hash.digest(half_bytes)) & mask,
                    )
                # Undo the final swap so that running the rounds in reverse order inverts the permutation.
                if (block := right << half_bits | left) < domain_size:
                    return block

        return permute(
            (permute(value, range(ROUNDS)) + steps) % domain_size,
            range(ROUNDS - 1, -1, -1),
        )
