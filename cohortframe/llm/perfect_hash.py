"""A minimal perfect hash over 128-bit digests (Limasset et al. 2017), for the work inside tasks.

Each level is a bit array in which a key sets its bit if no other key wants the same one. Keys that collide try the
next level. A key's slot is the number of set bits before its own, so n keys get exactly the slots 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

from cohortframe.llm import batches

_BITS_PER_KEY = 2


class PerfectHash:
    """Slots for the distinct rows of an n x 2 array of integers. ``keys`` holds each at its slot."""

    def __init__(self, digests: np.ndarray) -> None:
        ordered = digests[np.lexsort(digests.T)]
        distinct = left = ordered[
            np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[: len(ordered)]
        ]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(left):
            n_bits = 64 * (1 + _BITS_PER_KEY * len(left) // 64)
            wanted = _hash_to_bit_indices(left, len(self._levels), n_bits)
            is_taken = np.bincount(wanted, minlength=n_bits) == 1
            words = np.packbits(is_taken, bitorder="little").view("<u8")
            self._levels.append(
                (
                    words,
                    len(distinct)
                    - len(left)
                    + batches.offsets(np.bitwise_count(words)),
                )
            )
            left = left[~is_taken[wanted]]
        slots = self._candidates(distinct)
        if not np.array_equal(np.sort(slots), np.arange(len(distinct))):
            raise ArithmeticError("two digests were given one slot")
        self.keys = np.empty_like(distinct)
        self.keys[slots] = distinct

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot, or -1 for a stranger. A stranger may hit a set bit, so the stored key is compared."""
        slots = self._candidates(digests)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[(self.keys[slots[hits]] != digests[hits]).any(axis=1)]] = -1
        return slots

    def _candidates(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        open_rows = np.arange(len(digests))
        for level, (words, n_before) in enumerate(self._levels):
            word, bit = np.divmod(
                _hash_to_bit_indices(digests[open_rows], level, 64 * len(words)), 64
            )
            own = np.uint64(1) << bit.astype(np.uint64)
            is_set = (words[word] & own) != 0
            slots[open_rows[is_set]] = (
                n_before[word] + np.bitwise_count(words[word] & (own - np.uint64(1)))
            )[is_set]
            open_rows = open_rows[~is_set]
        return slots


def _hash_to_bit_indices(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        batches.combine_hashes([np.array([level + 1]), *digests.T]) % np.uint64(n_bits)
    ).astype(np.int64)
