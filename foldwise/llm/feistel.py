"""A keyed permutation of 0 .. size - 1 without a lookup table (Black and Rogaway 2002)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from foldwise.functions.arrays import splitmix64_hash

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over integers of an even bit width, with cycle walking.

    Results of ``size`` or more are re-encrypted until they are in range, which takes at most four
    passes on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encrypt)

    def inverse(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _walk(self, indices: np.ndarray, cipher: Callable) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher(
                *divmod(values[pending], np.uint64(1 << self._half_bits))
            )
            values[pending] = left << self._half_bits | right
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _scrambled(self, half: np.ndarray, round_idx: int) -> np.ndarray:
        return splitmix64_hash(self.key, round_idx, half) >> (64 - self._half_bits)

    def _encrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_idx in range(FEISTEL_ROUNDS):
            left, right = right, left ^ self._scrambled(right, round_idx)
        return left, right

    def _decrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for round_idx in reversed(range(FEISTEL_ROUNDS)):
            left, right = right ^ self._scrambled(left, round_idx), left
        return left, right
