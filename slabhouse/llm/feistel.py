"""Keyed permutations over integer ranges of arbitrary size."""

from hashlib import shake_256
from math import isqrt

_NUM_PASSES = 10


class KeyedPermutation:
    """A Feistel network on the smallest square domain containing `range(size)`, with cycle walking to stay in range.

    Different keys, tweaks or sizes give independent permutations.
    """

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._side = isqrt(size - 1) + 1
        self._bytes = self._side.bit_length() // 8 + 16
        self._keyed = shake_256(f"{key.hex()}/{tweak}/{size:x}/".encode())

    def _offset(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d/%x" % (round_index, half))
        return int.from_bytes(hasher.digest(self._bytes))

    def forward(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in range(_NUM_PASSES):
            left, right = right, (left + self._offset(round_index, right)) % self._side
        value = left * self._side + right
        return value if value < self._size else self.forward(value)

    def backward(self, value: int) -> int:
        left, right = divmod(value, self._side)
        for round_index in reversed(range(_NUM_PASSES)):
            left, right = (right - self._offset(round_index, left)) % self._side, left
        value = left * self._side + right
        return value if value < self._size else self.backward(value)

    def neighbour(self, value: int, distance: int) -> int:
        """Return the value `distance` steps ahead in keyed cyclic order. Distance 1 has no fixed points if size > 1."""
        return self.backward((self.forward(value) + distance) % self._size)
