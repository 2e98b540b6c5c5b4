"""Keyed permutations of ``range(size)`` for any size, built from a Feistel network."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import TypeVar

Symbol = TypeVar("Symbol")

MIN_KEY_BYTES = 16
_ROUNDS = 10


@dataclass(frozen=True)
class KeyedPermutation:
    """A family of secret permutations, one per size and context, invertible with the key.

    There are no fixed points unless the size is 1: the network arranges all values in a secret
    cycle and maps each value to its neighbour in that cycle.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes")

    def inverse(self) -> "KeyedPermutation":
        return replace(self, step=-self.step)

    def number(self, value: int, size: int, context: str) -> int:
        """Permute an integer within ``range(size)``."""
        secret = (
            hashlib.sha256(self.key).digest()
            + f"{size}:{len(context)}:{context}".encode()
        )
        position = _cycle_walk(value, size, secret, backwards=False)
        return _cycle_walk((position + self.step) % size, size, secret, backwards=True)

    def symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        context: str,
    ) -> list[Symbol]:
        """Permute a sequence as a mixed-radix number, preserving each position's alphabet."""
        rank = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        rank = self.number(rank, math.prod(map(len, alphabets)), context)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, position = divmod(rank, len(alphabet))
            permuted.append(alphabet[position])
        return permuted[::-1]


def _cycle_walk(value: int, size: int, secret: bytes, backwards: bool) -> int:
    """Permute within the smallest square domain covering ``size`` until the result is in range."""
    modulus = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, modulus)
        if backwards:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - _round_function(secret, round_index, left, modulus)
                ) % modulus, left
        else:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + _round_function(secret, round_index, right, modulus))
                    % modulus,
                )
        value = left * modulus + right
        if value < size:
            return value


def _round_function(secret: bytes, round_index: int, half: int, modulus: int) -> int:
    """Compute the Feistel round function. Sixteen extra bytes make modulo bias negligible."""
    digest = hashlib.shake_256(secret + b":%d:%d" % (round_index, half))
    return int.from_bytes(digest.digest(modulus.bit_length() // 8 + 16), "big")
