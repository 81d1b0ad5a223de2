"""Keyed permutations over integer domains of arbitrary size (based on Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence

FEISTEL_ROUNDS = 10


class FeistelCipher:
    """A family of keyed permutations, or their inverses if ``reverse`` is set.

    The ``tweak`` selects the permutation, so equal values from different domains are mapped independently.
    """

    def __init__(self, key: bytes, reverse: bool = False):
        self._key = hashlib.sha256(key).digest()
        self._direction = -1 if reverse else 1

    def number(
        self,
        value: int,
        bound: int,
        tweak: str,
        is_allowed: Callable[[int], bool] | None = None,
    ) -> int:
        """Map an allowed integer below ``bound`` to a different one, unless it is the only allowed value.

        A Feistel network defines a secret ordering of a square domain, and each value maps to the next
        allowed value in that ordering. Unlike a plain Feistel network, this has no accidental fixed points.
        """
        modulus = math.isqrt(bound - 1) + 1
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}:{bound}:".encode())
        digest_bytes = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}:{half}".encode())
            return int.from_bytes(state.digest(digest_bytes))

        left, right = divmod(value, modulus)
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, (left + round_function(round_index, right)) % modulus
        position = left * modulus + right
        while True:
            position = (position + self._direction) % modulus**2
            left, right = divmod(position, modulus)
            for round_index in reversed(range(FEISTEL_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            if (value := left * modulus + right) < bound and (
                is_allowed is None or is_allowed(value)
            ):
                return value

    def choices[Item](
        self, symbols: Sequence[Item], alphabets: Sequence[Sequence[Item]], tweak: str
    ) -> list[Item]:
        """Map a sequence with one symbol per alphabet to another such sequence, using mixed-radix encoding."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]
