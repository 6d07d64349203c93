"""Keyed permutations of any finite range, using a Feistel network with cycle walking.

Follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002), with keyed SHAKE-256 as
the round function.
"""

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelCipher:
    """Encrypts each value to another in the same range, or decrypts if ``backwards`` is set."""

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if backwards else 1

    def move(self, value: int, size: int, tweak: str) -> int:
        """Return the successor of ``value`` in a keyed, per-tweak cyclic order of ``range(size)``.

        Unlike an arbitrary permutation, this has no fixed points when ``size`` is above 1.
        """
        rank = self._permute(value, size, tweak, inverse=False)
        return self._permute((rank + self._step) % size, size, tweak, inverse=True)

    def move_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply ``move`` to the symbols as one mixed-radix number, keeping each in its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.move(value, math.prod(map(len, alphabets)), tweak)
        output_symbols = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            output_symbols.append(alphabet[digit])
        return output_symbols[::-1]

    def _permute(self, value: int, size: int, tweak: str, inverse: bool) -> int:
        """Permute over the smallest square domain covering the range, cycle walking back into it."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}:{size:x}:".encode())

        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_idx}:{half:x}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 9))

        while True:
            left, right = divmod(value, modulus)
            if inverse:
                for round_idx in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value
