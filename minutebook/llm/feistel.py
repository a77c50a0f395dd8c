"""Keyed, format-preserving permutations of integers and strings, built on a Feistel network."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Permuter:
    """Derives one permutation per ``domain`` and size. Set ``backwards`` to apply the inverse."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def number(
        self,
        domain: str,
        value: int,
        size: int,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map ``value`` to a different valid integer below ``size``, or to itself if none exists.

        The cipher defines a secret ordering of the range, and each value maps to the next valid
        one in that ordering. This avoids the occasional fixed points of direct encryption.
        """
        seed = b"%d:%b:%b:%x" % (len(self.key), self.key, domain.encode(), size)
        keyed_hash = hashlib.shake_256(seed)
        position = _encrypt(keyed_hash, value, size, range(_ROUNDS), 1)
        while True:
            position = (position + (-1 if self.backwards else 1)) % size
            if is_valid(
                value := _encrypt(keyed_hash, position, size, range(_ROUNDS)[::-1], -1)
            ):
                return value

    def choices(
        self, domain: str, values: Sequence, options: Sequence[Sequence]
    ) -> list:
        """Permute ``values`` as one mixed-radix integer, keeping each within its own options."""
        encoded = 0
        for value, allowed in zip(values, options):
            encoded = encoded * len(allowed) + allowed.index(value)
        encoded = self.number(domain, encoded, math.prod(map(len, options)))
        permuted = []
        for allowed in reversed(options):
            encoded, index = divmod(encoded, len(allowed))
            permuted.append(allowed[index])
        return permuted[::-1]

    def characters(self, domain: str, text: str, *alphabets: str) -> str:
        """Permute characters within their own alphabets.

        Characters outside ``alphabets`` pass through unchanged and do not affect the permutation.
        """
        alphabet_by_char = {
            char: alphabet for alphabet in alphabets for char in alphabet
        }
        chars = [char for char in text if char in alphabet_by_char]
        permuted = iter(
            self.choices(domain, chars, [alphabet_by_char[char] for char in chars])
        )
        return "".join(
            next(permuted) if char in alphabet_by_char else char for char in text
        )


def _encrypt(keyed_hash, value: int, size: int, rounds: range, sign: int) -> int:
    """Apply Feistel rounds on a square domain, cycle-walking until the result is below ``size``."""
    modulus = math.isqrt(size - 1) + 1
    digest_size = modulus.bit_length() // 8 + 9
    while True:
        halves = list(divmod(value, modulus))
        for round_index in rounds:
            round_hash = keyed_hash.copy()
            round_hash.update(b":%d:%x" % (round_index, halves[1 - round_index % 2]))
            halves[round_index % 2] += sign * int.from_bytes(
                round_hash.digest(digest_size)
            )
            halves[round_index % 2] %= modulus
        if (value := halves[0] * modulus + halves[1]) < size:
            return value
