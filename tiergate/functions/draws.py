"""Deterministic pseudorandom values derived from a seed and a key.

``rand(seed)`` depends on partitioning and on row order, which can change after a retry. Hashing
the key gives the same value across partitions and recomputations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiergate.functions.numbers import from_cents

_FRACTION_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Per-key random value generator. Each ``salt`` produces an independent value."""

    seed: int
    key: Column

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.key)

    def fraction(self, salt: str) -> Column:
        """Return a uniform random value in the open interval (0, 1)."""
        random_bits = F.shiftrightunsigned(self._bits(salt), 64 - _FRACTION_BITS)
        return (random_bits + 0.5) / float(2**_FRACTION_BITS)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer from ``low`` to ``high``, inclusive."""
        return F.pmod(self._bits(salt), F.lit(high - low + 1)) + low

    def amount(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random amount from ``low`` to ``high``, inclusive, in one-cent steps."""
        return from_cents(self.integer(salt, low * 100, high * 100))

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        position = self.integer(salt, 1, len(values)).cast("int")
        return F.element_at(F.lit(list(values)), position)
