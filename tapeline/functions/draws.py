"""Seeded random values that are deterministic per row, regardless of which task computes them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class DeterministicRandom:
    """Generates pseudorandom values by hashing a seed, a salt and a unique key column.

    Unlike ``rand()``, the values are stable across row ordering, partitioning and task retries.
    Different salts produce independent values.
    """

    key: str
    seed: int = 0

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return an integer from 0 (inclusive) to ``bound`` (exclusive)."""
        return F.pmod(F.xxhash64(F.lit(self.seed), F.lit(salt), self.key), F.lit(bound))

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        return (self.below(salt, high - low + 1) + low).cast("int")

    def one_of(self, salt: str, options: Sequence[str]) -> Column:
        """Choose one of the options with uniform probability."""
        return F.get(F.lit(list(options)), self.between(salt, 0, len(options) - 1))

    def by_chance(
        self, salt: str, outcomes: Iterable[tuple[float, Column]], otherwise: Column
    ) -> Column:
        """Sample from ``(probability, value)`` pairs; ``otherwise`` gets the remaining probability."""
        draw = self.below(salt, _RESOLUTION)
        result = F.when(F.lit(False), otherwise)
        threshold = 0
        for probability, value in outcomes:
            threshold += round(probability * _RESOLUTION)
            result = result.when(draw < threshold, value)
        if threshold > _RESOLUTION:
            raise ValueError(f"the chances for {salt!r} add up to more than 1")
        return result.otherwise(otherwise)
