"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on how rows are partitioned. Hashing the key instead keeps each row's values stable across
repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_PROBABILITY_RESOLUTION = 10**12


@dataclass(frozen=True)
class KeyedRandom:
    """Uniform random generator for the row identified by ``key``. Draws with different names are independent."""

    key: Column
    seed: int | str

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer from ``low`` to ``high``, inclusive."""
        if high < low:
            raise ValueError(f"cannot draw {name} from the empty range {low}..{high}")
        return (
            F.pmod(
                F.xxhash64(F.lit(f"{self.seed}/{name}"), self.key),
                F.lit(high - low + 1),
            )
            + low
        )

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``. Options must not contain ``|``."""
        options_array = F.split(F.lit("|".join(options)), r"\|")
        return F.element_at(
            options_array, self.integer(name, 1, len(options)).cast("int")
        )

    def chance(self, name: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.integer(name, 1, _PROBABILITY_RESOLUTION) <= round(
            probability * _PROBABILITY_RESOLUTION
        )

    def distinct_number(self, name: str, digits: int) -> Column:
        """Map each key in ``[0, 10 ** digits)`` to a unique pseudorandom integer in the same range.

        Uses a Feistel permutation: each round adds a hash of one half of the digits to the other half. Rounds are
        invertible, so distinct keys never collide and there is no need to track assigned values.
        """
        high_size = 10 ** (digits // 2)
        low_size = 10 ** (digits - digits // 2)
        high = F.call_function("div", self.key, F.lit(low_size))
        low = self.key % low_size
        high = (
            high + KeyedRandom(low, self.seed).integer(f"{name}/1", 0, high_size - 1)
        ) % high_size
        low = (
            low + KeyedRandom(high, self.seed).integer(f"{name}/2", 0, low_size - 1)
        ) % low_size
        high = (
            high + KeyedRandom(low, self.seed).integer(f"{name}/3", 0, high_size - 1)
        ) % high_size
        return high * low_size + low
