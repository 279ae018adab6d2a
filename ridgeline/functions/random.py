"""Seeded, layout-independent randomness.

``uniform(seed, salt, id)`` is a number in [0, 1) computed from the row's key alone, so a
sample, split or draw is the same on any number of partitions, in any file order and on
every rerun. Each purpose passes its own ``salt`` so that, for example, a split and a
bootstrap drawn with the same seed are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """A uniform [0, 1) value hashed from ``seed``, ``salt`` and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c
                                                      for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def standard_normal(seed: int, salt: str, *cols: Column | str) -> Column:
    """A standard normal value from two hashed uniforms (Box-Muller)."""
    u1 = uniform(seed, salt + ":n1", *cols)
    u2 = uniform(seed, salt + ":n2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(6.283185307179586) * u2)
