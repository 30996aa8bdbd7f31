"""Repeatable per-row random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(key: Column | str, seed: int = 0) -> Column:
    """A uniform draw in [0, 1) derived from a hash of ``key`` and ``seed``.

    Unlike ``rand(seed)`` it does not depend on how the rows are partitioned, so a
    rerun or a retried task draws the same value for the same row.
    """
    c = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(c, F.lit(seed))
    # Keep 53 bits so the quotient is an exact double in [0, 1).
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
