"""Reproducible per-row random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_draw(seed: int, id_col: Column) -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed`` and the row id.

    The first 8 hex digits of ``md5('<seed>:<id>')``, read as an integer and
    divided by 2^32.  It does not depend on partitioning, task retries or
    row order, so a sample drawn with it can be recomputed at will.
    """
    text = F.concat_ws(":", F.lit(str(seed)), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)
