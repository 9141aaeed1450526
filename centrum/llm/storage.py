"""Intermediate tables and global row numbers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrum.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    The result no longer depends on the steps before it, so a lost executor
    costs a reread and not a recomputation.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id, written as text, leaves the remainder ``fold``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str, blocks: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``blocks`` tasks per group.

    Rows of a group are dealt into blocks by a hash of ``order`` and numbered
    inside their block; the counts of the blocks before it are then added.  The
    counts are groups x blocks rows, so callers must have few groups.  ``df`` is
    read twice and should be a stored table.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_n"))
        .select(*groups, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    inside = F.row_number().over(Window.partitionBy(*groups, "_block").orderBy(*order))
    return (
        dealt.withColumn("_inside", inside)
        .join(F.broadcast(offsets), [*groups, "_block"])
        .withColumn(name, (F.col("_before") + F.col("_inside") - 1).cast("long"))
        .drop("_block", "_inside", "_before")
    )
