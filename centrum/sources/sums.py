"""Totals maintained batch by batch without rewriting them.

Each batch adds one small table of partial aggregates; readers combine them.  A
marker file per batch, created only if it isn't there yet, names the folder that
counts for it.  A batch that comes again, or that stopped before its marker, thus
changes nothing.  ``compact`` folds all tables so far into one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.session import create_file, path_exists

COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


class BatchTotals:
    """Aggregates by ``keys``; ``values`` maps each value column to sum, min or max.

    One writer at a time is assumed for ``compact``; commits may race, and one wins.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], values: dict[str, str]):
        self.spark, self.root, self.keys, self.values = spark, root.rstrip("/"), keys, values
        self.schema = T.StructType([schema[c] for c in [*keys, *values]])

    def _generation(self) -> int:
        """How often the tables have been compacted."""
        number = 0
        while path_exists(self.spark, f"{self.root}/generations/{number + 1}"):
            number += 1
        return number

    def _marker(self, batch: str) -> str:
        return f"{self.root}/batches/batch-{quote(str(batch), safe='')}"

    def _combined(self, rows: DataFrame, *per: str) -> DataFrame:
        combined = rows.groupBy(*per, *self.keys).agg(*[COMBINE[how](c).alias(c) for c, how in self.values.items()])
        return combined.select(*per, *[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def is_committed(self, batch: str) -> bool:
        return path_exists(self.spark, self._marker(batch))

    def commit(self, batch: str, rows: DataFrame) -> bool:
        """Add the rows of a batch; returns False, and adds nothing, if it was added before."""
        if self.is_committed(batch):
            return False
        generation, run = self._generation(), uuid.uuid4().hex
        self._combined(rows).write.parquet(f"{self.root}/parts/{generation}/run={run}")
        return create_file(self.spark, self._marker(batch), f"{quote(str(batch), safe='')} {run}\n")

    def commit_each(self, batches: Sequence[str], rows_of: Callable[[list[str]], DataFrame]) -> list[str]:
        """Add several batches in one job; returns those that were new.

        ``rows_of`` gives the rows of the new ones, with their batch in the column
        ``batch``.  Every batch gets a table and a marker of its own, as if added alone.
        Only one caller at a time may use this.
        """
        new = [b for b in dict.fromkeys(batches) if not self.is_committed(b)]
        if not new:
            return []
        load, generation = uuid.uuid4().hex, self._generation()
        run = F.md5(F.concat(F.lit(load), F.col("batch")).cast("binary"))
        # One task per table, or several for a large one, instead of a file from every task in every table.
        summed = self._combined(rows_of(new), "batch").hint("rebalance", "batch")
        summed.withColumn("run", run).drop("batch").write.mode("append").partitionBy("run").parquet(f"{self.root}/parts/{generation}")
        return [b for b in new if create_file(self.spark, self._marker(b), f"{quote(str(b), safe='')} {hashlib.md5((load + b).encode()).hexdigest()}\n")]

    def partials(self, new: Sequence[str] = ()) -> DataFrame:
        """The partial aggregates that count, several rows for a key.

        With ``new`` batches, the column ``step`` has the place of a row's batch among
        them, from 1, and 0 for all other batches.
        """
        generation = self._generation()
        path = f"{self.root}/parts/{generation}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], T.StructType([*self.schema.fields, *([T.StructField("step", T.IntegerType())] if new else [])]))
        fields = T.StructType([*self.schema.fields, T.StructField("run", T.StringType())])
        valid = self.spark.read.text(f"{self.root}/batches").select(F.split("value", " ")[1].alias("run"), F.split("value", " ")[0].alias("batch"))
        if generation:
            folded = self.spark.read.text(f"{self.root}/generations/{generation}").select(F.col("value").alias("run"), F.lit("").alias("batch"))
            valid = valid.unionByName(folded)
        rows = self.spark.read.schema(fields).parquet(path)
        if not new:
            return rows.join(valid, "run", "left_semi").select(*self.schema.names)
        step = F.array_position(F.lit([quote(str(b), safe="") for b in new]), F.col("batch")).cast("int")
        return rows.join(valid.select("run", step.alias("step")), "run").select(*self.schema.names, "step")

    def totals(self) -> DataFrame:
        """One row per key over all batches committed so far."""
        return self._combined(self.partials())

    def compact(self) -> None:
        """Fold the partial tables into one, which later reads start from.

        The folders of earlier generations stay until their owner deletes them.
        """
        generation, run = self._generation() + 1, uuid.uuid4().hex
        self.totals().write.parquet(f"{self.root}/parts/{generation}/run={run}")
        create_file(self.spark, f"{self.root}/generations/{generation}", f"{run}\n")
