"""Table sinks: plain replaced tables, and tables merged batch by batch.

Without a transactional table format, a merge is made safe by writing each
version to its own folder and recording it in a small commit log afterwards.
Readers only trust versions named in the log, so a run that stops between
the two writes leaves nothing visible and is simply redone; a batch key
already in the log is never merged again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.session import create_file, path_exists, read_file, work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result below the session's checkpoint folder and read it back.

    What follows no longer depends on the steps before it, so a lost executor costs a
    reread and not a recomputation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier result."""
    df.write.mode("overwrite").parquet(path)


def replace_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table as read back."""
    write_table(df, path)
    return spark.read.parquet(path)


class SnapshotTable:
    """A table replaced whole by each merge, with a log of the batch keys merged.

    The log has one small file per version, which names the version's folder and
    batch keys; a version counts once that file exists.  A marker per key is made
    afterwards, so that looking up a key or the latest version takes a few file
    lookups however long the log is.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._latest: int | None = None

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_log/versions/{version}"

    def _mark(self, version: int, keys: Sequence[str]) -> None:
        for key in keys:
            create_file(self.spark, f"{self.root}/_log/keys/key-{quote(key, safe='')}", f"{version}\n")

    def latest_version(self) -> int:
        """The number of versions, found by doubling and halving steps."""
        if self._latest is None:
            found, step = 0, 1
            while path_exists(self.spark, self._version_file(found + step)):
                found, step = found + step, step * 2
            while step > 1:
                step //= 2
                if path_exists(self.spark, self._version_file(found + step)):
                    found += step
            if found:
                # The run that wrote this version may have stopped before its markers.
                self._mark(found, self._entry(found)[1])
            self._latest = found
        return self._latest

    def _entry(self, version: int) -> tuple[str, list[str]]:
        """A version's folder and batch keys."""
        folder, *keys = read_file(self.spark, self._version_file(version)).splitlines()
        return folder, [unquote(k) for k in keys]

    def is_merged(self, batch_key: str) -> bool:
        self.latest_version()
        return path_exists(self.spark, f"{self.root}/_log/keys/key-{quote(batch_key, safe='')}")

    def read(self) -> DataFrame:
        version = self.latest_version()
        path = f"{self.root}/{self._entry(version)[0]}" if version else None
        if path is None or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def _commit(self, folder: str, keys: list[str]) -> None:
        version = self.latest_version() + 1
        if not create_file(self.spark, self._version_file(version), "\n".join([folder, *[quote(k, safe="") for k in keys]])):
            raise RuntimeError(f"another run has written version {version} of {self.root}")
        self._latest = version
        self._mark(version, keys)

    def _pending(self, batch_keys: Sequence[str]) -> list[str]:
        return [k for k in dict.fromkeys(batch_keys) if not self.is_merged(k)]

    def merge(self, batch_keys: list[str] | str, combine: Callable[[DataFrame, list[str]], DataFrame]) -> list[str]:
        """Replace the table with ``combine(current, pending_keys)`` for the keys not merged yet.

        Returns the keys merged by this call (none if all were merged before).
        """
        pending = self._pending([batch_keys] if isinstance(batch_keys, str) else batch_keys)
        if pending:
            folder = f"tables/{uuid.uuid4().hex}"
            write_table(combine(self.read(), pending).select(*self.schema.names), f"{self.root}/{folder}")
            self._commit(folder, pending)
        return pending

    def replace_each(self, batch_keys: Sequence[str], tables: Callable[[list[str]], DataFrame]) -> list[str]:
        """Replace the table after every batch not merged yet, with all new tables made in one job.

        ``tables(pending_keys)`` gives the rows of the new tables; its column ``step``
        tells the batch, from 1.  Returns the keys merged by this call.
        """
        pending = self._pending(batch_keys)
        if pending:
            folder = f"tables/{uuid.uuid4().hex}"
            tables(pending).select(*self.schema.names, "step").write.partitionBy("step").parquet(f"{self.root}/{folder}")
            for step, key in enumerate(pending, 1):
                self._commit(f"{folder}/step={step}", [key])
        return pending


class LedgeredAppends:
    """Append-only tables fed in runs, with a ledger of the source files loaded.

    Each run writes its rows under ``run=<id>`` of every output table, then
    records the files it loaded.  Run ids should start with a letter so that
    partition discovery reads them as strings.  Rows of a run missing from the ledger are
    ignored by readers and their files are loaded again by the next run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _ledger(self) -> str:
        return f"{self.root}/_loaded_files"

    def loaded_files(self) -> DataFrame | None:
        if not path_exists(self.spark, self._ledger):
            return None
        return self.spark.read.parquet(self._ledger)

    def pending(self, df: DataFrame, file_col: str = "file_name") -> DataFrame:
        """Rows of ``df`` whose source file has not been loaded yet."""
        loaded = self.loaded_files()
        if loaded is None:
            return df
        done = loaded.select(F.col("file_name").alias(file_col)).distinct()
        return df.join(done, on=file_col, how="left_anti")

    def append(
        self, run_id: str, outputs: dict[str, DataFrame], files: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> None:
        for name, frame in outputs.items():
            writer = frame.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(f"{self.root}/{name}/run={run_id}")
        files.select("file_name").distinct().write.mode("overwrite").parquet(f"{self._ledger}/run={run_id}")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The committed rows of output table ``name``."""
        path = f"{self.root}/{name}"
        loaded = self.loaded_files()
        if loaded is None or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        runs = loaded.select("run").distinct()
        stored = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(path)
        return rows.join(runs, on="run", how="left_semi").select(*[f.name for f in schema.fields])
