"""Catalog sinks.

Each written table lands in a folder of its own, so a run never overwrites
the files it is reading and a failed run leaves the earlier state intact.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_sync.session import as_timestamp


def full_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace every row of the table at ``path`` with ``df``; with
    ``partition_by``, one folder per value.  A value's rows are gathered in one
    file, or in several written side by side where they, or the values
    shuffled with them, are many.  Without rows there is one empty file, which
    keeps the columns."""
    if partition_by:
        df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        if df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
            df.limit(0).write.mode("overwrite").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` (creating it when absent)."""
    df.write.mode("append").parquet(path)


MANIFEST = "seq long, run string, table string, paths array<string>"


class CatalogStore:
    """Versioned catalog tables under one root folder.

    A version of a table is a list of folders of Parquet files.  ``replace``
    writes the table's next state to a new folder; ``append`` writes the new
    rows to a new folder and adds it to the list, so no version is ever
    changed after it is written.  Every new version is recorded in a
    manifest beside the tables (order, run instant, table, folders).  Within
    a run (:meth:`begin_run` ... :meth:`commit`) the records are written in
    one piece at the commit, so a run that stops before it leaves the
    manifest as the last completed run left it; :meth:`open` with
    ``before_run`` also ignores completed runs at or after that instant.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run: str | None = None
        self._current: dict[str, list[str]] = {}
        self._pending: list[tuple] = []
        self._noting = Lock()  # steps may finish at once, and Spark's writers must not share a folder

    @classmethod
    def open(cls, spark: SparkSession, root: str, before_run=None, create: bool = False) -> CatalogStore:
        """The store at ``root`` as its manifest records it; with
        ``before_run``, as it stood before any run at or after that instant.
        A root without a manifest is an error, unless ``create`` asks for a
        new, empty store there."""
        store = cls(spark, root)
        try:
            m = spark.read.schema(MANIFEST).json(f"{store.root}/_manifest")
            if before_run is not None:
                m = m.where(F.col("run").isNull() | (F.col("run") < _run_label(before_run)))
            latest = m.groupBy("table").agg(F.max_by("paths", "seq").alias("paths")).collect()
        except AnalysisException as error:
            if create and error.getCondition() == "PATH_NOT_FOUND":
                return store
            raise
        store._current = {r["table"]: list(r["paths"]) for r in latest}
        return store

    def begin_run(self, as_of, resume: bool = False) -> dict[str, DataFrame]:
        """Label the versions written from now on with the run instant and
        hold their manifest records until :meth:`commit`.

        With ``resume``, takes over and returns the tables of the steps that an
        attempt at the same instant finished before it stopped."""
        self.run = _run_label(as_of)
        self._pending = self._finished_steps() if resume else []
        self._current.update({name: list(paths) for _, _, name, paths in self._pending})
        return {name: self.read(name) for _, _, name, _ in self._pending}

    def finish_step(self, tables: Iterable[str]) -> None:
        """Note that ``tables`` are whole, so that a stopped run can go on behind them."""
        with self._noting:
            self._write_manifest([row for row in self._pending if row[2] in tables], "_steps")

    def _finished_steps(self) -> list[tuple]:
        """The noted tables of this run instant that no commit has taken in yet."""
        try:
            steps = self.spark.read.schema(MANIFEST).json(f"{self.root}/_steps").where(F.col("run") == self.run)
            rows = steps.groupBy("table").agg(F.max_by(F.struct("*"), "seq").alias("s")).select("s.*").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        done = {tuple(paths) for paths in self._current.values()}
        return sorted(tuple(r) for r in rows if tuple(r["paths"]) not in done)

    def commit(self) -> None:
        """Write the run's manifest records in one piece and end the run."""
        self._write_manifest(self._pending)
        self._pending = []
        self.run = None

    def _write_manifest(self, rows: list[tuple], name: str = "_manifest") -> None:
        if rows:
            self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(f"{self.root}/{name}")

    def path(self, name: str) -> list[str] | None:
        return self._current.get(name)

    def read(self, name: str, empty: DataFrame | None = None) -> DataFrame:
        paths = self._current.get(name)
        if paths is None:
            if empty is None:
                raise KeyError(name)
            return empty
        return self.spark.read.parquet(*paths)

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def _record(self, name: str, paths: list[str]) -> DataFrame:
        row = (time.time_ns(), self.run, name, paths)
        if self.run is None:
            self._write_manifest([row])
        else:
            self._pending.append(row)
        self._current[name] = paths
        return self.read(name)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        p = self._new_folder(name)
        full_refresh(df, p, partition_by)
        return self._record(name, [p])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        old = self._current.get(name)
        if old is None:
            return self.replace(name, rows)
        p = self._new_folder(name)
        full_refresh(rows, p)
        return self._record(name, old + [p])

    def snapshot(self) -> dict[str, list[str]]:
        """The current version of every table."""
        return {k: list(v) for k, v in self._current.items()}

    def restore(self, versions: dict[str, list[str]]) -> None:
        """Make ``versions`` (from :meth:`snapshot`) current again."""
        self._current = {k: list(v) for k, v in versions.items()}


def _run_label(as_of) -> str:
    return as_timestamp(as_of).strftime("%Y-%m-%d %H:%M:%S")
