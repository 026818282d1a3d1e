"""A writable view over the stored tables.

The given tables (``base``) are never modified. Appends to a fact go to new
batch folders below ``root``, partitioned by the fact's day, so that a load that
compares itself with one day reads that day's files only; a fact is read as the
base table plus every appended batch. Rows appended to a keyed table are
changes: the newest row of a key counts, and now and then they are merged into a
new version. Months of a fact can be retired: a record of a few bytes keeps
readers out of them, and no remaining row is written anew. Days are replaced in
the same way, by a batch and a record that retires what they held before. A
table that is rewritten gets a new version folder, then a new
numbered pointer that names the version and the batches it already holds. The
highest number counts, so readers always see a complete version and a failed
rewrite leaves the previous one in force. A load that must count whole or not at
all appends through its own view (:meth:`Warehouse.open_load`); others see its
batches once it has finished, never those of a load that broke off. Rewrites of one table must not run at
the same time. ``root`` must be shared storage on a cluster (see
:func:`tezgah.session.fresh_dir`).
"""

from __future__ import annotations

import time
import uuid
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tezgah.schemas import DATE_COLUMNS, TABLE_SCHEMAS
from tezgah.sources.tables import read_table


POINTER = "number long, path string, batches array<string>, stored string"
RETIRED = "start date, end date, before string, load string"
LOADS = "load string, stream string, batch_id long"
DIRECT = "direct"
"""Load name of batches that count at once."""
PARTITIONED = ["price_snapshots", "appliance_prices", "fuel_prices"]
"""Facts whose batches are partitioned by day."""
KEYS = {"market_products": ["market", "market_sku"]}
"""Tables whose appended rows replace those with the same key."""
MOST_CHANGES = 50
"""Batches of changes that readers merge themselves before a new version holds them."""


def now_mark() -> str:
    """A text that sorts after those made before it."""
    return f"b{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


class Warehouse:
    def __init__(self, spark: SparkSession, base: str, root: str, load: str = DIRECT):
        self.spark = spark
        self.base = base.rstrip("/")
        self.root = root.rstrip("/")
        self.load = load

    def open_load(self) -> Warehouse:
        """A view whose appended batches only it sees until :meth:`finish`."""
        return Warehouse(self.spark, self.base, self.root, f"load-{uuid.uuid4().hex}")

    def finish(self, stream: str, batch_id: int) -> None:
        """Make this load's batches count, as those of a stream's micro-batch."""
        self.spark.createDataFrame([(self.load, stream, batch_id)], LOADS).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{self.root}/finished/{self.load}")

    def finished_loads(self) -> DataFrame:
        """One row per finished load: its name, stream and micro-batch."""
        path = f"{self.root}/finished/*"
        return self.spark.read.schema(LOADS).parquet(path) if _exists(self.spark, path) \
            else self.spark.createDataFrame([], LOADS)

    def _added(self, name: str) -> DataFrame | None:
        """Appended batches that count for this view, if there are any."""
        reader = self.spark.read
        if name in TABLE_SCHEMAS:  # known, so no file has to be opened to find out
            places = T.StructType().add("load", "string").add("batch", "string")
            reader = reader.schema(T.StructType(TABLE_SCHEMAS[name].fields + places.fields))
        try:
            added = reader.parquet(self._batches(name))
        except AnalysisException:
            return None
        loads = [r.load for r in self.finished_loads().select("load").collect()]
        loads += [load for r in self._retired(name) for load in r.loads]
        return added.where(F.col("load").isin(DIRECT, self.load, *loads))

    def loaded(self, name: str) -> DataFrame:
        """Rows of a table that finished loads appended, with stream and batch_id."""
        added = self._added(name)
        if added is None:
            return self.read(name).limit(0).withColumns({"stream": F.lit(""), "batch_id": F.lit(0).cast("long")})
        return added.join(F.broadcast(self.finished_loads()), "load").drop("load", "batch")

    def _batches(self, name: str) -> str:
        return f"{self.root}/{name}/batches"

    def _pointer(self, name: str) -> str:
        return f"{self.root}/{name}/current"

    def _current(self, name: str) -> Row | None:
        """The pointer in force: number, path and the batches that path holds."""
        if not _exists(self.spark, f"{self._pointer(name)}/*"):
            return None
        return self.spark.read.schema(POINTER).parquet(f"{self._pointer(name)}/*").orderBy(F.desc("number")).first()

    def current_version(self, name: str) -> str | None:
        current = self._current(name)
        return current.path if current else None

    def read(self, name: str) -> DataFrame:
        """The table as it stands: its current version or base, plus appended batches, without retired months."""
        schema = TABLE_SCHEMAS.get(name)
        current = self._current(name)
        if current is not None:
            df = self.spark.read.parquet(current.path)
        else:
            df = read_table(self.spark, self.base, name)
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        retired = self._retired(name)
        since = F.lit(current.stored if current else "")
        df = self._without(df, name, retired, since)
        added = self._added(name)
        if added is not None:
            if current is not None:
                added = added.where(~F.col("batch").isin(current.batches))
            if name in KEYS:
                rows = df.withColumn("_stored", since).unionByName(added.select(*df.columns, F.col("batch").alias("_stored")))
                newest = F.max_by(F.struct(*df.columns), "_stored").alias("row")
                return rows.groupBy(*KEYS[name]).agg(newest).select("row.*")
            df = df.unionByName(self._without(added, name, retired, F.col("batch")).select(*df.columns))
        return df

    def read_days(self, name: str, batch: DataFrame) -> DataFrame:
        """The fact's rows of the days that occur in ``batch``, which has the fact's date column.

        The days, at most one for each calendar day, are collected, so the scan
        names them and skips the files of all others.
        """
        column = DATE_COLUMNS[name]
        days = [r[0] for r in batch.select(column).where(F.col(column).isNotNull()).distinct().collect()]
        return self.read(name).where(F.col(column).isin(days) if days else F.lit(False))

    def retire(self, name: str, months: list, before: str) -> None:
        """Leave out the fact's rows of the given months that were stored before ``before``.

        Rows of these months that are loaded later count until they are retired in turn.
        """
        self._retire(name, [(month, (month.replace(day=1) + timedelta(days=31)).replace(day=1)) for month in months], before)

    def _retire(self, name: str, spans: list[tuple[date, date]], before: str, load: str | None = None) -> None:
        rows = self.spark.createDataFrame([(*span, before, load) for span in spans], RETIRED)
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{name}/retired/{now_mark()}")

    def replace_days(self, name: str, rows: DataFrame, days: list[date]) -> None:
        """Put ``rows``, which are of the given days, in place of all rows that the fact holds for these days.

        One small record makes the new rows count and the old ones not, so
        readers see either all or nothing of it. Other days are not written.
        """
        spans: list[tuple[date, date]] = []
        for day in sorted(days):
            first = spans.pop()[0] if spans and spans[-1][1] == day else day
            spans.append((first, day + timedelta(days=1)))
        if spans:
            before, hidden = now_mark(), self.open_load()
            hidden.append(name, rows)
            self._retire(name, spans, before, hidden.load)

    def _retired(self, name: str) -> list[Row]:
        """Each retired span of days, with the last time it was retired and the loads that took its place."""
        path = f"{self.root}/{name}/retired/*"
        if name not in PARTITIONED or not _exists(self.spark, path):
            return []
        return self.spark.read.schema(RETIRED).parquet(path).groupBy("start", "end").agg(
            F.max("before").alias("before"), F.collect_set("load").alias("loads")).collect()

    def _without(self, df: DataFrame, name: str, retired: list[Row], stored: Column) -> DataFrame:
        for span in retired:
            day = F.col(DATE_COLUMNS[name])
            df = df.where((day < F.lit(span.start)) | (day >= F.lit(span.end)) | day.isNull() | (stored >= span.before))
        return df

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new batch of ``name``; returns the written rows,
        read back, so later reads do not recompute them."""
        path = f"{self._batches(name)}/load={self.load}/batch={now_mark()}"
        day = DATE_COLUMNS[name] if name in PARTITIONED else None
        if day is None:
            rows.write.mode("errorifexists").parquet(path)
        else:
            # One file for each day, or several for a very large one.
            rows.hint("rebalance", day).write.mode("errorifexists").partitionBy(day).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def settle(self, name: str) -> None:
        """Merge a keyed table's changes into a new version once there are many."""
        added, current = self._added(name), self._current(name)
        batches = set() if added is None else {r[0] for r in added.select("batch").distinct().collect()}
        if len(batches - set(current.batches if current else [])) > MOST_CHANGES:
            self.replace(name, self.read(name))

    def write_side(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows of a side output (such as quarantined records) as a batch."""
        return self.append(name, rows)

    def replace(self, name: str, table: DataFrame) -> DataFrame:
        """Write a new complete version of ``name``, made from all its rows so far, and make it current."""
        stored = now_mark()
        added = self._added(name)
        held = [] if added is None else [r[0] for r in added.select("batch").distinct().collect()]
        current = self._current(name)
        number = current.number + 1 if current else 1
        path = f"{self.root}/{name}/version={uuid.uuid4().hex}"
        table.write.mode("errorifexists").parquet(path)
        self.spark.createDataFrame([(number, path, held, stored)], POINTER).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{self._pointer(name)}/{number:09d}")
        return self.spark.read.parquet(path)
