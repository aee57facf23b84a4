"""The warehouse: staging, star schema, daily metrics and the run log as Parquet tables.

A `Warehouse` is a root folder with one folder per table. Every write goes to a
folder of its own, a load, which counts once it is finished:

    <root>/<table>/version=00000001/load=00000002-5c1f/...

So a job that stops halfway leaves a table as it was, and readers never see part
of a load. Replacing a table starts its next version, which takes over when it is
complete; earlier versions stay until someone removes them. Rows are selected and
cast by name to the table's declared schema. Staging is partitioned by landing day
and the daily metrics table by metric date within each load.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill import schemas
from ordermill.sources.workspace import matching_paths, materialize, put_marker

# Physical partition column of each partitioned table.
_PARTITIONING = {"staging_orders": "date", "daily_sales_metrics": "metric_date"}
# The file that says that a load is finished, and the end of the name of one that replaces the days it holds.
_COMPLETE, _REPLACES = "_complete", "-days"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """The warehouse tables under one root folder, written by one job at a time.

    `given` holds earlier rows of tables that lie elsewhere. They are read in
    place and never copied or changed: new rows are written under the root, and a
    table that is replaced lets go of its given rows.
    """

    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = dict(given or {})

    def path(self, name: str) -> str:
        if name not in schemas.WAREHOUSE_TABLES:
            raise KeyError(f"unknown warehouse table {name!r}")
        return f"{self.root}/{name}"

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """`df` written once under the warehouse's work folder and read back (cuts lineage)."""
        return materialize(df, f"{self.root}/_work/{label}-{uuid.uuid4().hex}")

    def loads(self, name: str) -> list[str]:
        """The folders of the finished loads that make up the table, oldest first; none if it was never written."""
        finished = [p.rsplit("/", 1)[0] for p in matching_paths(self.spark, f"{self.path(name)}/version=*/load=*/{_COMPLETE}")]
        return [p for p in finished if p.rsplit("/", 1)[0] == finished[-1].rsplit("/", 1)[0]]

    def earlier_versions(self, name: str) -> list[str]:
        """Folders of versions that were replaced. Nothing reads them but jobs that began before that."""
        current = [p.rsplit("/", 1)[0] for p in self.loads(name)[-1:]]
        return [p for p in matching_paths(self.spark, f"{self.path(name)}/version=*") if current and p < current[0]]

    def read(self, name: str) -> DataFrame:
        """The table with its declared columns: its given rows, if any, and those written under the root."""
        written = self.read_written(name)
        if name not in self.given:
            return written
        given = schemas.conform(self.given[name], written.schema)
        if replaced := self._replaced_days(name, self.loads(name)):
            given = given.where(~F.coalesce(self._day(name), F.lit(_NO_DAY)).isin(list(replaced)))
        return given.unionAll(written)

    def read_written(self, name: str, loads: list[str] | None = None) -> DataFrame:
        """The rows written under the root, or those of some `loads`, with the table's declared columns.

        A table that has never been written reads as empty.
        """
        schema, _ = schemas.WAREHOUSE_TABLES[name]
        everything = self.loads(name)
        folders = everything if loads is None else [p for p in everything if p in set(loads)]
        if not folders:
            return schemas.empty(self.spark, schema)
        stored = StructType([*schema.fields, StructField("load", StringType(), True)])
        rows = self.spark.read.schema(stored).option("basePath", folders[0].rsplit("/", 1)[0]).parquet(*folders)
        if replaced := self._replaced_days(name, everything):
            # A day counts from the last load that replaced it.
            since = F.create_map(*(F.lit(x) for pair in replaced.items() for x in pair))
            day = F.coalesce(self._day(name), F.lit(_NO_DAY))
            rows = rows.where(F.col("load") >= F.coalesce(F.element_at(since, day), F.lit("")))
        return rows.select(*schema.fieldNames())

    @staticmethod
    def _day(name: str):
        return F.col(_PARTITIONING[name]).cast("string")

    def _replaced_days(self, name: str, loads: list[str]) -> dict[str, str]:
        """For each day that was replaced, the last load that did so."""
        return {
            day.rsplit("=", 1)[1]: folder.rsplit("load=", 1)[1]
            for folder in loads
            if folder.endswith(_REPLACES)
            for day in matching_paths(self.spark, f"{folder}/{_PARTITIONING[name]}=*")
        }

    def create_tables(self, names: list[str] | None = None) -> None:
        """Drop and recreate tables, empty."""
        for name in names or list(schemas.WAREHOUSE_TABLES):
            self.overwrite(name, schemas.empty(self.spark, schemas.WAREHOUSE_TABLES[name][0]))

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows, cast by name to the table's types. Returns the rows written."""
        return self._write(name, df)

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace the whole table with `df`, which may be computed from it. Returns the rows written."""
        written = self._write(name, df, new_version=True)
        self.given.pop(name, None)
        return written

    def append_all(self, batches: dict[str, DataFrame]) -> dict[str, int]:
        """Append to several tables at once, as concurrent Spark jobs. Returns rows per table.

        The writes must not depend on one another (each reads nothing the others
        write). Every write finishes before this returns; the first error, if
        any, is raised after all have finished.
        """
        if not batches:
            return {}
        with ThreadPoolExecutor(max_workers=len(batches)) as pool:
            futures = {name: pool.submit(self.append, name, df) for name, df in batches.items()}
        return {name: f.result() for name, f in futures.items()}

    def overwrite_partitions(self, name: str, df: DataFrame) -> int:
        """Replace only the days `df` has rows for, all at once; every other day stays as stored."""
        return self._write(name, df, kind=_REPLACES)

    def _write(self, name: str, df: DataFrame, new_version: bool = False, kind: str = "") -> int:
        schema, _ = schemas.WAREHOUSE_TABLES[name]
        out = schemas.conform(df, schema)
        part = _PARTITIONING.get(name)
        # Folders of loads that never finished keep their numbers.
        begun = matching_paths(self.spark, f"{self.path(name)}/version=*/load=*")
        version, load = (int(n) for n in re.search(r"version=(\d+)/load=(\d+)", begun[-1]).groups()) if begun else (1, 0)
        if new_version:
            version, load = version + 1, 0
        elif finished := self.loads(name):
            # A newer version that never finished doesn't count.
            version = int(re.search(r"version=(\d+)/", finished[-1])[1])
            load = max(int(re.search(r"load=(\d+)", p)[1]) for p in begun if f"/version={version:08d}/" in p)
        folder = f"{self.path(name)}/version={version:08d}/load={load + 1:08d}-{uuid.uuid4().hex[:8]}{kind}"
        writer = (out.hint("rebalance", part) if part else out).write
        (writer.partitionBy(part) if part else writer).parquet(folder)
        put_marker(self.spark, f"{folder}/{_COMPLETE}")
        # Parquet keeps row counts in its file footers, so no column is read for this.
        return self.spark.read.schema(schema).parquet(folder).count()

    def unbuilt_loads(self) -> list[str]:
        """The loads of staging that no finished star build has seen."""
        built = {p.rsplit("/", 1)[1] for p in matching_paths(self.spark, f"{self.root}/_built/*")}
        return [p for p in self.loads("staging_orders") if _label(p) not in built]

    def note_built(self, loads: list[str]) -> None:
        """Note that the star holds the orders of these staging loads."""
        for folder in loads:
            put_marker(self.spark, f"{self.root}/_built/{_label(folder)}")

    def register_views(self) -> list[str]:
        """Expose every table as a temporary view named after it."""
        for name in schemas.WAREHOUSE_TABLES:
            self.read(name).createOrReplaceTempView(name)
        return list(schemas.WAREHOUSE_TABLES)

    def sql(self, text: str, args: dict | None = None) -> DataFrame:
        """Run user SQL over the warehouse tables, exposed as views under their names.

        Values go in through `args` as named parameters (`:name`), never by
        formatting them into the text.
        """
        self.register_views()
        return self.spark.sql(text, args=args or {})


def _label(folder: str) -> str:
    """A load's version and name as one word."""
    return "-".join(re.search(r"version=(\d+)/load=(.+)$", folder).groups())
