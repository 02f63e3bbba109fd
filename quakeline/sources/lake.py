"""Partitioned Parquet layers: raw batches, the operational table and the marts.

Layout under a layer root::

    raw/<source>/batch_id=20260101T000000Z/part-*.snappy.parquet
    ods/<table>/event_date=2026-01-01/batch_id=20260101T000000Z/...
    dm/<mart>/date=2026-01-01/...

Each layer is also registered as an external catalog table over its folder,
so writes go through Spark's partition-aware insert:

* a dynamic partition overwrite replaces exactly the partitions present in
  the new rows and leaves every other partition untouched;
* a partition the new rows no longer cover (a reloaded batch that lost a
  date, or a window whose new landing is empty) is replaced by an empty
  static overwrite of that one partition, which Spark carries out.

Reads go through the catalog table, so a filter on ``batch_id`` or ``event_date``
lists only the matching folders, and a layer that was never written is empty.
A table's name follows from its folder. Opening a layer again, in this session or
a later one, finds the partitions it already has.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Iterable, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakeline.schema import (
    ADDED,
    AVG_MART_SCHEMA,
    BATCH_ID,
    COUNT_MART_SCHEMA,
    EVENT_DATE,
    ODS_SCHEMA,
    RAW_LAYER_SCHEMA,
    RAW_SCHEMA,
)

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"
EMPTYING = threading.Lock()


@contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Temporarily change session settings (dots written as ``__``)."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@contextmanager
def partitioned_write(spark: SparkSession, mode: str = "dynamic"):
    """Settings for a write rebalanced on its partition columns.

    The rebalance shuffle sends each partition value to one task (adaptive
    execution still splits a skewed value over several), so each output
    partition gets about one file. Coalescing of small shuffle partitions is
    off for the write: merged into one task, a write of many small
    partitions would create every file in sequence.
    """
    with session_conf(spark, **{OVERWRITE_MODE.replace(".", "__"): mode, COALESCE.replace(".", "__"): "false"}):
        yield


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


@dataclass
class PartitionedTable:
    """A Parquet folder partitioned by ``partition_cols``, registered as a catalog table."""

    spark: SparkSession
    path: str
    schema: T.StructType
    partition_cols: Sequence[str]
    name: str = ""
    options: dict[str, str] = field(default_factory=lambda: {"compression": "snappy"})
    #: Whether a write brings its own session settings. Writes at the same time share those of their caller.
    own_settings: bool = True

    def __post_init__(self) -> None:
        if not self.name:
            identity = f"{self.path.rstrip('/')} {self.schema.json()} {list(self.partition_cols)}"
            self.name = f"layer_{hashlib.sha256(identity.encode()).hexdigest()[:16]}"
        data_cols = [f for f in self.schema.fields if f.name not in self.partition_cols]
        part_cols = [self.schema[c] for c in self.partition_cols]
        self.table_schema = T.StructType(data_cols + part_cols)

    # -- catalog -----------------------------------------------------------
    def create(self) -> PartitionedTable:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.table_schema.fields)
        opts = ", ".join(f"'{k}' '{v}'" for k, v in self.options.items())
        parts = ", ".join(f"`{c}`" for c in self.partition_cols)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet "
            f"OPTIONS ({opts}) PARTITIONED BY ({parts}) LOCATION '{self.path}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        except Exception as error:
            # a new layer has no folder until its first write
            if "FileNotFoundException" not in str(error) and "does not exist" not in str(error):
                raise
        return self

    def drop(self) -> None:
        """Forget the catalog entry; the folder and its data stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    # -- reads -------------------------------------------------------------
    def read(self) -> DataFrame:
        """All rows, columns in the declared order; partition filters prune folders."""
        return self.spark.table(self.name).select(*self.schema.fieldNames())

    def partitions(self, where: dict[str, Iterable] | None = None) -> DataFrame:
        """Partition values present in the table, from the catalog, optionally restricted.

        Partition values of these layers (batch ids, dates) need no escaping.
        """
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        parsed = rows.select(
            *[
                F.regexp_extract("partition", f"(?:^|/){c}=([^/]*)", 1).alias(c)
                for c in self.partition_cols
            ]
        )
        typed = parsed.select(
            *[
                F.when(F.col(c) == "__HIVE_DEFAULT_PARTITION__", F.lit(None))
                .otherwise(F.col(c))
                .cast(self.schema[c].dataType)
                .alias(c)
                for c in self.partition_cols
            ]
        )
        if where:
            for c, values in where.items():
                typed = typed.where(F.col(c).isin(list(values)))
        return typed

    # -- writes ------------------------------------------------------------
    def _aligned(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.table_schema.fields])

    def append(self, rows: DataFrame) -> None:
        """Add rows; existing rows stay, nothing is deduplicated."""
        with partitioned_write(self.spark):
            self._aligned(rows).hint("rebalance", *self.partition_cols).write.insertInto(self.name, overwrite=False)

    def overwrite_partitions(self, rows: DataFrame, replace: dict[str, Iterable] | DataFrame | None = None) -> None:
        """Replace the partitions present in ``rows``; keep all others.

        ``replace`` names partition values (for example the batch ids being
        reloaded) whose existing partitions must all end up holding only the
        new rows: those the new rows no longer cover are emptied too. It may
        also be a table of whole partitions, with their partition columns.
        """
        aligned = self._aligned(rows)
        stale: list[tuple] = []
        if replace is not None:
            old_parts = replace if isinstance(replace, DataFrame) else self.partitions(replace)
            if not old_parts.isEmpty():
                new_parts = aligned.select(*self.partition_cols).distinct().alias("new")
                # a partition of rows without a date is one like any other
                same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in self.partition_cols]
                stale = [tuple(r) for r in old_parts.alias("old").join(new_parts, same, "left_anti").collect()]
        with partitioned_write(self.spark) if self.own_settings else nullcontext():
            aligned.hint("rebalance", *self.partition_cols).write.insertInto(self.name, overwrite=True)
        for values in stale:
            self._empty_partition(values)

    def remove(self, keys: DataFrame) -> None:
        """Take out the rows whose values in the columns of ``keys`` occur there, rewriting only their partitions."""
        found = self.read().join(keys, keys.columns, "left_semi")
        touched = found.select(*self.partition_cols).distinct().checkpoint(eager=True)
        if touched.isEmpty():
            return
        same = [F.col(f"stored.{c}").eqNullSafe(F.col(f"touched.{c}")) for c in self.partition_cols]
        stored = self.read().alias("stored").join(touched.alias("touched"), same, "left_semi")
        self.overwrite_partitions(stored.join(keys, keys.columns, "left_anti"), touched)

    def _empty_partition(self, values: tuple) -> None:
        spec = ", ".join(f"`{c}` = {_sql_literal(v)}" for c, v in zip(self.partition_cols, values))
        data = [f for f in self.table_schema.fields if f.name not in self.partition_cols]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data)
        # every partition column is named, so only this partition is replaced, whatever the overwrite mode;
        # such writes share one temporary folder in the table's, so only one goes on at a time
        with EMPTYING:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({spec}) SELECT {nothing} WHERE false")
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")


def raw_layer(spark: SparkSession, root: str, source: str = "quake") -> PartitionedTable:
    """The raw layer of one source, one partition per batch.

    Columns that the feed adds are entries of the map ``added``. So batches from before and
    after such a change share one table, whatever the new names are.
    """
    return PartitionedTable(spark, f"{root}/raw/{source}", RAW_LAYER_SCHEMA, [BATCH_ID]).create()


def raw_rows(raw: DataFrame, *added: str) -> DataFrame:
    """Raw rows in the feed's declared columns, followed by the ``added`` ones asked for."""
    return raw.select(*RAW_SCHEMA.fieldNames(), *[F.try_element_at(F.col(ADDED), F.lit(name)).alias(name) for name in added])


def ods_layer(spark: SparkSession, root: str, table: str = "quake", partition_cols: Sequence[str] = (EVENT_DATE, BATCH_ID)) -> PartitionedTable:
    """The operational table, by default partitioned by UTC event date and batch."""
    return PartitionedTable(spark, f"{root}/ods/{table}", ODS_SCHEMA, partition_cols).create()


def count_mart_layer(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{root}/dm/count_mart", COUNT_MART_SCHEMA, ["date"]).create()


def avg_mart_layer(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{root}/dm/avg_mart", AVG_MART_SCHEMA, ["date"]).create()


def raw_sink(raw: DataFrame, layer: PartitionedTable, batch_ids: Iterable[str] | None = None) -> None:
    """Write raw rows, replacing only the batches present (and any batch named in ``batch_ids``)."""
    if ADDED not in raw.columns:
        raw = raw.withColumn(ADDED, F.lit(None).cast(layer.schema[ADDED].dataType))
    layer.overwrite_partitions(raw, {BATCH_ID: list(batch_ids)} if batch_ids is not None else None)


def raw_scan(layer: PartitionedTable, batch_ids: Iterable[str]) -> DataFrame:
    """Rows of the chosen batches, read from their partitions only."""
    ids = list(batch_ids)
    return layer.read().where(F.col(BATCH_ID).isin(ids))


@dataclass(frozen=True)
class ObjectStore:
    """Settings of an S3-compatible store, passed as per-job Hadoop options."""

    endpoint: str | None = None
    path_style: bool = True
    access_key: str | None = None
    secret_key: str | None = None
    ssl: bool = False

    def options(self) -> dict[str, str]:
        opts = {
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.ssl).lower(),
        }
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
        if self.access_key:
            opts["fs.s3a.access.key"] = self.access_key
        if self.secret_key:
            opts["fs.s3a.secret.key"] = self.secret_key
        return opts

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = "spark.quakeline.store.") -> ObjectStore:
        def get(key: str) -> str | None:
            return spark.conf.get(prefix + key, None)

        return cls(
            endpoint=get("endpoint"),
            path_style=(get("pathStyle") or "true").lower() == "true",
            access_key=get("accessKey"),
            secret_key=get("secretKey"),
            ssl=(get("ssl") or "false").lower() == "true",
        )


def write_object_store(raw: DataFrame, uri: str, store: ObjectStore) -> None:
    """Write raw rows to a store path partitioned by batch, replacing the batches present."""
    with partitioned_write(raw.sparkSession):
        _write_store(raw, uri, store)


def _write_store(raw: DataFrame, uri: str, store: ObjectStore) -> None:
    (
        raw.hint("rebalance", BATCH_ID)
        .write.mode("overwrite")
        .options(**store.options())
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(BATCH_ID)
        .parquet(uri)
    )


def read_object_store(spark: SparkSession, uri: str, store: ObjectStore, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read raw rows back from a store path with the declared schema."""
    return spark.read.options(**store.options()).schema(schema).parquet(uri).select(schema.fieldNames())
