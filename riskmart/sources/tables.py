"""Reading raw tables and writing marts.

Raw tables are Parquet, one ``<name>.parquet`` file or folder per table under a
source location. Marts are Parquet folders under a warehouse location: by default
the session's ``spark.sql.warehouse.dir`` (on a cluster, shared storage), or
``riskmart.warehouse.dir`` when that setting is present.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskmart.sources.schemas import RAW_SCHEMAS

WAREHOUSE_SETTING = "riskmart.warehouse.dir"


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


# Raw tables whose columns were checked, by application.
_checked: set[tuple[str, str]] = set()


class SourceSchemaError(ValueError):
    """A raw table lacks declared columns."""


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan raw table ``name`` under ``location`` with its explicit schema.

    A declared column that the files don't have is an error: read with the schema alone, a renamed column would be all
    NULL. An application checks each table when it first reads it. A table without files has no rows.
    """
    path = table_path(location, name)
    if (spark.sparkContext.applicationId, path) not in _checked:
        _check_columns(spark, name, path)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def _check_columns(spark: SparkSession, name: str, path: str) -> None:
    try:
        found = {column.lower() for column in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return
    missing = [column for column in RAW_SCHEMAS[name].names if column.lower() not in found]
    if missing:
        raise SourceSchemaError(f"{path} has no column {', '.join(missing)}")
    _checked.add((spark.sparkContext.applicationId, path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazily computed model under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def warehouse_location(spark: SparkSession, source_location: str) -> str:
    """Warehouse folder for marts built from ``source_location``.

    Each source gets its own folder, so builds from different sources never
    replace each other's tables.
    """
    plain = "://" not in source_location and not source_location.startswith("file:")
    location = os.path.abspath(source_location) if plain else source_location.rstrip("/")
    digest = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/riskmart_{digest}"


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the warehouse for one run's own files."""
    return f"{warehouse_root(spark)}/_runs/{purpose}-{uuid.uuid4().hex[:16]}"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``, if set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialise(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once, cut its lineage, and return it with its row count.

    The rows are written as a Parquet table in a new folder under the shared
    checkpoint folder the cluster names in ``spark.checkpoint.dir`` (or under
    the warehouse when none is set) and read back, so later plans start from
    those files: one job to compute and write, sized by adaptive execution,
    and a count answered from the files' footers.
    """
    spark = df.sparkSession
    shared = checkpoint_root(spark)
    folder = f"{shared.rstrip('/')}/riskmart-{uuid.uuid4().hex}" if shared else scratch_location(spark, "materialised")
    df.write.parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    return written, written.count()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


class NullCounts:
    """NULLs of some columns, counted in passing while a table is written."""

    def __init__(self, columns: list[str]) -> None:
        self._columns, self._observation = columns, Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, *[F.count_if(F.col(c).isNull()).alias(c) for c in self._columns])

    def get(self) -> dict[str, int]:
        """The counts, once the write is done."""
        return self._observation.get


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, nulls: NullCounts | None = None
) -> None:
    """Replace the table at ``path`` in full."""
    df = nulls.watch(df) if nulls else df
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: list[str],
    tiebreak: list[str] | None = None,
    partition_by: list[str] | None = None,
    nulls: NullCounts | None = None,
) -> None:
    """Replace the table at ``path``, range-partitioned and sorted by ``cluster_by``.

    ``tiebreak`` columns extend the range key so one hot cluster value (a third
    of all rows in one segment, say) is still split across several files.
    With ``partition_by`` the table is also laid out in Hive-style folders,
    which allows date partitions to be replaced one by one.
    """
    keys: list[str | Column] = list(cluster_by) + list(tiebreak or [])
    if partition_by:
        # An explicit task count keeps the folders spread over many writers;
        # left to adaptive coalescing, one task would write every folder in turn.
        writers = shuffle_partitions(df.sparkSession)
        laid_out = df.repartition(writers, *partition_by).sortWithinPartitions(*keys)
    else:
        laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Watched last: choosing the ranges reads the rows too.
    write_table(laid_out, path, partition_by, nulls)


def read_table(
    spark: SparkSession, path: str, columns: list[str] | None = None, schema: str | None = None
) -> DataFrame:
    """Read a stored table, in the given column order (partition columns included).

    A known ``schema`` skips schema inference from the files' footers.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df
