"""Which files of a stored table are the current ones.

A table is never changed in place: each build goes to folders of its own, and once they are complete one small record,
appended to the location's list of builds, makes them the current ones. Every session finds the newest complete build
there, readers of an earlier one aren't disturbed, and a build that stops half-way is never seen. A table may also be
kept in buckets by key; merging changes into it writes only the buckets that they touch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUILDS = "stored_builds"
BUILD_SCHEMA = "table_name string, number bigint, published_at timestamp, folders array<string>, schema string"
# Builds that a table keeps of those this process made: the current one and the one its readers may still use.
KEPT_BUILDS = 2

_made: dict[tuple[str, str], list[str]] = {}


class NoBuildError(LookupError):
    """The table has no complete build."""


@dataclass
class Build:
    """A complete build. In a bucketed table each folder is a bucket, None where it is empty."""

    number: int
    folders: list[str | None]
    schema: StructType


def new_folder(location: str, name: str) -> str:
    """A folder for one build of table ``name``, so that builds running at once never touch each other's files."""
    return f"{location.rstrip('/')}/{name}/build-{uuid.uuid4().hex[:16]}"


def record_build(
    spark: SparkSession, location: str, name: str, folders: list[str | None], schema: StructType, number: int | None = None
) -> None:
    """Make complete ``folders`` the current build of table ``name``. Without a ``number`` it follows the current one."""
    if number is None:
        before = current_build(spark, location, name)
        number = before.number + 1 if before else 0
    record = spark.range(1, numPartitions=1).select(
        F.lit(name).alias("table_name"), F.lit(number).cast("bigint").alias("number"), F.current_timestamp().alias("published_at"),
        F.from_json(F.lit(json.dumps(folders)), "array<string>").alias("folders"), F.lit(schema.json()).alias("schema"),
    )
    record.write.mode("append").parquet(f"{location.rstrip('/')}/{BUILDS}")


def current_build(spark: SparkSession, location: str, name: str, below: int | None = None) -> Build | None:
    """The newest complete build of table ``name``, if ``below`` is given the newest with a smaller number."""
    try:
        builds = spark.read.schema(BUILD_SCHEMA).parquet(f"{location.rstrip('/')}/{BUILDS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    own = builds.where(F.col("table_name") == name)
    if below is not None:
        own = own.where(F.col("number") < below)
    newest = own.agg(F.max(F.struct("number", "published_at", "folders", "schema")).alias("build")).first()["build"]
    return Build(newest["number"], newest["folders"], StructType.fromJson(json.loads(newest["schema"]))) if newest else None


def read_build(spark: SparkSession, build: Build, buckets: list[int] | None = None) -> DataFrame:
    """The rows of a build, or of some of its buckets."""
    chosen = build.folders if buckets is None else [build.folders[i] for i in buckets]
    folders = [folder for folder in chosen if folder]
    return _read(spark, folders, build.schema) if folders else spark.createDataFrame([], build.schema)


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    # Columns that name folders would come last.
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)


def read_current(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The rows of the newest complete build of table ``name``, whichever session made it."""
    build = current_build(spark, location, name)
    if build is None:
        raise NoBuildError(f"table {name} has no complete build under {location}")
    return read_build(spark, build)


def publish_build(
    spark: SparkSession, location: str, name: str, folder: str, schema: StructType, number: int | None = None
) -> DataFrame:
    """Make the complete build in ``folder`` the current one and return its rows.

    Of the builds that this process made, the table keeps the newest two. Those of earlier runs stay for the storage's
    own expiry rules: their records tell which are out of date.
    """
    record_build(spark, location, name, [folder], schema, number)
    made = _made.setdefault((location, name), [])
    made.append(folder)
    while len(made) > KEPT_BUILDS:
        _remove(spark, made.pop(0))
    return _read(spark, [folder], schema)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, location: str, name: str, key: str, buckets: int, number: int | None = None) -> None:
    """Store ``df`` as table ``name`` in ``buckets`` by ``key``."""
    folders = _write_touched(df, location, name, key, buckets)
    record_build(df.sparkSession, location, name, [folders.get(i) for i in range(buckets)], df.schema, number)


def merge_into_buckets(
    changes: DataFrame, location: str, name: str, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
    number: int | None = None,
) -> list[int]:
    """Merge ``changes`` into a bucketed table and return the buckets that were written anew.

    ``merge(stored, changes)`` gets only the stored rows of buckets in which a changed key falls and returns what takes
    their place; all other buckets keep their files. Applying the same ``number`` again starts from the build before it.
    """
    spark = changes.sparkSession
    before = current_build(spark, location, name, number)
    if before is None:
        raise NoBuildError(f"table {name} has no complete build under {location}")
    buckets = len(before.folders)
    touched = sorted(row["bucket"] for row in changes.select(bucket_of(key, buckets).alias("bucket")).distinct().collect())
    folders = list(before.folders)
    if touched:
        merged = merge(read_build(spark, before, touched), changes).select(*before.schema.names)
        written = _write_touched(merged, location, name, key, buckets)
        for bucket in touched:
            folders[bucket] = written.get(bucket)
    record_build(spark, location, name, folders, before.schema, number)
    return touched


def _write_touched(df: DataFrame, location: str, name: str, key: str, buckets: int) -> dict[int, str]:
    """Write ``df`` to a new folder, one subfolder per bucket, and return the folders of those with rows."""
    spark, folder = df.sparkSession, new_folder(location, name)
    placed = df.withColumn("_bucket", bucket_of(key, buckets))
    placed.repartition(buckets, "_bucket").write.partitionBy("_bucket").parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [status.getPath().getName() for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return {int(n.split("=")[1]): f"{folder}/{n}" for n in names if n.startswith("_bucket=")}
