"""Which files of a growing table were already read, so that a job can find what arrived since."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint"
FILE_COLUMNS = ["path", "modificationTime", "length"]


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, time and length of each Parquet file of a table. Their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(path).select(*FILE_COLUMNS)


def unread_files(files: DataFrame, record: str) -> DataFrame | None:
    """Those of ``files`` that aren't in the table ``record``.

    None where that doesn't tell what changed: nothing was recorded yet, or a recorded file is gone or was rewritten.
    """
    try:
        seen = files.sparkSession.read.schema(FILE_SCHEMA).parquet(record)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not seen.join(files, FILE_COLUMNS, "left_anti").isEmpty():
        return None
    return files.join(seen, FILE_COLUMNS, "left_anti")


def files_record(table_path: str) -> str:
    """Where a stored table keeps the record of the files it was made from; readers of the table skip it."""
    return f"{table_path.rstrip('/')}/_source_files"


def record_files(files: DataFrame, record: str, start_anew: bool = False) -> None:
    """Add ``files`` to the record, or with ``start_anew`` put them in its place."""
    files.write.mode("overwrite" if start_anew else "append").parquet(record)
