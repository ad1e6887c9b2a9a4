"""Surrogate keys over raw column values.

``surrogate_key`` is the hex MD5 digest of the raw values joined by ``|``. Each
value is cast to text; NULL becomes the token ``_null_``. Text values have ``\\``
and ``|`` escaped, and a text value that is literally ``_null_`` is written
``\\_null_``, so equal tuples always give equal keys and different tuples never
give equal text (NULL-in-first-column and NULL-in-second-column differ too).
Numbers and dates cast to plain text, e.g. ``1|2024-04-18|7|Fee|-0.50``.

``fast_surrogate_key`` is an opt-in 64-bit alternative (xxhash64), much cheaper to
compute and join on, but it can collide; ``key_collisions`` counts collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "|"
NULL_TOKEN = "_null_"


def _key_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        escaped = F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))
        return (
            F.when(col.isNull(), F.lit(NULL_TOKEN))
            .when(escaped == F.lit(NULL_TOKEN), F.lit("\\" + NULL_TOKEN))
            .otherwise(escaped)
        )
    return F.coalesce(col.cast("string"), F.lit(NULL_TOKEN))


def surrogate_key(df: DataFrame, *columns: str) -> Column:
    """Hex MD5 key over the raw values of ``columns`` of ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [_key_text(F.col(c), types[c]) for c in columns]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def fast_surrogate_key(*columns: str) -> Column:
    """64-bit integer key over ``columns``.

    xxhash64 skips NULL inputs, so a bit mask of which columns are NULL is hashed
    first; (NULL, x) and (x, NULL) then hash different inputs.
    """
    mask = F.lit(0)
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(mask, *[F.col(c) for c in columns])


def key_collisions(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row: keys shared by two or more different tuples, and those tuples' count.

    Tuples are first compared by a second hash, the same key over the columns in reverse, which needs one compact
    aggregate over the table; only tuples of keys with differing hashes are then compared in full.
    """
    second = df.select(key, fast_surrogate_key(*reversed(columns)).alias("_second"))
    ranges = second.groupBy(key).agg(F.min("_second").alias("_least"), F.max("_second").alias("_greatest"))
    shared = ranges.where("_least != _greatest").select(key)
    per_key = df.select(key, *columns).join(shared, key, "left_semi").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("tuples"))
    return per_key.agg(
        F.count(F.lit(1)).alias("colliding_keys"),
        F.coalesce(F.sum("tuples"), F.lit(0)).cast("bigint").alias("colliding_tuples"),
    )
