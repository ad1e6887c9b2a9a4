"""Data profiling, generic over any DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.functions.columns import date_lit, exact_mean
from riskmart.functions.quantiles import bracketed_median
from riskmart.sources.tables import materialise


def table_overview(df: DataFrame, table: str, date_column: str) -> DataFrame:
    d = F.col(date_column)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count_distinct(d).alias("distinct_dates"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(date_column).alias("date_column"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        "min_date",
        "max_date",
        "distinct_dates",
    )


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _as_text(col: Column) -> Column:
    return col.cast("string")


def _column_row(df: DataFrame, position: int, field: T.StructField) -> DataFrame:
    c = F.col(field.name)
    distinct = F.count_distinct(c)
    mean = F.avg(c).cast("double") if _is_numeric(field.dataType) else F.lit(None).cast("double")
    stats = df.select(field.name).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(c.isNull()).alias("null_count"),
        distinct.alias("distinct_count"),
        _as_text(F.min(c)).alias("min_value"),
        _as_text(F.max(c)).alias("max_value"),
        mean.alias("mean_value"),
    )
    return stats.select(
        F.lit(field.name).alias("column_name"),
        F.lit(position).cast("int").alias("position"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.lit(field.nullable).alias("nullable"),
        F.col("null_count").cast("bigint"),
        F.when(F.col("_rows") > 0, F.col("null_count") * 100.0 / F.col("_rows")).cast("double").alias("null_pct"),
        F.col("distinct_count").cast("bigint"),
        "min_value",
        "max_value",
        "mean_value",
    )


def column_profile(df: DataFrame, approximate: bool = False, lg_config_k: int = 14) -> DataFrame:
    """Per column: type, nullability, NULLs, distinct values, min, max and mean.

    Each column is profiled by its own single-row aggregate over a scan pruned
    to that column, and the rows are unioned. With one distinct count per
    aggregate, Spark de-duplicates values map-side (partial aggregation on the
    value) instead of expanding every row once per column. With
    ``approximate`` all columns are profiled in one scan and distinct counts
    come from mergeable HyperLogLog sketches of 2^``lg_config_k`` buckets
    (relative standard error about 0.8% at the default 14): a fixed-size state
    per column and partition, however large the table.
    """
    if approximate:
        return _single_pass_profile(df, lg_config_k)
    rows = [_column_row(df, i + 1, f) for i, f in enumerate(df.schema.fields)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _sketch_input(c: Column, dtype: T.DataType) -> Column:
    """A value the sketch accepts (integer, text or bytes), one-to-one with the original."""
    if isinstance(dtype, T.StringType):
        return F.concat(c, F.lit("."))  # the sketch skips empty strings
    if isinstance(dtype, (T.IntegerType, T.LongType, T.BinaryType)):
        return c
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.BooleanType)):
        return c.cast("int")
    return c.cast("string")


def _single_pass_profile(df: DataFrame, lg_config_k: int) -> DataFrame:
    """All columns in one scan: sketches and simple aggregates only, so no row expansion."""
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(c, f.dataType), lg_config_k)).alias(f"d{i}"),
            _as_text(F.min(c)).alias(f"lo{i}"),
            _as_text(F.max(c)).alias(f"hi{i}"),
            (F.avg(c).cast("double") if _is_numeric(f.dataType) else F.lit(None).cast("double")).alias(f"m{i}"),
        ]
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.when(F.col("_rows") > 0, F.col(f"n{i}") * 100.0 / F.col("_rows")).cast("double").alias("null_pct"),
            F.col(f"d{i}").cast("bigint").alias("distinct_count"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
            F.col(f"m{i}").alias("mean_value"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


# Values a quantile sketch keeps per level, and a rank error that it practically never exceeds at that size.
SKETCH_SIZE, SKETCH_ERROR = 2048, 0.005


@dataclass(frozen=True)
class NumericStats:
    table: str
    column: str
    count: int
    min_value: float | None
    max_value: float | None
    mean_value: float | None
    median_value: float | None
    stddev_value: float | None


def numeric_stats(df: DataFrame, table: str, column: str) -> NumericStats:
    """Count, min, max, mean, exact median and sample standard deviation of ``column``.

    One scan gives the moments and a KLL sketch, whose quantiles around the middle
    bound the median; a second scan counts the values between them.
    """
    c = F.col(column)
    sketch = F.kll_sketch_agg_double(c.cast("double"), F.lit(SKETCH_SIZE))
    row = df.agg(
        *[F.kll_sketch_get_quantile_double(sketch, F.lit(0.5 + side * SKETCH_ERROR)).alias(name) for name, side in (("left", -1), ("right", 1))],
        F.count(c).alias("n"),
        F.min(c).cast("double").alias("lo"),
        F.max(c).cast("double").alias("hi"),
        F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("sd"),
    ).first()
    n = row["n"]
    median = bracketed_median(df, column, n, row["left"], row["right"])
    return NumericStats(table, column, n, row["lo"], row["hi"], row["mean"], median, row["sd"] if n > 1 else None)


NUMERIC_STATS_SCHEMA = (
    "table_name string, column_name string, non_null_count bigint, min_value double, max_value double, "
    "mean_value double, median_value double, stddev_value double"
)


def duplicate_key_summary(df: DataFrame, table: str, key: str) -> DataFrame:
    """Duplicate groups, excess rows and the largest group of a natural key."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("largest_group"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "total_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("excess_rows"),
        "duplicate_groups",
        "largest_group",
    )


def duplicate_key_diagnosis(df: DataFrame, key: str) -> DataFrame:
    """Per repeated key: rows, distinct full rows, and exact copy / id collision / mixed.

    Repeated keys are found from the key column alone and stored, so the planner knows their size and only
    rows that hold one of them are compared in full.
    """
    repeated, _ = materialise(
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    )
    full_row = F.struct(*[F.col(c) for c in df.columns])
    per_key = (
        df.join(repeated, key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(full_row).alias("distinct_rows"))
    )
    diagnosis = (
        F.when(F.col("distinct_rows") == 1, "exact_copy")
        .when(F.col("distinct_rows") == F.col("row_count"), "id_collision")
        .otherwise("mixed")
    )
    return per_key.withColumn("diagnosis", diagnosis)


def negative_amount_profile(df: DataFrame, type_column: str = "transaction_type", amount: str = "amount") -> DataFrame:
    """Negatives per trimmed type and overall (``is_total``), via one rollup."""
    a = F.col(amount)
    negative = F.when(a < 0, a)
    typed = df.select(F.trim(F.col(type_column)).alias(type_column), a.alias(amount))
    rolled = typed.rollup(type_column).agg(
        F.grouping(type_column).alias("_total"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(a < 0).alias("negative_rows"),
        F.sum(negative).alias("_neg_sum"),
        F.min(negative).alias("min_negative"),
        F.max(negative).alias("max_negative"),
    )
    return rolled.select(
        type_column,
        (F.col("_total") == 1).alias("is_total"),
        "total_rows",
        "negative_rows",
        (F.col("negative_rows") * 100.0 / F.col("total_rows")).cast("double").alias("negative_pct"),
        exact_mean("_neg_sum", "negative_rows", 6, 22).alias("mean_negative"),
        F.col("min_negative").cast("decimal(13,2)"),
        F.col("max_negative").cast("decimal(13,2)"),
    )


def value_distribution(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Count and share of every raw value (NULL included) of ``columns``.

    max_min_ratio is the column's largest over smallest count among non-NULL
    values: 1 for a perfectly uniform column, large for a skewed one.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("p")
    ).select("p.column_name", "p.value")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    # One row per profiled column: a bound known from the arguments, so it is broadcast.
    non_null = F.when(F.col("value").isNotNull(), F.col("row_count"))
    per_column = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("_rows"),
        (F.max(non_null) / F.min(non_null)).cast("double").alias("max_min_ratio"),
    )
    return counts.join(F.broadcast(per_column), "column_name").select(
        F.lit(table).alias("table_name"),
        "column_name",
        "value",
        "row_count",
        (F.col("row_count") * 100.0 / F.col("_rows")).cast("double").alias("pct"),
        "max_min_ratio",
    )


def sigma_outliers(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Rows more than ``k`` sample standard deviations from the mean, with their z-score.

    The mean and deviation are one two-value aggregate, read back as literals.
    """
    x = F.col(column).cast("double")
    stats = df.agg(F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")).first()
    mean, sd = stats["mean"], stats["sd"]
    if sd is None:
        return df.where(F.lit(False)).withColumn("z_score", F.lit(None).cast("double"))
    return df.where(F.abs(x - F.lit(mean)) > F.lit(k * sd)).withColumn(
        "z_score", ((x - F.lit(mean)) / F.lit(sd)).cast("double")
    )


def future_dates(df: DataFrame, table: str, column: str, as_of: dt.date) -> DataFrame:
    d = F.col(column)
    late = d > date_lit(as_of)
    return df.agg(
        F.count_if(late).alias("future_rows"),
        F.max(F.when(late, d)).alias("latest_date"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "future_rows", "latest_date")


@dataclass(frozen=True)
class Relationship:
    child_name: str
    child: DataFrame
    column: str
    parent_name: str
    parent: DataFrame
    field: str


def referential_integrity(relationships: Sequence[Relationship]) -> DataFrame:
    """Orphan rows, NULL rows and distinct orphan keys per relationship; N/A when the column is missing."""
    out = None
    for rel in relationships:
        label_child = f"{rel.child_name}.{rel.column}"
        label_parent = f"{rel.parent_name}.{rel.field}"
        if rel.column not in rel.child.columns:
            spark = rel.child.sparkSession
            row = spark.createDataFrame(
                [(label_child, label_parent, None, None, None, "N/A")],
                "child string, parent string, orphan_rows bigint, null_rows bigint, orphan_keys bigint, status string",
            )
        else:
            keys = (
                rel.parent.select(F.col(rel.field).alias("_key"))
                .where(F.col("_key").isNotNull())
                .distinct()
                .withColumn("_matched", F.lit(True))
            )
            # Child rows are counted per key first: the join then sees one row per key.
            per_key = rel.child.groupBy(F.col(rel.column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
            flagged = per_key.join(keys, "_key", "left")
            orphan = F.col("_key").isNotNull() & F.col("_matched").isNull()
            row = flagged.agg(
                F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
                .alias("null_rows"),
                F.count_if(orphan).alias("orphan_keys"),
            ).select(
                F.lit(label_child).alias("child"),
                F.lit(label_parent).alias("parent"),
                "orphan_rows",
                "null_rows",
                "orphan_keys",
                F.when(F.col("orphan_rows") == 0, "PASS").otherwise("FAIL").alias("status"),
            )
        out = row if out is None else out.unionByName(row)
    return out


def parent_coverage(parent: DataFrame, child: DataFrame, child_name: str, key: str) -> DataFrame:
    """Distinct parent keys, and how many have at least one child row."""
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    children = child.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_covered", F.lit(True))
    return (
        parents.join(children, key, "left")
        .agg(F.count(F.lit(1)).alias("total_parents"), F.count_if(F.col("_covered")).alias("covered_parents"))
        .select(
            F.lit(child_name).alias("child"),
            "total_parents",
            "covered_parents",
            F.when(F.col("total_parents") > 0, F.col("covered_parents") * 100.0 / F.col("total_parents"))
            .cast("double")
            .alias("coverage_pct"),
        )
    )


def inactive_with_activity(customers: DataFrame, txns: DataFrame) -> DataFrame:
    """Customers whose trimmed status is not 'Active' (NULL its own group) but who transact.

    Transactions are counted per customer first, so the join sees one row per id;
    (status, id) pairs are deduplicated so repeated customer rows count once.
    """
    status = F.trim(F.col("account_status"))
    pairs = (
        customers.where(F.col("customer_id").isNotNull() & ~status.eqNullSafe(F.lit("Active")))
        .select(status.alias("account_status"), "customer_id")
        .distinct()
    )
    per_customer = (
        txns.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        pairs.join(per_customer, "customer_id")
        .groupBy("account_status")
        .agg(
            F.count(F.lit(1)).alias("customers_with_activity"),
            F.sum("_rows").cast("bigint").alias("transaction_rows"),
        )
    )


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_quantiles(
    df: DataFrame, group: str, value: str, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per trimmed group, with a rank error of at most 1/accuracy of the group size.

    Each group keeps a bounded quantile summary, merged across partitions, so a
    hot group costs no more memory than a small one.
    """
    v = F.col(value)
    agg = df.groupBy(F.trim(F.col(group)).alias(group)).agg(
        F.count(v).alias("row_count"),
        F.percentile_approx(v, list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return agg.select(
        group,
        "row_count",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)],
    )


def customer_concentration(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most ledger rows (ties by id) and their shares of rows and positive volume.

    Rows are counted per customer with map-side partial aggregation, so a
    customer holding a large share of the ledger costs no more than any other;
    the totals are one-row aggregates and the ranking a distributed top-k.
    """
    positive = F.when(F.col("amount") > 0, F.col("amount"))
    per = (
        txns.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(positive).alias("positive_volume"))
    )
    totals = per.agg(F.sum("transactions").alias("rows"), F.sum("positive_volume").alias("volume")).first()
    order = [F.desc("transactions"), F.asc("customer_id")]
    top = per.orderBy(*order).limit(k)

    def share(column: str, total) -> Column:
        if not total:
            return F.lit(None).cast("double")
        return (F.col(column).cast("double") * 100.0 / F.lit(float(total))).cast("double")

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "transactions",
        share("transactions", totals["rows"]).alias("pct_of_transactions"),
        F.coalesce(F.col("positive_volume"), F.lit(0)).cast("decimal(23,2)").alias("positive_volume"),
        share("positive_volume", totals["volume"]).alias("pct_of_positive_volume"),
    )
