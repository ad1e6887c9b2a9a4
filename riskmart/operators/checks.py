"""Data checks. Each returns its violating rows or a one-row verdict; no rows means a pass.

``run_suite`` evaluates a whole declared suite with one fused aggregate per
table for the NULL and accepted-value tests, so a table is scanned once for all
of them however many columns it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.columns import date_lit


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``, plus ``null_columns``: their names, comma-joined."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.where(any_null).withColumn("null_columns", names)


def check_unique(df: DataFrame, column: str, hex_digest: bool = False) -> DataFrame:
    """Non-NULL values seen more than once, with their counts.

    With ``hex_digest`` the column holds hex digests (the surrogate keys):
    values are grouped by their bytes, one-to-one with the text and half its
    size, so the shuffle carries half as much.
    """
    if not hex_digest:
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
    grouped = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.unhex(F.col(column)).alias("_digest"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return grouped.select(F.lower(F.hex("_digest")).alias(column), "occurrences")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations (NULL equal to NULL) seen more than once, with their counts."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values``, with their counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def unlisted_values(df: DataFrame, table: str, allowed: dict[str, Sequence[str]], trim: bool = True) -> DataFrame:
    """All accepted-value failures of one table in a single pass.

    The checked columns are unpivoted to (column_name, value) pairs, filtered
    against their lists and counted: one scan and one small shuffle per table.
    """
    columns = list(allowed)
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", F.trim("p.value").alias("value") if trim else F.col("p.value"))
    ok: Column | None = None
    for c in columns:
        in_list = (F.col("column_name") == F.lit(c)) & F.col("value").isin(list(allowed[c]))
        ok = in_list if ok is None else ok | in_list
    return (
        pairs.where(F.col("value").isNotNull() & ~ok)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences")
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent."""
    keys = parent.select(F.col(field_name).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def _parent_keys(parent: DataFrame, field_name: str, alias: str) -> DataFrame:
    return parent.select(F.col(field_name).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Distinct orphan keys of a relationship with the child rows carrying each.

    Child rows are counted per key before the join, so a key held by a third of
    all rows is one row by the time anything is joined. It is an outer join
    because Spark moves an anti join below the count, onto the single rows.
    """
    per_key = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    keys = _parent_keys(parent, field_name, column).withColumn("_matched", F.lit(True))
    return per_key.join(keys, column, "left").where(F.col("_matched").isNull()).drop("_matched")


def check_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL value lies outside [lo, hi]."""
    value = F.col(column)
    return df.where(value.isNotNull() & ((value < F.lit(lo)) | (value > F.lit(hi))))


def check_row_count(df: DataFrame, lo: int, hi: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(lo).cast("bigint").alias("min_rows"),
        F.lit(hi).cast("bigint").alias("max_rows"),
        F.when(F.col("row_count").between(lo, hi), "pass").otherwise("fail").alias("status"),
    )


def check_rate(df: DataFrame, predicate: Column, lo: float, hi: float, severity: str = "warn") -> DataFrame:
    """The share of rows meeting ``predicate`` must lie in [lo, hi]; otherwise ``severity``."""
    counted = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("matching_rows"),
    )
    rate = F.when(F.col("total_rows") > 0, F.col("matching_rows") / F.col("total_rows"))
    return counted.select(
        "total_rows",
        "matching_rows",
        rate.cast("double").alias("rate"),
    ).withColumn(
        "status",
        F.when(F.col("rate").between(F.lit(lo), F.lit(hi)), "pass").otherwise(severity),
    )


def check_orphan_rate(child: DataFrame, column: str, parent: DataFrame, field_name: str, max_rate: float) -> DataFrame:
    """Foreign-key test with a tolerance: NULL or unmatched keys over all child rows.

    Child rows are counted per key and parent keys deduplicated before the
    join, so repeated parents never multiply child rows and a hot key is a
    single row; the rate is aggregated before it is compared.
    """
    keys = _parent_keys(parent, field_name, "_key").withColumn("_matched", F.lit(True))
    per_key = child.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    flagged = per_key.join(keys, "_key", "left")
    counted = flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("_matched").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphans"),
    )
    rate = F.when(F.col("total") > 0, F.col("orphans") / F.col("total")).cast("double")
    return counted.select(
        F.col("total"),
        F.col("orphans"),
        rate.alias("orphan_rate"),
        F.lit(max_rate).cast("double").alias("max_rate"),
    ).withColumn("status", F.when(F.col("orphan_rate") > F.col("max_rate"), "fail").otherwise("pass"))


def source_freshness(
    df: DataFrame, source: str, loaded_at: str, as_of: dt.date, warn_hours: int = 24, error_hours: int = 48
) -> DataFrame:
    """Newest business date, its age in whole hours at ``as_of`` 00:00 UTC, and a status."""
    newest = df.agg(F.max(loaded_at).alias("newest_value"))
    age = (F.datediff(date_lit(as_of), F.col("newest_value")).cast("bigint") * 24).alias("age_hours")
    status = (
        F.when(F.col("newest_value").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass")
    )
    return newest.select(
        F.lit(source).alias("source"), F.lit(loaded_at).alias("loaded_at_column"), "newest_value", age
    ).withColumn("status", status)


def reconcile_counts(detail: DataFrame, summary: DataFrame, keys: Sequence[str], summary_count: str) -> DataFrame:
    """Groups whose row count differs between a detail table and a stored summary.

    The detail side is counted first; then a null-safe full outer join keeps
    groups present on only one side.
    """
    d = detail.groupBy(*keys).agg(F.count(F.lit(1)).alias("detail_count"))
    s = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(summary_count).alias("summary_count"))
    cond = None
    for k in keys:
        c = d[k].eqNullSafe(s[f"_s_{k}"])
        cond = c if cond is None else cond & c
    joined = d.join(s, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(F.col(k), F.col(f"_s_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("detail_count"), F.lit(0)).cast("bigint").alias("detail_count"),
        F.coalesce(F.col("summary_count"), F.lit(0)).cast("bigint").alias("summary_count"),
    )
    return out.withColumn("difference", F.col("detail_count") - F.col("summary_count")).where(
        F.col("difference") != 0
    )


@dataclass
class ModelTests:
    """Declared tests of one model (a staged view or a mart)."""

    model: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    hex_digests: list[str] = field(default_factory=list)  # unique columns holding hex digests
    accepted_values: dict[str, list[str]] = field(default_factory=dict)
    relationships: list[tuple[str, str, str]] = field(default_factory=list)  # (column, parent model, field)
    unique_combinations: list[list[str]] = field(default_factory=list)


RESULT_SCHEMA = "model string, test string, column_name string, failures bigint"


def _result(model: str, test: str, column: str, failures: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(test).alias("test"),
        F.lit(column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


def run_suite(
    models: dict[str, DataFrame], suite: Sequence[ModelTests], null_counts: dict[str, dict[str, int]] | None = None
) -> DataFrame:
    """Evaluate every declared test; one row per test with failures and pass/fail status.

    not_null and accepted_values tests of a model are fused into one aggregate
    (count of NULL rows; count of distinct unlisted values via the unpivoted
    pass); unique, relationship and combination tests each need their own
    grouping on their key. ``null_counts`` holds, per model, NULLs by column that
    are known already, so its not_null tests need no scan.
    """
    results: list[DataFrame] = []
    known = null_counts or {}
    for spec in suite:
        df = models[spec.model]
        fused: list[Column] = [
            _result(spec.model, "not_null", c, F.count_if(F.col(c).isNull())) for c in spec.not_null
        ]
        if spec.model in known:
            counted = [(spec.model, "not_null", c, known[spec.model][c]) for c in spec.not_null]
            results.append(df.sparkSession.createDataFrame(counted, RESULT_SCHEMA))
        elif fused:
            results.append(df.agg(F.array(*fused).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
        if spec.accepted_values:
            failing = unlisted_values(df, spec.model, spec.accepted_values, trim=False)
            counts = failing.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
            declared = df.sparkSession.createDataFrame(
                [(c,) for c in spec.accepted_values], "column_name string"
            )
            results.append(
                declared.join(counts, "column_name", "left").select(
                    F.lit(spec.model).alias("model"),
                    F.lit("accepted_values").alias("test"),
                    "column_name",
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
                )
            )
        for c in spec.unique:
            results.append(
                check_unique(df, c, hex_digest=c in spec.hex_digests).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(spec.model).alias("model"), F.lit("unique").alias("test"),
                    F.lit(c).alias("column_name"), F.col("failures").cast("bigint"),
                )
            )
        for column, parent_model, parent_field in spec.relationships:
            orphans = orphan_keys(df, column, models[parent_model], parent_field)
            results.append(
                orphans.agg(F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("failures")).select(
                    F.lit(spec.model).alias("model"), F.lit("relationships").alias("test"),
                    F.lit(column).alias("column_name"), F.col("failures").cast("bigint"),
                )
            )
        for combo in spec.unique_combinations:
            results.append(
                check_unique_combination(df, combo).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(spec.model).alias("model"), F.lit("unique_combination").alias("test"),
                    F.lit(",".join(combo)).alias("column_name"), F.col("failures").cast("bigint"),
                )
            )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
