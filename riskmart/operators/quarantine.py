"""A gate in front of the marts: rows that fail a declared test go to quarantine with the tests they fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.checks import orphan_keys
from riskmart.sources.tables import materialise

REPEATS_PER_BLOCK = 100_000


def failed_tests(
    ledger: DataFrame, customers: DataFrame, key: Sequence[str], allowed: dict[str, list[str]]
) -> DataFrame:
    """Distinct ledger rows with their number of copies, the tests each copy fails, and whether the key is theirs alone.

    Equal rows are collapsed before anything is compared or joined, so no group of copies is ever one task's work.
    The rows are joined to the ids without a customer, of which there are few. These are stored first: were they
    counted in the same plan, Spark could not split a busy customer's rows when both sides are sorted.
    """
    columns = ledger.columns
    rows = ledger.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("same_key", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    orphans, _ = materialise(orphan_keys(ledger, "customer_id", customers, "customer_id").select("customer_id"))
    tests = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]
    tests += [F.when(~F.trim(c).isin(values), F.lit(f"accepted_values:{c}")) for c, values in allowed.items()]
    tests.append(F.when(F.col("orphan"), F.lit("relationships:customer_id")))
    return rows.join(orphans.withColumn("orphan", F.lit(True)), "customer_id", "left").select(
        *columns, "copies", (F.col("same_key") == 1).alias("only_one"), F.array_compact(F.array(*tests)).alias("failed")
    )


def accepted_rows(tested: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One copy of every row that fails no test and shares its key with no different row."""
    return tested.where(F.col("only_one") & (F.size("failed") == 0)).select(*columns)


def quarantined_rows(tested: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All other rows, copies kept, with the sorted names of the tests they fail.

    Of equal rows whose key no different row has, the first passes the uniqueness test and the others fail it.
    """
    repeated = F.sort_array(F.array_append("failed", F.lit("unique")))
    first = tested.where(~F.col("only_one") | (F.size("failed") > 0)).select(
        *columns, F.when(F.col("only_one"), F.sort_array("failed")).otherwise(repeated).alias("failed_tests"))
    # Copies are written out in blocks, which bounds the memory that many copies of one row take.
    blocks = F.sequence(F.lit(2).cast("bigint"), F.col("copies"), F.lit(REPEATS_PER_BLOCK).cast("bigint"))
    copies = F.sequence("block", F.least(F.col("copies"), F.col("block") + REPEATS_PER_BLOCK - 1))
    others = (
        tested.where("copies > 1").select(*columns, "copies", repeated.alias("failed_tests"), F.explode(blocks).alias("block"))
        .select(*columns, "failed_tests", F.explode(copies).alias("copy"))
    )
    return first.unionByName(others.drop("copy"))
