"""Findings: turning profiles into findings, routing them, and scanning text for personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDING_COLUMNS = ["report", "topic", "rule", "subject", "severity", "affected"]

# Destination and priority per severity; Low findings are recorded but not routed.
ROUTES = {
    "Critical": ("issue_tracker", "P0"),
    "High": ("ticket", "P1"),
    "Medium": ("chat", "P2"),
    "Low": ("none", None),
}
# Chat channel per finding topic, and the channel for any other topic.
CHANNELS = {"quality": "#data-quality", "cost": "#finops", "access": "#security"}
DEFAULT_CHANNEL = "#data-engineering"

# Personal-data patterns: US social security numbers, e-mail addresses and
# 16-digit account numbers; digits must not run on into neighbouring digits.
SSN_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# An address can only start where a run of its characters begins or the last match ended. Trying
# nowhere else finds the same ones and reads a long run without an @ once, not once per character.
EMAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
ACCOUNT_PATTERN = r"(?<![0-9])[0-9]{16}(?![0-9])"


def _finding(report: str, topic: str, rule: str, subject: Column, severity: str, affected: Column) -> list[Column]:
    return [
        F.lit(report).alias("report"),
        F.lit(topic).alias("topic"),
        F.lit(rule).alias("rule"),
        subject.alias("subject"),
        F.lit(severity).alias("severity"),
        affected.cast("bigint").alias("affected"),
    ]


def quality_findings(
    duplicate_summary: DataFrame,
    integrity: DataFrame,
    negatives: DataFrame,
    inactive: DataFrame,
) -> DataFrame:
    """Data-quality findings from the profiles.

    ``negatives`` is a one-row frame with ``negative_rows`` of the ledger;
    ``inactive`` is the inactive-with-activity profile. Each rule gives a row
    only when it holds.
    """
    q = ("data_quality", "quality")
    child_table = F.substring_index(F.col("child"), ".", 1)
    dup = duplicate_summary.where(F.col("duplicate_groups") > 0).select(
        *_finding(*q, "duplicate_key", F.col("table_name"), "Critical", F.col("excess_rows"))
    )
    orphan = integrity.where(F.col("status") == "FAIL").select(
        *_finding(*q, "orphan_reference", child_table, "High", F.col("orphan_rows"))
    )
    negative = negatives.where(F.col("negative_rows") > 0).select(
        *_finding(*q, "negative_amount", F.lit("bank_transactions"), "High", F.col("negative_rows"))
    )
    missing = integrity.where(F.col("status") == "N/A").select(
        *_finding(*q, "missing_key_column", child_table, "Medium", F.lit(None))
    )
    inactive_rows = (
        inactive.agg(F.count(F.lit(1)).alias("_n"), F.sum("customers_with_activity").alias("_affected"))
        .where(F.col("_n") > 0)
        .select(*_finding(*q, "inactive_with_activity", F.lit("customers"), "Low", F.col("_affected")))
    )
    return dup.unionByName(orphan).unionByName(negative).unionByName(missing).unionByName(inactive_rows)


def governance_findings(gaps: DataFrame) -> DataFrame:
    """Access-governance gaps in the common findings shape."""
    return gaps.select(
        F.lit("access_audit").alias("report"),
        F.lit("access").alias("topic"),
        "rule",
        "subject",
        "severity",
        F.col("affected").cast("bigint"),
    )


def cost_findings(summary: DataFrame, services: DataFrame, warehouses: DataFrame, statements: DataFrame) -> DataFrame:
    """Cost findings of one window of the metering and query logs.

    ``summary``, ``services`` and ``warehouses`` are the results of ``cost.cost_summary``, ``credits_by_service``
    and ``warehouse_efficiency``; ``statements`` are the window's query log rows. Found are a service with more
    than half of all credits, more idle than active days, warehouses that cost over twice the overall rate per
    query (any credits without queries qualify), and statement types that take over five seconds on average.
    """
    c = ("finops", "cost")
    dominant = services.where("pct_of_total > 50").select(
        *_finding(*c, "dominant_service", F.col("service_type"), "Medium", F.lit(None))
    )
    idle = summary.where("idle_days > active_days").select(
        *_finding(*c, "idle_days", F.lit("account"), "Medium", F.col("idle_days"))
    )
    total = warehouses.agg(F.sum("credits").alias("credits"), F.sum("queries").alias("queries")).first()
    # credits / queries > 2 * total credits / total queries, without dividing.
    costly = F.col("credits") * F.lit(total["queries"]) > F.col("queries") * 2 * F.lit(total["credits"])
    inefficient = warehouses.where(costly if total["queries"] else F.lit(False)).select(
        *_finding(*c, "inefficient_warehouse", F.col("warehouse_name"), "High", F.col("queries"))
    )
    slow = (
        statements.groupBy("query_type")
        .agg(F.count(F.lit(1)).alias("statements"), F.avg("execution_ms").alias("mean_ms"))
        .where("mean_ms > 5000")
        .select(*_finding(*c, "slow_statement_type", F.col("query_type"), "High", F.col("statements")))
    )
    return dominant.unionByName(idle).unionByName(inefficient).unionByName(slow)


def _lookup(mapping: dict, key: Column, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        value = F.lit(v)
        expr = F.when(key == F.lit(k), value) if expr is None else expr.when(key == F.lit(k), value)
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def route_findings(findings: DataFrame) -> DataFrame:
    """Adds destination, priority and (for chat) channel by severity and topic.

    The routing table is a handful of literals compiled into CASE expressions,
    so routing is a projection with no join. Severities outside the table get
    no destination.
    """
    severity = F.col("severity")
    destination = _lookup({s: d for s, (d, _) in ROUTES.items()}, severity)
    priority = _lookup({s: p for s, (_, p) in ROUTES.items() if p is not None}, severity).cast("string")
    channel = F.when(destination == F.lit("chat"), _lookup(CHANNELS, F.col("topic"), DEFAULT_CHANNEL))
    return findings.select(
        *FINDING_COLUMNS,
        destination.cast("string").alias("destination"),
        priority.alias("priority"),
        channel.cast("string").alias("channel"),
    )


def routing_summary(routed: DataFrame) -> DataFrame:
    """Findings per destination and severity, plus one grand-total row (``is_total``)."""
    grouped = routed.groupingSets([["destination", "severity"], []], "destination", "severity").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("findings")
    )
    return grouped.select(
        "destination", "severity", (F.col("_gid") != 0).alias("is_total"), F.col("findings").cast("bigint")
    )


def scan_pii(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Counts of SSN, e-mail and 16-digit account matches per row; rows with no match are left out.

    Whole texts are scanned by the JVM regex engine inside the query; NULL text matches nothing.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def count(pattern: str, anchor: str) -> Column:
        # A match needs its anchor character, so texts without it skip the regex scan.
        return F.when(F.instr(text, anchor) > 0, F.regexp_count(text, F.lit(pattern))).otherwise(F.lit(0))

    counted = df.select(
        F.col(id_column),
        count(SSN_PATTERN, "-").cast("int").alias("ssn_count"),
        count(EMAIL_START + EMAIL_PATTERN, "@").cast("int").alias("email_count"),
        F.regexp_count(text, F.lit(ACCOUNT_PATTERN)).cast("int").alias("account_count"),
    )
    return counted.where((F.col("ssn_count") + F.col("email_count") + F.col("account_count")) > 0)
