"""Risk categories from a prioritised rule table.

A rule matches a customer profile when every condition it sets holds; unset
conditions (``None``) always hold. Several rules may share a priority, which
expresses an OR. The lowest matching priority wins. The rules compile into one
``CASE WHEN`` expression, so classification is a projection evaluated inside
whole-stage codegen: no join, no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RiskRule:
    priority: int
    category: str
    risk_rating: str | None = None
    min_sar_filed: int | None = None
    min_critical_alerts: int | None = None
    min_total_alerts: int | None = None
    min_escalated_alerts: int | None = None

    def condition(self) -> Column:
        cond = F.lit(True)
        if self.risk_rating is not None:
            cond = cond & F.coalesce(F.col("risk_rating") == F.lit(self.risk_rating), F.lit(False))
        thresholds = [
            ("sar_filed_count", self.min_sar_filed),
            ("critical_alert_count", self.min_critical_alerts),
            ("total_alerts", self.min_total_alerts),
            ("escalated_alert_count", self.min_escalated_alerts),
        ]
        for column, minimum in thresholds:
            if minimum is not None:
                cond = cond & F.coalesce(F.col(column) >= F.lit(minimum), F.lit(False))
        return cond


# The mart's six-step ladder, first match wins:
# 1 SAR filings > 0 or Critical alerts >= 3 -> Critical
# 2 rating High and alerts > 0             -> High
# 3 alerts >= 5 or escalated alerts >= 2    -> High
# 4 rating High or alerts >= 2              -> Medium
# 5 alerts >= 1                             -> Low
# 6 otherwise                               -> Minimal
DEFAULT_RULES: tuple[RiskRule, ...] = (
    RiskRule(1, "Critical", min_sar_filed=1),
    RiskRule(1, "Critical", min_critical_alerts=3),
    RiskRule(2, "High", risk_rating="High", min_total_alerts=1),
    RiskRule(3, "High", min_total_alerts=5),
    RiskRule(3, "High", min_escalated_alerts=2),
    RiskRule(4, "Medium", risk_rating="High"),
    RiskRule(4, "Medium", min_total_alerts=2),
    RiskRule(5, "Low", min_total_alerts=1),
    RiskRule(6, "Minimal"),
)

RISK_CATEGORIES = ["Critical", "High", "Medium", "Low", "Minimal"]


def _ordered(rules: Iterable[RiskRule]) -> list[RiskRule]:
    ordered = sorted(rules, key=lambda r: r.priority)
    if not ordered:
        raise ValueError("at least one risk rule is required")
    return ordered


def category_expression(rules: Iterable[RiskRule] = DEFAULT_RULES) -> Column:
    expr = None
    for rule in _ordered(rules):
        expr = (F.when if expr is None else expr.when)(rule.condition(), F.lit(rule.category))
    return expr


def priority_expression(rules: Iterable[RiskRule] = DEFAULT_RULES) -> Column:
    expr = None
    for rule in _ordered(rules):
        expr = (F.when if expr is None else expr.when)(rule.condition(), F.lit(rule.priority))
    return expr.cast("int")


def classify_risk(profile: DataFrame) -> DataFrame:
    """Adds derived_risk_category from the default ladder."""
    return profile.withColumn("derived_risk_category", category_expression(DEFAULT_RULES))


def classify_risk_by_rules(profile: DataFrame, rules: Iterable[RiskRule] = DEFAULT_RULES) -> DataFrame:
    """customer_id, derived_risk_category and matched_priority from ``rules``."""
    rules = list(rules)
    return profile.select(
        "customer_id",
        category_expression(rules).alias("derived_risk_category"),
        priority_expression(rules).alias("matched_priority"),
    )
