"""Explicit, fully nullable schemas of the raw tables.

Nothing is enforced when loaders land the data, so every column is nullable and
readers always pass these schemas instead of inferring them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("risk_rating", T.StringType()),
    ("account_status", T.StringType()),
    ("onboarding_date", T.DateType()),
    ("total_aum", T.DecimalType(15, 2)),
    ("client_segment", T.StringType()),
)

BANK_TRANSACTIONS = _schema(
    ("transaction_id", T.LongType()),
    ("transaction_date", T.DateType()),
    ("account_type", T.StringType()),
    ("transaction_type", T.StringType()),
    ("amount", T.DecimalType(13, 2)),
    ("currency", T.StringType()),
    ("branch_city", T.StringType()),
    ("business_line", T.StringType()),
    ("customer_id", T.LongType()),
)

COMPLIANCE_ALERTS = _schema(
    ("alert_id", T.LongType()),
    ("alert_date", T.DateType()),
    ("customer_id", T.LongType()),
    ("alert_type", T.StringType()),
    ("status", T.StringType()),
    ("severity", T.StringType()),
)

ALERT_UPDATES = _schema(
    *[(f.name, f.dataType) for f in COMPLIANCE_ALERTS.fields],
    ("updated_at", T.TimestampType()),
)

QUERY_HISTORY = _schema(
    ("query_id", T.LongType()),
    ("start_time", T.TimestampType()),
    ("user_name", T.StringType()),
    ("warehouse_name", T.StringType()),
    ("query_type", T.StringType()),
    ("execution_ms", T.LongType()),
    ("bytes_scanned", T.LongType()),
    ("cloud_credits", T.DecimalType(18, 6)),
)

WAREHOUSE_METERING = _schema(
    ("warehouse_name", T.StringType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("credits_used", T.DecimalType(18, 6)),
)

SERVICE_METERING = _schema(
    ("service_type", T.StringType()),
    ("entity_id", T.LongType()),
    ("name", T.StringType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("credits_used", T.DecimalType(18, 6)),
)

ACCESS_ROLES = _schema(
    ("role_name", T.StringType()),
    ("created_on", T.TimestampType()),
    ("comment", T.StringType()),
    ("is_system", T.BooleanType()),
    ("owner", T.StringType()),
)

ROLE_GRANTS = _schema(
    ("created_on", T.TimestampType()),
    ("privilege", T.StringType()),
    ("granted_on", T.StringType()),
    ("name", T.StringType()),
    ("granted_to", T.StringType()),
    ("grantee_name", T.StringType()),
    ("grant_option", T.BooleanType()),
    ("granted_by", T.StringType()),
    ("deleted_on", T.TimestampType()),
)

USER_ROLE_GRANTS = _schema(
    ("created_on", T.TimestampType()),
    ("deleted_on", T.TimestampType()),
    ("role", T.StringType()),
    ("granted_to", T.StringType()),
    ("grantee_name", T.StringType()),
    ("granted_by", T.StringType()),
)

ACCOUNT_OBJECTS = _schema(
    ("object_type", T.StringType()),
    ("object_name", T.StringType()),
    ("is_production", T.BooleanType()),
    ("created_on", T.TimestampType()),
)

DOCUMENTS = _schema(
    ("doc_id", T.LongType()),
    ("text", T.StringType()),
    ("lang", T.StringType()),
    ("source", T.StringType()),
    ("n_chars", T.LongType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "bank_transactions": BANK_TRANSACTIONS,
    "compliance_alerts": COMPLIANCE_ALERTS,
    "alert_updates": ALERT_UPDATES,
    "query_history": QUERY_HISTORY,
    "warehouse_metering": WAREHOUSE_METERING,
    "service_metering": SERVICE_METERING,
    "access_roles": ACCESS_ROLES,
    "role_grants": ROLE_GRANTS,
    "user_role_grants": USER_ROLE_GRANTS,
    "account_objects": ACCOUNT_OBJECTS,
    "documents": DOCUMENTS,
}

# Accepted values of the categorical raw columns, as the data-test suite declares them.
ACCEPTED_VALUES: dict[tuple[str, str], list[str]] = {
    ("customers", "risk_rating"): ["High", "Medium", "Low"],
    ("customers", "account_status"): ["Active", "Inactive", "Dormant", "Closed"],
    ("customers", "client_segment"): ["Retail", "HNWI", "UHNWI", "Institutional"],
    ("bank_transactions", "account_type"): ["Checking", "Savings", "Credit Card", "Brokerage", "Loan"],
    ("bank_transactions", "transaction_type"): [
        "Deposit", "Withdrawal", "Transfer", "Wire", "ACH", "Check", "ATM", "Fee", "Interest", "Dividend",
    ],
    ("bank_transactions", "currency"): ["USD", "EUR", "GBP", "JPY", "CHF"],
    ("bank_transactions", "branch_city"): [
        "New York", "San Francisco", "Chicago", "London", "Zurich", "Hong Kong", "Singapore", "Toronto",
    ],
    ("bank_transactions", "business_line"): ["Retail", "Private Banking", "Wealth Mgmt", "Institutional"],
    ("compliance_alerts", "alert_type"): [
        "Sanctions Match", "Structuring", "Large Cash", "Velocity", "Geo Anomaly", "Unusual Pattern",
    ],
    ("compliance_alerts", "status"): ["Open", "Under Review", "Escalated", "Closed - SAR Filed", "Closed - No Action"],
    ("compliance_alerts", "severity"): ["Critical", "High", "Medium", "Low"],
}

# Categorical columns of each raw table, in table order.
CATEGORICAL_COLUMNS: dict[str, list[str]] = {
    "customers": ["risk_rating", "account_status", "client_segment"],
    "bank_transactions": ["account_type", "transaction_type", "currency", "branch_city", "business_line"],
    "compliance_alerts": ["alert_type", "status", "severity"],
}

# Business date column of each core raw table.
BUSINESS_DATE_COLUMNS: dict[str, str] = {
    "customers": "onboarding_date",
    "bank_transactions": "transaction_date",
    "compliance_alerts": "alert_date",
}
