"""Access-audit jobs over the role, grant and object catalogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import access as ops
from riskmart.sources.tables import read_source

AS_OF = dt.datetime(2026, 4, 25, tzinfo=dt.UTC)
AUDITED_DAYS = 90


def _grants(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, "role_grants", source_dir)


def _assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.user_role_assignments(read_source(spark, "user_role_grants", source_dir))


def active_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.active_grants(_grants(spark, source_dir))


def user_role_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _assignments(spark, source_dir)


def role_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.role_edges(_grants(spark, source_dir))


def role_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.role_hierarchy(ops.role_edges(_grants(spark, source_dir)))


def redundant_role_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    edges = ops.role_edges(_grants(spark, source_dir))
    return ops.redundant_role_grants(edges, ops.role_hierarchy(edges))


def role_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.role_inventory(
        read_source(spark, "access_roles", source_dir),
        ops.role_edges(_grants(spark, source_dir)),
        _assignments(spark, source_dir),
    )


def account_privileges(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.account_privileges(ops.active_grants(_grants(spark, source_dir)))


def privilege_sprawl(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.privilege_sprawl(ops.active_grants(_grants(spark, source_dir)))


def ownership_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.ownership_risk(
        read_source(spark, "account_objects", source_dir), ops.active_grants(_grants(spark, source_dir))
    )


def governance_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    grants = _grants(spark, source_dir)
    return ops.governance_gaps(
        read_source(spark, "access_roles", source_dir),
        grants,
        _assignments(spark, source_dir),
        read_source(spark, "account_objects", source_dir),
        ops.role_hierarchy(ops.role_edges(grants)),
    )


def access_audit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    grants = _grants(spark, source_dir)
    return ops.access_audit_summary(
        read_source(spark, "access_roles", source_dir),
        ops.active_grants(grants),
        _assignments(spark, source_dir),
        governance_gaps(spark, source_dir),
    )


def user_access_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which production databases and warehouses every user can reach, for the periodic access review."""
    grants = _grants(spark, source_dir)
    return ops.user_access_review(
        _assignments(spark, source_dir), ops.role_hierarchy(ops.role_edges(grants)), grants,
        read_source(spark, "account_objects", source_dir),
    )


def access_changes(spark: SparkSession, source_dir: str, since: dt.datetime = AS_OF - dt.timedelta(days=AUDITED_DAYS)) -> DataFrame:
    """Production access that each user gained or lost ``since`` then, from the history of grants, for the quarterly audit."""
    grants, assigned = ops.granted_at(_grants(spark, source_dir), since), read_source(spark, "user_role_grants", source_dir)
    before = ops.user_access_review(
        ops.user_role_assignments(ops.granted_at(assigned, since)), ops.role_hierarchy(ops.role_edges(grants)), grants,
        read_source(spark, "account_objects", source_dir),
    )
    return ops.access_changes(before, user_access_review(spark, source_dir))


# Reference SQL (DuckDB over the raw tables) stating what the jobs above return.

ACTIVE_GRANTS_SQL = """SELECT grantee_name AS role_name, privilege, granted_on AS object_type, name AS object_name
FROM role_grants WHERE deleted_on IS NULL AND granted_to = 'ROLE'"""

USER_ROLE_ASSIGNMENTS_SQL = """SELECT DISTINCT grantee_name AS user_name, role AS role_name
FROM user_role_grants WHERE deleted_on IS NULL"""

ROLE_EDGES_SQL = """SELECT DISTINCT grantee_name AS holder_role, name AS granted_role FROM role_grants
WHERE deleted_on IS NULL AND granted_on = 'ROLE' AND granted_to = 'ROLE'"""

# The closure by recursion over walks; a shortest chain never has more steps than there are edges.
_ACCESS_CTES = f"""WITH RECURSIVE active AS ({ACTIVE_GRANTS_SQL}),
assignments AS ({USER_ROLE_ASSIGNMENTS_SQL}),
edges AS ({ROLE_EDGES_SQL}),
walks(holder_role, inherited_role, depth) AS (
  SELECT holder_role, granted_role, 1 FROM edges WHERE holder_role <> granted_role
  UNION
  SELECT w.holder_role, e.granted_role, w.depth + 1 FROM walks w JOIN edges e ON w.inherited_role = e.holder_role
  WHERE e.granted_role <> w.holder_role AND w.depth < (SELECT count(*) FROM edges)),
reach AS (SELECT holder_role, inherited_role, CAST(min(depth) AS INTEGER) AS depth FROM walks GROUP BY 1, 2),
ownership AS (
  SELECT o.object_type, o.object_name, w.owner, o.is_production,
         CASE WHEN coalesce(w.owner IN ('ACCOUNTADMIN', 'SECURITYADMIN'), false) AND coalesce(o.is_production, false)
                THEN 'HIGH'
              WHEN coalesce(w.owner IN ('ACCOUNTADMIN', 'SECURITYADMIN'), false) OR coalesce(o.is_production, false)
                THEN 'MEDIUM'
              ELSE 'LOW' END AS risk_level
  FROM account_objects o LEFT JOIN (
    SELECT object_type, object_name, min(role_name) AS owner FROM active WHERE privilege = 'OWNERSHIP' GROUP BY 1, 2
  ) w ON o.object_type = w.object_type AND o.object_name = w.object_name),
prod_db_grants AS (
  SELECT role_name AS grantee, object_name AS db FROM active
  WHERE object_type = 'DATABASE' AND object_name IN (
    SELECT object_name FROM account_objects WHERE object_type = 'DATABASE' AND coalesce(is_production, false))),
ci_roles AS (
  SELECT DISTINCT role_name FROM (SELECT role_name FROM active UNION SELECT holder_role FROM reach)
  WHERE starts_with(role_name, 'CI_')),
ci_reach AS (
  SELECT role_name, role_name AS grantee FROM ci_roles
  UNION SELECT holder_role, inherited_role FROM reach WHERE holder_role IN (SELECT role_name FROM ci_roles)),
gaps AS (
  SELECT 'admin_owned_production' AS rule, object_name AS subject, 'Critical' AS severity, CAST(1 AS BIGINT) AS affected
  FROM ownership WHERE risk_level = 'HIGH'
  UNION ALL
  SELECT 'admin_user', a.user_name, 'Medium', (
    SELECT count(DISTINCT o.role_name) FROM assignments o LEFT JOIN access_roles r ON o.role_name = r.role_name
    WHERE o.user_name = a.user_name AND o.role_name NOT IN ('ACCOUNTADMIN', 'SECURITYADMIN')
      AND NOT coalesce(r.is_system, false))
  FROM (SELECT DISTINCT user_name FROM assignments WHERE role_name IN ('ACCOUNTADMIN', 'SECURITYADMIN')) a
  UNION ALL
  SELECT 'ci_production_access', c.role_name, 'Medium', count(DISTINCT g.db)
  FROM ci_reach c JOIN prod_db_grants g ON c.grantee = g.grantee GROUP BY c.role_name
  UNION ALL
  SELECT 'direct_user_grant', grantee_name, 'Medium', count(*) FROM role_grants
  WHERE deleted_on IS NULL AND granted_to = 'USER' GROUP BY grantee_name
  UNION ALL
  SELECT 'undocumented_role', 'access_roles', 'Low', count(*) FROM access_roles
  WHERE NOT coalesce(is_system, false) AND (comment IS NULL OR trim(comment) = '') HAVING count(*) > 0
  UNION ALL
  SELECT 'unassigned_role', 'access_roles', 'Low', count(*) FROM access_roles
  WHERE NOT coalesce(is_system, false)
    AND role_name NOT IN (SELECT role_name FROM assignments UNION SELECT granted_role FROM edges)
  HAVING count(*) > 0)"""

ROLE_HIERARCHY_SQL = f"{_ACCESS_CTES} SELECT * FROM reach"

REDUNDANT_ROLE_GRANTS_SQL = f"""{_ACCESS_CTES}
SELECT e.holder_role, e.granted_role, count(DISTINCT v.granted_role) AS via_roles,
       CAST(min(r.depth) + 1 AS INTEGER) AS shortest_indirect_depth
FROM edges e
JOIN edges v ON v.holder_role = e.holder_role AND v.granted_role <> e.granted_role
JOIN reach r ON r.holder_role = v.granted_role AND r.inherited_role = e.granted_role
GROUP BY 1, 2"""

ROLE_INVENTORY_SQL = f"""{_ACCESS_CTES}
SELECT r.role_name, r.is_system, r.created_on,
       coalesce((SELECT count(DISTINCT user_name) FROM assignments a WHERE a.role_name = r.role_name), 0) AS users,
       coalesce((SELECT count(DISTINCT holder_role) FROM edges e WHERE e.granted_role = r.role_name), 0)
         AS granted_to_roles,
       coalesce((SELECT count(DISTINCT granted_role) FROM edges e WHERE e.holder_role = r.role_name), 0) AS holds_roles,
       coalesce(length(trim(r.comment)) > 0, false) AS is_documented
FROM access_roles r"""

ACCOUNT_PRIVILEGES_SQL = f"""{_ACCESS_CTES}
SELECT role_name, count(DISTINCT privilege) AS privilege_count,
       array_to_string(list_sort(list_distinct(list(privilege))), ', ') AS privileges
FROM active WHERE object_type = 'ACCOUNT' GROUP BY 1"""

PRIVILEGE_SPRAWL_SQL = f"""{_ACCESS_CTES}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, role_name) AS INTEGER) AS rank, role_name,
       count(*) AS grants, count(DISTINCT object_type) AS object_types
FROM active GROUP BY role_name ORDER BY grants DESC, role_name LIMIT 10"""

OWNERSHIP_RISK_SQL = f"{_ACCESS_CTES} SELECT * FROM ownership"

GOVERNANCE_GAPS_SQL = f"{_ACCESS_CTES} SELECT * FROM gaps"

ACCESS_AUDIT_SUMMARY_SQL = f"""{_ACCESS_CTES}
SELECT (SELECT count(*) FROM access_roles) AS total_roles,
       (SELECT count(*) FROM access_roles WHERE coalesce(is_system, false)) AS system_roles,
       (SELECT count(*) FROM access_roles WHERE NOT coalesce(is_system, false)) AS custom_roles,
       (SELECT count(DISTINCT user_name) FROM assignments) AS active_users,
       (SELECT count(*) FROM active) AS active_grants,
       (SELECT count(*) FROM gaps WHERE severity = 'Critical') AS critical_issues,
       (SELECT count(*) FROM gaps WHERE severity = 'High') AS high_issues,
       (SELECT count(*) FROM gaps WHERE severity = 'Medium') AS medium_issues,
       (SELECT count(*) FROM gaps WHERE severity = 'Low') AS low_issues,
       100.0 * (6 - (SELECT count(DISTINCT rule) FROM gaps)) / 6 AS rules_passed_pct"""

USER_ACCESS_REVIEW_SQL = f"""{_ACCESS_CTES},
held AS (
  SELECT user_name, role_name FROM assignments
  UNION SELECT user_name, inherited_role FROM assignments JOIN reach ON role_name = holder_role),
reached AS (
  SELECT h.user_name, g.granted_on, g.name, g.privilege, h.role_name
  FROM role_grants g JOIN held h ON g.grantee_name = h.role_name WHERE g.granted_to = 'ROLE' AND g.deleted_on IS NULL
  UNION ALL
  SELECT grantee_name, granted_on, name, privilege, NULL FROM role_grants WHERE granted_to = 'USER' AND deleted_on IS NULL)
SELECT user_name, granted_on AS object_type, name AS object_name, list_sort(list(DISTINCT privilege)) AS privileges,
       count(DISTINCT role_name) AS granting_roles, bool_or(role_name IS NULL) AS has_direct_grant
FROM reached WHERE (granted_on, name) IN (SELECT (object_type, object_name) FROM account_objects WHERE is_production)
GROUP BY 1, 2, 3"""


def _reached_sql(state: str, held: str) -> str:
    """Common table expressions for the production privileges that users have through grants that are ``held``."""
    return f"""{state}_edges AS (
  SELECT DISTINCT grantee_name AS holder, name AS role FROM role_grants
  WHERE granted_on = 'ROLE' AND granted_to = 'ROLE' AND {held}),
{state}_roles(user_name, role) AS (
  SELECT grantee_name, role FROM user_role_grants WHERE {held}
  UNION SELECT r.user_name, e.role FROM {state}_roles r JOIN {state}_edges e ON r.role = e.holder),
{state}_access AS (
  SELECT r.user_name, g.granted_on AS object_type, g.name AS object_name, g.privilege
  FROM role_grants g JOIN {state}_roles r ON g.grantee_name = r.role WHERE g.granted_to = 'ROLE' AND {held}
  UNION SELECT grantee_name, granted_on, name, privilege FROM role_grants WHERE granted_to = 'USER' AND {held})"""


_HELD_BEFORE = """created_on <= TIMESTAMPTZ '2026-01-25 00:00:00+00'
  AND (deleted_on IS NULL OR deleted_on > TIMESTAMPTZ '2026-01-25 00:00:00+00')"""
ACCESS_CHANGES_SQL = f"""WITH RECURSIVE {_reached_sql('old', _HELD_BEFORE)}, {_reached_sql('new', 'deleted_on IS NULL')}
SELECT * FROM (
  SELECT *, 'lost' AS change FROM (SELECT * FROM old_access EXCEPT SELECT * FROM new_access)
  UNION ALL SELECT *, 'gained' FROM (SELECT * FROM new_access EXCEPT SELECT * FROM old_access))
WHERE (object_type, object_name) IN (SELECT (object_type, object_name) FROM account_objects WHERE is_production)"""
