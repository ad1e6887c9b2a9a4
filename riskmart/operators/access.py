"""Access audit over role, grant and object catalogs.

Grants are data here: nothing is enforced. Revoked grants stay as rows with
``deleted_on`` set and never count as active, even when a live copy of the same
grant exists (the live copy counts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.sources.tables import materialise

# The account's administrator roles.
ADMIN_ROLES = ["ACCOUNTADMIN", "SECURITYADMIN"]
CI_ROLE_PREFIX = "CI_"
HOPS_PER_ROUND = 4


def active_grants(grants: DataFrame) -> DataFrame:
    """Undeleted privilege grants to roles."""
    return grants.where(F.col("deleted_on").isNull() & (F.col("granted_to") == F.lit("ROLE"))).select(
        F.col("grantee_name").alias("role_name"),
        "privilege",
        F.col("granted_on").alias("object_type"),
        F.col("name").alias("object_name"),
    )


def user_role_assignments(user_grants: DataFrame) -> DataFrame:
    """Distinct (user, role) pairs with at least one undeleted grant."""
    return (
        user_grants.where(F.col("deleted_on").isNull())
        .select(F.col("grantee_name").alias("user_name"), F.col("role").alias("role_name"))
        .distinct()
    )


def role_edges(grants: DataFrame) -> DataFrame:
    """Active role hierarchy: holder_role holds granted_role."""
    return (
        grants.where(
            F.col("deleted_on").isNull()
            & (F.col("granted_on") == F.lit("ROLE"))
            & (F.col("granted_to") == F.lit("ROLE"))
        )
        .select(F.col("grantee_name").alias("holder_role"), F.col("name").alias("granted_role"))
        .distinct()
    )


def role_hierarchy(edges: DataFrame, hops_per_round: int = HOPS_PER_ROUND) -> DataFrame:
    """Transitive closure of the role graph with the shortest chain length.

    Breadth-first from the direct grants. Each round extends the frontier (the
    pairs at the deepest known depth) by one to ``hops_per_round`` edges in a
    single plan, keeps the least depth per pair and drops pairs already known
    or pairing a role with itself; the next round starts from the pairs found
    at the round's last depth. A pair at distance D has a shortest chain whose
    prefix ends on the frontier, so the least depth found is exact. The search
    stops when a round reaches nothing at its last depth, so cycles terminate.
    Every round is materialised once and cut from its lineage (a reliable
    checkpoint when the cluster names a checkpoint folder); without the cut,
    each round's plan would contain all earlier rounds.
    """
    base = edges.where(F.col("holder_role") != F.col("granted_role")).select(
        "holder_role", F.col("granted_role").alias("inherited_role"), F.lit(1).alias("depth")
    ).distinct()
    frontier, reached = materialise(base)
    known = frontier
    next_hop = edges.select(F.col("holder_role").alias("_via"), F.col("granted_role").alias("_next"))
    depth = 1
    while reached:
        walk = frontier.select("holder_role", "inherited_role")
        candidates = None
        for hop in range(1, hops_per_round + 1):
            walk = (
                walk.join(next_hop, walk["inherited_role"] == next_hop["_via"])
                .select("holder_role", F.col("_next").alias("inherited_role"))
                .where(F.col("holder_role") != F.col("inherited_role"))
                .distinct()
            )
            level = walk.withColumn("depth", F.lit(depth + hop))
            candidates = level if candidates is None else candidates.unionByName(level)
        shortest = candidates.groupBy("holder_role", "inherited_role").agg(F.min("depth").alias("depth"))
        pairs = known.select("holder_role", "inherited_role")
        new, added = materialise(shortest.join(pairs, ["holder_role", "inherited_role"], "left_anti"))
        if not added:
            break
        depth += hops_per_round
        known = known.unionByName(new)
        frontier = new.where(F.col("depth") == F.lit(depth))
        reached = added
    return known.select("holder_role", "inherited_role", F.col("depth").cast("int"))


def redundant_role_grants(edges: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Direct grants (h, g) also inherited through another held role v: (h, v) an edge, (v, g) in the closure."""
    via = edges.select("holder_role", F.col("granted_role").alias("via_role"))
    reach = hierarchy.select(F.col("holder_role").alias("via_role"), F.col("inherited_role").alias("granted_role"), "depth")
    indirect = via.join(reach, "via_role").where(F.col("via_role") != F.col("granted_role"))
    return (
        indirect.join(edges, ["holder_role", "granted_role"], "left_semi")
        .groupBy("holder_role", "granted_role")
        .agg(
            F.count_distinct("via_role").alias("via_roles"),
            (F.min("depth") + 1).cast("int").alias("shortest_indirect_depth"),
        )
    )


def role_inventory(roles: DataFrame, edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per role: distinct users, holders, held roles, creation time, system flag and documentation."""
    users = assignments.groupBy("role_name").agg(F.count_distinct("user_name").alias("users"))
    holders = edges.groupBy(F.col("granted_role").alias("role_name")).agg(
        F.count_distinct("holder_role").alias("granted_to_roles")
    )
    holds = edges.groupBy(F.col("holder_role").alias("role_name")).agg(F.count_distinct("granted_role").alias("holds_roles"))
    out = roles.join(users, "role_name", "left").join(holders, "role_name", "left").join(holds, "role_name", "left")
    documented = F.coalesce(F.length(F.trim(F.col("comment"))) > 0, F.lit(False))
    return out.select(
        "role_name",
        "is_system",
        "created_on",
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        F.coalesce(F.col("granted_to_roles"), F.lit(0)).cast("bigint").alias("granted_to_roles"),
        F.coalesce(F.col("holds_roles"), F.lit(0)).cast("bigint").alias("holds_roles"),
        documented.alias("is_documented"),
    )


def account_privileges(active: DataFrame) -> DataFrame:
    """Distinct account-level privileges per role: count and code-point-sorted list."""
    return (
        active.where(F.col("object_type") == F.lit("ACCOUNT"))
        .groupBy("role_name")
        .agg(F.collect_set("privilege").alias("_p"))
        .select(
            "role_name",
            F.size("_p").cast("bigint").alias("privilege_count"),
            F.array_join(F.array_sort("_p"), ", ").alias("privileges"),
        )
    )


def privilege_sprawl(active: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` roles with most active grants (ties by name), with the object types they span."""
    per = active.groupBy("role_name").agg(
        F.count(F.lit(1)).alias("grants"), F.count_distinct("object_type").alias("object_types")
    )
    order = [F.desc("grants"), F.asc("role_name")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "role_name", "grants", "object_types"
    )


def ownership_risk(objects: DataFrame, active: DataFrame, admin_roles: Sequence[str] = ADMIN_ROLES) -> DataFrame:
    """Owner and risk level of every object: HIGH for an admin-owned production object,
    MEDIUM when exactly one of the two holds, LOW otherwise."""
    owners = (
        active.where(F.col("privilege") == F.lit("OWNERSHIP"))
        .groupBy("object_type", "object_name")
        .agg(F.min("role_name").alias("owner"))
    )
    joined = objects.join(owners, ["object_type", "object_name"], "left")
    admin = F.coalesce(F.col("owner").isin(list(admin_roles)), F.lit(False))
    prod = F.coalesce(F.col("is_production"), F.lit(False))
    risk = F.when(admin & prod, "HIGH").when(admin | prod, "MEDIUM").otherwise("LOW")
    return joined.select("object_type", "object_name", "owner", "is_production", risk.alias("risk_level"))


GOVERNANCE_RULES = [
    "admin_owned_production",
    "admin_user",
    "ci_production_access",
    "direct_user_grant",
    "undocumented_role",
    "unassigned_role",
]


def governance_gaps(
    roles: DataFrame,
    grants: DataFrame,
    assignments: DataFrame,
    objects: DataFrame,
    hierarchy: DataFrame,
    admin_roles: Sequence[str] = ADMIN_ROLES,
    ci_prefix: str = CI_ROLE_PREFIX,
) -> DataFrame:
    """Findings (rule, subject, severity, affected) of the six governance rules."""
    active = active_grants(grants)
    edges = role_edges(grants)

    owned = ownership_risk(objects, active, admin_roles).where(F.col("risk_level") == "HIGH").select(
        F.lit("admin_owned_production").alias("rule"), F.col("object_name").alias("subject"),
        F.lit("Critical").alias("severity"), F.lit(1).cast("bigint").alias("affected"),
    )

    system = roles.select("role_name", F.col("is_system").alias("_system"))
    admins = assignments.where(F.col("role_name").isin(list(admin_roles))).select("user_name").distinct()
    others = (
        assignments.where(~F.col("role_name").isin(list(admin_roles)))
        .join(system, "role_name", "left")
        .where(~F.coalesce(F.col("_system"), F.lit(False)))
        .groupBy("user_name")
        .agg(F.count_distinct("role_name").alias("_others"))
    )
    admin_users = admins.join(others, "user_name", "left").select(
        F.lit("admin_user").alias("rule"), F.col("user_name").alias("subject"),
        F.lit("Medium").alias("severity"), F.coalesce(F.col("_others"), F.lit(0)).cast("bigint").alias("affected"),
    )

    prod_dbs = objects.where(
        (F.col("object_type") == F.lit("DATABASE")) & F.coalesce(F.col("is_production"), F.lit(False))
    ).select(F.col("object_name").alias("database")).distinct()
    db_grants = (
        active.where(F.col("object_type") == F.lit("DATABASE"))
        .select(F.col("role_name").alias("_grantee"), F.col("object_name").alias("database"))
        .join(prod_dbs, "database", "left_semi")
    )
    # A role reaches a grant it holds itself or one held by any role it inherits.
    reach = hierarchy.select(F.col("holder_role").alias("role_name"), F.col("inherited_role").alias("_grantee"))
    holders = (
        active.select(F.col("role_name"))
        .unionByName(hierarchy.select(F.col("holder_role").alias("role_name")))
        .distinct()
        .where(F.col("role_name").startswith(ci_prefix))
    )
    selves = holders.select("role_name", F.col("role_name").alias("_grantee"))
    ci_reach = selves.unionByName(reach.join(holders, "role_name", "left_semi"))
    ci = (
        ci_reach.join(db_grants, "_grantee")
        .groupBy("role_name")
        .agg(F.count_distinct("database").alias("affected"))
        .select(
            F.lit("ci_production_access").alias("rule"), F.col("role_name").alias("subject"),
            F.lit("Medium").alias("severity"), F.col("affected").cast("bigint"),
        )
    )

    direct = (
        grants.where(F.col("deleted_on").isNull() & (F.col("granted_to") == F.lit("USER")))
        .groupBy("grantee_name")
        .agg(F.count(F.lit(1)).alias("affected"))
        .select(
            F.lit("direct_user_grant").alias("rule"), F.col("grantee_name").alias("subject"),
            F.lit("Medium").alias("severity"), F.col("affected").cast("bigint"),
        )
    )

    custom = roles.where(~F.coalesce(F.col("is_system"), F.lit(False)))
    undocumented = (
        custom.where(F.coalesce(F.length(F.trim(F.col("comment"))) == 0, F.lit(True)))
        .agg(F.count(F.lit(1)).alias("affected"))
        .where(F.col("affected") > 0)
        .select(
            F.lit("undocumented_role").alias("rule"), F.lit("access_roles").alias("subject"),
            F.lit("Low").alias("severity"), F.col("affected").cast("bigint"),
        )
    )
    held = assignments.select("role_name").unionByName(edges.select(F.col("granted_role").alias("role_name"))).distinct()
    unassigned = (
        custom.join(held, "role_name", "left_anti")
        .agg(F.count(F.lit(1)).alias("affected"))
        .where(F.col("affected") > 0)
        .select(
            F.lit("unassigned_role").alias("rule"), F.lit("access_roles").alias("subject"),
            F.lit("Low").alias("severity"), F.col("affected").cast("bigint"),
        )
    )
    return owned.unionByName(admin_users).unionByName(ci).unionByName(direct).unionByName(undocumented).unionByName(
        unassigned
    )


def access_audit_summary(
    roles: DataFrame, active: DataFrame, assignments: DataFrame, gaps: DataFrame
) -> DataFrame:
    """One-row scorecard: totals, issues per severity and the share of rules with no finding."""
    zero = F.lit(0).cast("bigint")
    role_counts = roles.agg(
        F.count(F.lit(1)).alias("total_roles"),
        F.count_if(F.coalesce(F.col("is_system"), F.lit(False))).alias("system_roles"),
    )
    users = assignments.agg(F.count_distinct("user_name").alias("active_users"))
    grants = active.agg(F.count(F.lit(1)).alias("active_grants"))
    sev = gaps.agg(
        *[F.count_if(F.col("severity") == F.lit(s)).alias(f"{s.lower()}_issues") for s in ("Critical", "High", "Medium", "Low")],
        F.count_distinct("rule").alias("_rules_hit"),
    )
    combined = (
        role_counts.unionByName(users, allowMissingColumns=True)
        .unionByName(grants, allowMissingColumns=True)
        .unionByName(sev, allowMissingColumns=True)
    )
    names = ["total_roles", "system_roles", "active_users", "active_grants",
             "critical_issues", "high_issues", "medium_issues", "low_issues", "_rules_hit"]
    merged = combined.agg(*[F.coalesce(F.max(n), zero).cast("bigint").alias(n) for n in names])
    rules = len(GOVERNANCE_RULES)
    return merged.select(
        "total_roles",
        "system_roles",
        (F.col("total_roles") - F.col("system_roles")).alias("custom_roles"),
        "active_users",
        "active_grants",
        "critical_issues",
        "high_issues",
        "medium_issues",
        "low_issues",
        ((F.lit(rules) - F.col("_rules_hit")) * 100.0 / F.lit(rules)).cast("double").alias("rules_passed_pct"),
    )


def user_access_review(assignments: DataFrame, hierarchy: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Production objects each user can reach, with the distinct privileges and how the user holds them.

    A user has the assigned roles and all that these inherit; grants made to the user directly count as well.
    """
    inherited = assignments.join(hierarchy, F.col("role_name") == F.col("holder_role"))
    held = assignments.select("user_name", "role_name").union(inherited.select("user_name", "inherited_role")).distinct()
    production = objects.where("is_production").select("object_type", "object_name").distinct()
    live = (
        grants.where(F.col("deleted_on").isNull() & F.col("granted_to").isin("ROLE", "USER"))
        .select(F.col("granted_on").alias("object_type"), F.col("name").alias("object_name"), "granted_to", "grantee_name", "privilege")
        .join(production, ["object_type", "object_name"]).distinct()
    )
    by_role = live.where("granted_to = 'ROLE'").join(held, F.col("grantee_name") == F.col("role_name"))
    direct = live.where("granted_to = 'USER'").withColumns(
        {"user_name": F.col("grantee_name"), "role_name": F.lit(None).cast("string")})
    columns = ["user_name", "object_type", "object_name", "privilege", "role_name"]
    return by_role.select(*columns).union(direct.select(*columns)).groupBy("user_name", "object_type", "object_name").agg(
        F.sort_array(F.collect_set("privilege")).alias("privileges"),
        F.count_distinct("role_name").alias("granting_roles"),
        F.bool_or(F.col("role_name").isNull()).alias("has_direct_grant"),
    )


def granted_at(grants: DataFrame, time: dt.datetime) -> DataFrame:
    """The grants that held at ``time``, as undeleted ones."""
    held = (F.col("created_on") <= F.lit(time)) & (F.col("deleted_on").isNull() | (F.col("deleted_on") > F.lit(time)))
    return grants.where(held).withColumn("deleted_on", F.lit(None).cast("timestamp"))


def access_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Privileges on production objects that users have in only one of two access reviews: gained or lost."""
    key = ["user_name", "object_type", "object_name", "privilege"]
    states = [
        review.select("user_name", "object_type", "object_name", F.explode("privileges").alias("privilege"), F.lit(change).alias("change"))
        for review, change in ((before, "lost"), (now, "gained"))
    ]
    sides = states[0].union(states[1]).groupBy(*key).agg(F.min("change").alias("change"), F.max("change").alias("other"))
    return sides.where("change = other").select(*key, "change")
