"""Reporting-line analyses over ``employee.supervisorid``: chains, team roll-ups and levels.

The supervisor walk is computed breadth-first as a sequence of equi-joins: each round
extends every open walk by one step. A walk stops at a null supervisor, at an id absent
from ``employee`` (still reported as the last ancestor), or when the next id is already on
its path, so loops end after each member is listed once. The number of rounds is the
longest walk; lineage is cut every few rounds, and once more for the finished walks, with a
reliable checkpoint in the shared checkpoint folder, so a lost executor recomputes at most a
few rounds and no round stays cached after the walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.model import Tables, folder_query
from ledgerline.session import shared_folder

CHECKPOINT_EVERY = 4


def reporting_walks(employees: DataFrame) -> DataFrame:
    """empid, ancestor_id, depth and the ancestor's own supervisor for every step of every walk.

    ``known`` tells whether the ancestor exists in ``employee``; its ``next_id`` is then its
    supervisorid (or null), and null for an absent ancestor.
    """
    shared_folder(employees.sparkSession)  # the folder that reliable checkpoints go to
    links = employees.select(
        F.col("empid").alias("ancestor_id"),
        F.col("supervisorid").alias("next_id"),
        F.lit(True).alias("known"),
    ).dropDuplicates(["ancestor_id"])
    # A self-supervised employee's first step would revisit the start, so that walk is empty.
    frontier = employees.where(
        F.col("supervisorid").isNotNull() & (F.col("supervisorid") != F.col("empid"))
    ).select(
        "empid",
        F.col("supervisorid").alias("ancestor_id"),
        F.lit(1).alias("depth"),
        F.array("empid", "supervisorid").alias("path"),
    )
    steps = []
    cached = []
    round_no = 0
    while True:
        resolved = frontier.join(links, "ancestor_id", "left").select(
            "empid",
            "ancestor_id",
            "depth",
            "path",
            F.coalesce("known", F.lit(False)).alias("known"),
            "next_id",
        )
        round_no += 1
        if round_no % CHECKPOINT_EVERY == 0:
            resolved = resolved.checkpoint(eager=True)
        else:
            resolved = resolved.cache()
            cached.append(resolved)
        steps.append(resolved.drop("path"))
        frontier = resolved.where(
            F.col("next_id").isNotNull() & ~F.array_contains("path", F.col("next_id"))
        ).select(
            "empid",
            F.col("next_id").alias("ancestor_id"),
            (F.col("depth") + 1).alias("depth"),
            F.array_append("path", F.col("next_id")).alias("path"),
        )
        if frontier.isEmpty():
            break
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    # The result is written once to the shared checkpoint folder, so the rounds' caches can go.
    out = out.checkpoint(eager=True)
    for frame in cached:
        frame.unpersist()
    return out


@folder_query
def employee_reporting_chain(t: Tables) -> DataFrame:
    """Every supervisor above each employee, direct or indirect, with the levels between."""
    walks = reporting_walks(t["employee"].select("empid", "supervisorid"))
    return walks.select("empid", "ancestor_id", F.col("depth").cast("int")).orderBy("empid", "depth")


EMPLOYEE_REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(empid, ancestor_id, depth, path) AS (
  SELECT empid, supervisorid, 1, [empid, supervisorid] FROM employee
  WHERE supervisorid IS NOT NULL AND supervisorid <> empid
  UNION ALL
  SELECT w.empid, e.supervisorid, w.depth + 1, list_append(w.path, e.supervisorid)
  FROM walk w JOIN employee e ON e.empid = w.ancestor_id
  WHERE e.supervisorid IS NOT NULL AND NOT list_contains(w.path, e.supervisorid)
)
SELECT empid, ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk
"""


@folder_query
def org_levels(t: Tables) -> DataFrame:
    """Top of each employee's reporting line, its level below it, and broken-line flags."""
    employees = t["employee"].select("empid", "supervisorid")
    walks = reporting_walks(employees)
    last = walks.groupBy("empid").agg(
        F.max_by(F.struct("ancestor_id", "known", "next_id", "depth"), F.col("depth")).alias("w")
    )
    out = employees.join(last, "empid", "left")
    no_walk = F.col("w").isNull()
    # Without a walk an employee is either a top employee or its own supervisor (a loop).
    top = no_walk & F.col("supervisorid").isNull()
    self_loop = no_walk & F.col("supervisorid").isNotNull()
    dangling = ~no_walk & ~F.col("w.known")
    in_loop = (~no_walk & F.col("w.known") & F.col("w.next_id").isNotNull()) | self_loop
    out = out.select(
        "empid",
        F.when(top, F.col("empid"))
        .when(~no_walk & ~dangling & ~in_loop, F.col("w.ancestor_id"))
        .alias("root_id"),
        F.when(top, F.lit(0))
        .when(~no_walk & ~dangling & ~in_loop, F.col("w.depth"))
        .cast("int")
        .alias("level"),
        F.coalesce(dangling, F.lit(False)).alias("dangling"),
        F.coalesce(in_loop, F.lit(False)).alias("in_loop"),
    )
    return out.orderBy("empid")


ORG_LEVELS_SQL = """
WITH RECURSIVE walk(empid, ancestor_id, depth, path) AS (
  SELECT empid, supervisorid, 1, [empid, supervisorid] FROM employee
  WHERE supervisorid IS NOT NULL AND supervisorid <> empid
  UNION ALL
  SELECT w.empid, e.supervisorid, w.depth + 1, list_append(w.path, e.supervisorid)
  FROM walk w JOIN employee e ON e.empid = w.ancestor_id
  WHERE e.supervisorid IS NOT NULL AND NOT list_contains(w.path, e.supervisorid)
), last AS (
  SELECT empid, arg_max(ancestor_id, depth) AS a, MAX(depth) AS d FROM walk GROUP BY empid
)
SELECT e.empid,
       CASE WHEN l.empid IS NULL AND e.supervisorid IS NULL THEN e.empid
            WHEN p.empid IS NOT NULL AND p.supervisorid IS NULL THEN l.a END AS root_id,
       CAST(CASE WHEN l.empid IS NULL AND e.supervisorid IS NULL THEN 0
                 WHEN p.empid IS NOT NULL AND p.supervisorid IS NULL THEN l.d END AS INTEGER) AS level,
       COALESCE(l.empid IS NOT NULL AND p.empid IS NULL, FALSE) AS dangling,
       COALESCE(l.empid IS NOT NULL AND p.empid IS NOT NULL AND p.supervisorid IS NOT NULL, FALSE)
         OR COALESCE(e.supervisorid = e.empid, FALSE) AS in_loop
FROM employee e LEFT JOIN last l ON e.empid = l.empid LEFT JOIN employee p ON p.empid = l.a
"""


@folder_query
def team_purchase_rollup(t: Tables) -> DataFrame:
    """Purchase spend of each employee and of everyone reporting to them, directly or not."""
    employees = t["employee"].select("empid", "supervisorid")
    own = (
        t["supplierorder"]
        .where(F.col("empid").isNotNull())
        .groupBy("empid")
        .agg(F.sum("suporderamount").alias("spent"))
    )
    own = employees.select("empid").join(own, "empid", "left").select(
        "empid", F.coalesce("spent", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("own_spent")
    )
    walks = reporting_walks(employees).select("empid", "ancestor_id")
    below = (
        walks.join(own, "empid")
        .groupBy(F.col("ancestor_id").alias("empid"))
        .agg(F.sum("own_spent").alias("below_spent"), F.count(F.lit(1)).alias("below_n"))
    )
    out = own.join(below, "empid", "left").select(
        "empid",
        "own_spent",
        (F.col("own_spent") + F.coalesce("below_spent", F.lit(0))).cast("decimal(22,2)").alias("team_spent"),
        (F.lit(1) + F.coalesce("below_n", F.lit(0))).cast("bigint").alias("team_size"),
    )
    return out.orderBy("empid")


TEAM_PURCHASE_ROLLUP_SQL = """
WITH RECURSIVE walk(empid, ancestor_id, depth, path) AS (
  SELECT empid, supervisorid, 1, [empid, supervisorid] FROM employee
  WHERE supervisorid IS NOT NULL AND supervisorid <> empid
  UNION ALL
  SELECT w.empid, e.supervisorid, w.depth + 1, list_append(w.path, e.supervisorid)
  FROM walk w JOIN employee e ON e.empid = w.ancestor_id
  WHERE e.supervisorid IS NOT NULL AND NOT list_contains(w.path, e.supervisorid)
), own AS (
  SELECT e.empid, CAST(COALESCE(SUM(o.suporderamount), 0) AS DECIMAL(20,2)) AS own_spent
  FROM employee e LEFT JOIN supplierorder o ON o.empid = e.empid GROUP BY e.empid
), below AS (
  SELECT w.ancestor_id AS empid, SUM(own.own_spent) AS s, COUNT(*) AS n
  FROM walk w JOIN own ON own.empid = w.empid GROUP BY w.ancestor_id
)
SELECT own.empid, own.own_spent,
       CAST(own.own_spent + COALESCE(below.s, 0) AS DECIMAL(22,2)) AS team_spent,
       CAST(1 + COALESCE(below.n, 0) AS BIGINT) AS team_size
FROM own LEFT JOIN below ON own.empid = below.empid
"""
