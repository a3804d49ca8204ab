"""Member dimension maintenance: applying change records from the member database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEMBER_COLUMNS = ["user_id", "nickname", "joined_at", "grade", "gender", "birth_year", "skin_type", "skin_concerns",
                  "region", "marketing_opt_in", "updated_at"]
CHANGED_COLUMNS = ["grade", "skin_type", "region", "marketing_opt_in"]


def merge_member_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """The member table after applying every change: the last change per user wins, deletes remove.

    Copies of a change share its change_id and are harmless: the last change is the maximum by
    change_id, so applying the same records again gives the same table. Changes are reduced to one
    row per user with a partial aggregation before the single full outer join with the snapshot.
    """
    last = F.max_by(F.struct("op", "changed_at", *CHANGED_COLUMNS), F.col("change_id"))
    first_insert = F.min_by(F.when(F.col("op") == "insert", F.col("changed_at")),
                            F.when(F.col("op") == "insert", F.col("change_id")))
    per_user = changes.groupBy("user_id").agg(last.alias("_last"), first_insert.alias("_inserted_at"))
    m = members.select(*MEMBER_COLUMNS).withColumn("_known", F.lit(True))
    merged = m.join(per_user, "user_id", "full_outer")
    changed = F.col("_last").isNotNull()
    out = merged.where(~changed | (F.col("_last.op") != "delete"))
    cols = []
    for c in MEMBER_COLUMNS:
        if c == "user_id":
            cols.append(F.col("user_id"))
        elif c in CHANGED_COLUMNS:
            cols.append(F.when(changed, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, F.col("_last.changed_at")).otherwise(F.col(c)).alias(c))
        elif c == "joined_at":
            cols.append(F.when(F.col("_known").isNotNull(), F.col(c)).otherwise(F.col("_inserted_at")).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def closed_accounts(changes: DataFrame) -> DataFrame:
    """Users (user_id) whose last change is a delete. Who joined again afterwards isn't among them."""
    return (changes.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max_by("op", "change_id").alias("_op"))
            .where(F.col("_op") == "delete").select("user_id"))


def member_history(members: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each version of a member's attributes: valid from ``valid_from`` until before ``valid_to``.

    Changes apply in ``change_id`` order. A change that is stamped earlier than one before it applies from that
    one's time on, so versions of a member never overlap. A delete ends a version and starts none. The snapshot in
    ``members`` is the version before a member's first change. Versions that are over at once are left out. The
    open ones (``valid_to`` is null) are those of :func:`merge_member_changes`.
    """
    first = members.select("user_id", F.lit(None).cast("long").alias("change_id"), F.lit("insert").alias("op"),
                           F.lit(None).cast("timestamp").alias("changed_at"), "joined_at", *CHANGED_COLUMNS)
    later = changes.dropDuplicates(["change_id"]).select(
        "user_id", "change_id", "op", "changed_at", F.lit(None).cast("timestamp").alias("joined_at"), *CHANGED_COLUMNS)
    in_order = Window.partitionBy("user_id").orderBy(F.col("change_id").asc_nulls_first())
    versions = first.unionByName(later).withColumn("valid_from", F.coalesce("joined_at", F.max("changed_at").over(in_order)))
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(in_order))
    return (versions.where((F.col("op") != "delete") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
            .select("user_id", "valid_from", "valid_to", *CHANGED_COLUMNS))


MEMBER_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM member_changes),
t AS (SELECT *, max(changed_at) OVER (PARTITION BY user_id ORDER BY change_id) AS applies FROM c),
v AS (
  SELECT user_id, change_id, op, applies AS valid_from, grade, skin_type, region, marketing_opt_in FROM t
  UNION ALL
  SELECT user_id, -1, 'insert', joined_at, grade, skin_type, region, marketing_opt_in FROM members),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY change_id) AS valid_to FROM v)
SELECT user_id, valid_from, valid_to, grade, skin_type, region, marketing_opt_in
FROM n WHERE op <> 'delete' AND (valid_to IS NULL OR valid_to > valid_from)
"""


MERGE_MEMBER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM member_changes),
l AS (SELECT user_id, arg_max(c, change_id) AS last FROM c GROUP BY user_id),
i AS (SELECT user_id, arg_min(changed_at, change_id) AS inserted_at FROM c WHERE op = 'insert' GROUP BY user_id),
j AS (SELECT coalesce(m.user_id, l.user_id) AS user_id, m.*, l.last, i.inserted_at, m.user_id IS NOT NULL AS known
      FROM members m FULL OUTER JOIN l ON m.user_id = l.user_id LEFT JOIN i ON i.user_id = coalesce(m.user_id, l.user_id))
SELECT j.user_id, nickname, CASE WHEN known THEN joined_at ELSE inserted_at END AS joined_at,
  CASE WHEN last IS NULL THEN grade ELSE last.grade END AS grade, gender, birth_year,
  CASE WHEN last IS NULL THEN skin_type ELSE last.skin_type END AS skin_type, skin_concerns,
  CASE WHEN last IS NULL THEN region ELSE last.region END AS region,
  CASE WHEN last IS NULL THEN marketing_opt_in ELSE last.marketing_opt_in END AS marketing_opt_in,
  CASE WHEN last IS NULL THEN updated_at ELSE last.changed_at END AS updated_at
FROM j WHERE last IS NULL OR last.op <> 'delete'
"""
