"""Health profiles: conditional merges, merge metrics, schema evolution and appends.

The target is the current profile table, the source a batch of profile changes
with an erasure flag. Every merge returns the whole target afterwards and writes
it as a new table version under the checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.merge import MergeResult, When, latest_per_key, merge, src, tgt, upsert
from tributary.session import materialize, work_dir
from tributary.sources.tables import table

KEY = ["userid"]
PROFILE = ["gender", "age", "height", "weight", "smoker", "familyhistory", "cholestlevs", "bp", "risk"]


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, root, "health_records"), table(spark, root, "health_updates")


def prepared_source(updates: DataFrame) -> DataFrame:
    """Exact copies once, then each user's latest update; two different updates at the
    same latest time raise."""
    return latest_per_key(updates, KEY, "updated_at")


def conditional_merge(records: DataFrame, updates: DataFrame) -> MergeResult:
    """Erasure requests delete, other matches update the profile, new users are inserted
    (without last-seen, status or rescued data); erasures of unknown users are ignored."""
    source = prepared_source(updates)
    profile = {c: src(c) for c in KEY + PROFILE}
    return merge(
        records,
        source,
        KEY,
        [
            When("matched", "delete", condition=src("deleted")),
            When("matched", "update", assign={c: src(c) for c in PROFILE}),
            When("not_matched", "insert", condition=~src("deleted"), assign=profile),
        ],
    )


def health_merge_conditional(spark: SparkSession, root: str) -> DataFrame:
    records, updates = _sides(spark, root)
    return materialize(spark, conditional_merge(records, updates).table, "health_records_v1")


def health_merge_metrics(spark: SparkSession, root: str) -> DataFrame:
    records, updates = _sides(spark, root)
    return conditional_merge(records, updates).metrics()


def mark_inactive(records: DataFrame, updates: DataFrame, today: dt.date, days: int = 5) -> DataFrame:
    """Last-seen times from the batch (every row, deleted or not; each user's latest);
    new users are inserted active; target users absent from the batch but seen since
    ``today - days`` become inactive. Older absent users are untouched."""
    cutoff = dt.datetime.combine(today - dt.timedelta(days=days), dt.time(), tzinfo=dt.timezone.utc)
    target = records.select("userid", "last_seen", "status")
    seen = updates.groupBy(*KEY).agg(F.max("updated_at").alias("updated_at"))
    return merge(
        target,
        seen,
        KEY,
        [
            When("matched", "update", assign={"last_seen": src("updated_at")}),
            When(
                "not_matched",
                "insert",
                assign={"userid": src("userid"), "last_seen": src("updated_at"), "status": F.lit("active")},
            ),
            When("not_matched_by_source", "update", condition=tgt("last_seen") >= F.lit(cutoff),
                 assign={"status": F.lit("inactive")}),
        ],
    ).table


def health_merge_by_source(spark: SparkSession, root: str) -> DataFrame:
    records, updates = _sides(spark, root)
    return materialize(spark, mark_inactive(records, updates, dt.date(2024, 5, 2)), "health_last_seen")


def health_merge_evolve(spark: SparkSession, root: str) -> DataFrame:
    """Upsert with schema evolution: ``deleted`` and ``updated_at`` join the target schema
    (as data; nothing is deleted) and rows without a match read NULL in them."""
    records, updates = _sides(spark, root)
    merged = upsert(records, prepared_source(updates), KEY, evolve=True).table
    return materialize(spark, merged, "health_records_evolved")


def health_merge_update_only(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the risk score of known users; batch rows for unknown users are dropped."""
    records, updates = _sides(spark, root)
    merged = merge(records, prepared_source(updates), KEY, [When("matched", "update", assign={"risk": src("risk")})])
    return materialize(spark, merged.table, "health_records_risk")


def append_evolving(spark: SparkSession, stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Write ``stored`` as a table, append ``batch`` (extra columns allowed) as new files
    next to it, and read the folder with Parquet schema merging: earlier files are never
    rewritten and read NULL in the new columns."""
    path = work_dir(spark, "health_append")
    stored.write.mode("overwrite").parquet(path)
    batch.write.mode("append").parquet(path)
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    order = list(stored.columns) + [c for c in batch.columns if c not in stored.columns]
    return merged.select(*order)


def health_append_evolving(spark: SparkSession, root: str) -> DataFrame:
    records, updates = _sides(spark, root)
    return append_evolving(spark, records, updates)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_SOURCE_SQL = """
u AS (SELECT DISTINCT * FROM health_updates),
s AS (SELECT * FROM u QUALIFY updated_at = max(updated_at) OVER (PARTITION BY userid))
"""

_PROFILE_LIST = ", ".join(PROFILE)
_S_PROFILE = ", ".join(f"s.{c}" for c in PROFILE)

HEALTH_MERGE_CONDITIONAL_SQL = f"""
WITH {_SOURCE_SQL}
SELECT t.* FROM health_records t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.userid = t.userid)
UNION ALL
SELECT t.userid, {_S_PROFILE}, t.last_seen, t.status, t._rescued_data
FROM health_records t JOIN s ON s.userid = t.userid WHERE NOT s.deleted
UNION ALL
SELECT s.userid, {_S_PROFILE}, NULL::TIMESTAMPTZ, NULL::VARCHAR, NULL::VARCHAR
FROM s WHERE NOT s.deleted AND NOT EXISTS (SELECT 1 FROM health_records t WHERE t.userid = s.userid)
"""

HEALTH_MERGE_METRICS_SQL = f"""
WITH {_SOURCE_SQL},
m AS (SELECT s.*, EXISTS (SELECT 1 FROM health_records t WHERE t.userid = s.userid) AS known FROM s)
SELECT CAST(count_if(NOT known AND NOT deleted) AS BIGINT) AS num_inserted,
       CAST(count_if(known AND NOT deleted) AS BIGINT) AS num_updated,
       CAST(count_if(known AND deleted) AS BIGINT) AS num_deleted,
       CAST(count_if(NOT known AND deleted) AS BIGINT) AS num_ignored
FROM m
"""

HEALTH_MERGE_BY_SOURCE_SQL = """
WITH s AS (SELECT userid, max(updated_at) AS updated_at FROM health_updates GROUP BY userid)
SELECT t.userid, t.last_seen,
       CASE WHEN t.last_seen >= TIMESTAMPTZ '2024-04-27 00:00:00+00' THEN 'inactive' ELSE t.status END AS status
FROM health_records t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.userid = t.userid)
UNION ALL
SELECT t.userid, s.updated_at, t.status FROM health_records t JOIN s ON s.userid = t.userid
UNION ALL
SELECT s.userid, s.updated_at, 'active' FROM s
WHERE NOT EXISTS (SELECT 1 FROM health_records t WHERE t.userid = s.userid)
"""

HEALTH_MERGE_EVOLVE_SQL = f"""
WITH {_SOURCE_SQL}
SELECT t.*, NULL::BOOLEAN AS deleted, NULL::TIMESTAMPTZ AS updated_at
FROM health_records t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.userid = t.userid)
UNION ALL
SELECT t.userid, {_S_PROFILE}, t.last_seen, t.status, t._rescued_data, s.deleted, s.updated_at
FROM health_records t JOIN s ON s.userid = t.userid
UNION ALL
SELECT s.userid, {_S_PROFILE}, NULL::TIMESTAMPTZ, NULL::VARCHAR, NULL::VARCHAR, s.deleted, s.updated_at
FROM s WHERE NOT EXISTS (SELECT 1 FROM health_records t WHERE t.userid = s.userid)
"""

HEALTH_MERGE_UPDATE_ONLY_SQL = f"""
WITH {_SOURCE_SQL}
SELECT t.userid, t.gender, t.age, t.height, t.weight, t.smoker, t.familyhistory, t.cholestlevs, t.bp,
       CASE WHEN s.userid IS NOT NULL THEN s.risk ELSE t.risk END AS risk,
       t.last_seen, t.status, t._rescued_data
FROM health_records t LEFT JOIN s ON s.userid = t.userid
"""

HEALTH_APPEND_EVOLVING_SQL = f"""
SELECT *, NULL::BOOLEAN AS deleted, NULL::TIMESTAMPTZ AS updated_at FROM health_records
UNION ALL
SELECT userid, {_PROFILE_LIST}, NULL::TIMESTAMPTZ, NULL::VARCHAR, NULL::VARCHAR, deleted, updated_at FROM health_updates
"""
