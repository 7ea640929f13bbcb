"""Vaccination-site jobs over a change feed: gold table, time travel, history and extracts.

The input is a change table (see :mod:`tributary.operators.changes`) keyed by
``site_id`` with one commit per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import changes as ch
from tributary.operators.merge import When, merge, src
from tributary.session import materialize, work_dir
from tributary.sources.tables import table, table_path
from tributary.streaming.files import drain_foreach_batch, drain_to_files, file_stream
from tributary.streaming.keyed import KeyedTable

KEYS = ["site_id"]
SITE_COLS = ["site_id", "country", "num_vaccinated", "available_doses"]
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("vaccination_rate", T.DoubleType()),
    ]
)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "vaccination_changes")


def vaccination_rate(num: str = "num_vaccinated", doses: str = "available_doses"):
    """Vaccinated over available doses; NULL when doses are NULL or 0."""
    return F.try_divide(F.col(num).cast("double"), F.when(F.col(doses) != 0, F.col(doses)).cast("double"))


def apply_latest_changes(gold: DataFrame, log: DataFrame, keys=KEYS) -> DataFrame:
    """Merge the latest change per key into a derived gold table, deletes included.

    Pre-images are ignored; the latest change is the row with the highest version
    (``max_by`` per key, partially aggregated). A delete removes the gold row.
    """
    latest = (
        log.where(F.col(ch.CT) != "update_preimage")
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[c for c in log.columns if c not in keys]), ch.CV).alias("c"))
        .select(*keys, "c.*")
    )
    source = latest.select(
        *keys,
        "country",
        vaccination_rate().alias("vaccination_rate"),
        (F.col(ch.CT) == "delete").alias("deleted"),
    )
    result = merge(
        gold,
        source,
        keys,
        [
            When("matched", "delete", src("deleted")),
            When("matched", "update"),
            When("not_matched", "insert", ~src("deleted")),
        ],
    )
    return result.table


def vaccination_gold_apply(spark: SparkSession, root: str) -> DataFrame:
    """Gold vaccination rates per site after carrying every change of the feed."""
    gold = spark.createDataFrame([], GOLD_SCHEMA)
    return materialize(spark, apply_latest_changes(gold, _log(spark, root)), "vaccination_gold")


def vaccination_changes_between(spark: SparkSession, root: str) -> DataFrame:
    """Change rows committed from version 3 through version 7."""
    return ch.read_changes(_log(spark, root), 3, 7)


def vaccination_snapshot_version(spark: SparkSession, root: str) -> DataFrame:
    """The site table as of version 5."""
    return ch.snapshot(_log(spark, root), KEYS, 5).select(*SITE_COLS)


def vaccination_snapshot_time(spark: SparkSession, root: str) -> DataFrame:
    """The site table as it stood at 2024-01-08 12:00 UTC."""
    instant = dt.datetime(2024, 1, 8, 12, 0, tzinfo=dt.timezone.utc)
    return ch.snapshot_at_time(_log(spark, root), KEYS, instant).select(*SITE_COLS)


def vaccination_history(spark: SparkSession, root: str) -> DataFrame:
    """Per version: commit time, rows inserted, updated, deleted and present afterwards."""
    return ch.history(_log(spark, root), KEYS)


def restore_commit(log: DataFrame, keys, version: int) -> DataFrame:
    """The changes that bring the latest state back to ``version``'s content."""
    return ch.changes_between_versions(log, keys, None, version)


def vaccination_restore(spark: SparkSession, root: str) -> DataFrame:
    """Changes restoring the latest table to version 4, committed as a new version."""
    log = _log(spark, root)
    restore = restore_commit(log, KEYS, 4)
    last = log.agg(F.max(ch.CV)).first()[0]
    commit = restore.select(
        *SITE_COLS,
        ch.CT,
        F.lit(last + 1).cast("bigint").alias(ch.CV),
        F.current_timestamp().alias(ch.TS),
    )
    stored = materialize(spark, commit, "vaccination_restore_commit")
    return stored.select("site_id", ch.CT, "country", "num_vaccinated", "available_doses")


def vaccination_retention(spark: SparkSession, root: str) -> DataFrame:
    """History with everything up to version 6 folded into one base version."""
    log = _log(spark, root)
    return materialize(spark, ch.expire_history(log, KEYS, 6), "vaccination_history_retained")


def retention_dry_run(log: DataFrame, cutoff: int) -> DataFrame:
    """What expiring history at ``cutoff`` would remove: change rows per old version."""
    return log.where(F.col(ch.CV) <= cutoff).groupBy(ch.CV).agg(F.count(F.lit(1)).alias("rows"))


def vaccination_snapshot_copy(spark: SparkSession, root: str) -> DataFrame:
    """An independent copy of the site table as of version 8, written to its own folder."""
    snap = ch.snapshot(_log(spark, root), KEYS, 8).select(*SITE_COLS)
    return materialize(spark, snap, "vaccination_copy_v8")


def vaccination_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Change rows between the snapshots at versions 3 and 9, stamped as version 9."""
    log = _log(spark, root)
    before = ch.snapshot(log, KEYS, 3).select(*SITE_COLS)
    after = ch.snapshot(log, KEYS, 9).select(*SITE_COLS)
    ts9 = log.where(F.col(ch.CV) == 9).agg(F.max(ch.TS)).first()[0]
    rows = ch.capture_changes(before, after, KEYS)
    return rows.select(
        *SITE_COLS,
        ch.CT,
        F.lit(9).cast("bigint").alias(ch.CV),
        F.lit(ts9).cast("timestamp").alias(ch.TS),
    )


def vaccination_share_changes(spark: SparkSession, root: str) -> DataFrame:
    """Incremental extract of the India slice for every version after 4."""
    log = _log(spark, root)
    extract = ch.slice_changes(log, KEYS, F.col("country") == "India", since=4)
    path = work_dir(spark, "vaccination_share_india")
    extract.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*SITE_COLS, ch.CT, ch.CV, ch.TS)


# ---------------------------------------------------------------- change streams


def _change_stream(spark: SparkSession, root: str) -> DataFrame:
    return file_stream(spark, table_path(root, "vaccination_changes"), _log(spark, root).schema)


def upserts_from(stream: DataFrame, start_version: int) -> DataFrame:
    """Inserted and updated rows from ``start_version`` on (pre-images and deletes are
    not passed on); a stateless filter, so batch boundaries do not matter."""
    return stream.where((F.col(ch.CV) >= start_version) & F.col(ch.CT).isin("insert", "update_postimage"))


def vaccination_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Follow the change table from version 5 into a checkpointed file sink."""
    base = work_dir(spark, "vaccination_change_stream")
    drain_to_files(upserts_from(_change_stream(spark, root), 5), f"{base}/table", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/table").select(*SITE_COLS, ch.CT, ch.CV, ch.TS)


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(
        int(n.split("=")[1])
        for n in names
        if n.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))
    )


def apply_change_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of changes to the downstream table, written as version
    ``v=<batch_id>``: per site its latest change in the batch; deletes remove the row
    (the new version's files no longer hold it). A replayed batch id is skipped."""
    done = _versions(spark, target)
    if done and batch_id <= done[-1]:
        return
    latest = (
        batch.where(F.col(ch.CT) != "update_preimage")
        .groupBy(*KEYS)
        .agg(F.max_by(F.struct(*[c for c in batch.columns if c not in KEYS]), ch.CV).alias("c"))
        .select(*KEYS, "c.*")
        .withColumn("deleted", F.col(ch.CT) == "delete")
    )
    source = latest.select(*SITE_COLS, "deleted")
    if done:
        current = spark.read.parquet(f"{target}/v={done[-1]}")
    else:
        current = spark.createDataFrame([], batch.select(*SITE_COLS).schema)
    merged = merge(
        current,
        source,
        KEYS,
        [
            When("matched", "delete", src("deleted")),
            When("matched", "update", assign={c: src(c) for c in SITE_COLS}),
            When("not_matched", "insert", ~src("deleted"), assign={c: src(c) for c in SITE_COLS}),
        ],
    ).table
    merged.write.mode("overwrite").parquet(f"{target}/v={batch_id}")


def vaccination_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    """Keep the per-site table current from the change stream, batch by batch."""
    base = work_dir(spark, "vaccination_downstream")
    target = f"{base}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_change_batch(spark, target, batch, batch_id)

    drain_foreach_batch(_change_stream(spark, root), apply, f"{base}/_checkpoint")
    return spark.read.parquet(f"{target}/v={_versions(spark, target)[-1]}").select(*SITE_COLS)


VACCINATION_CHANGE_STREAM_SQL = """
SELECT site_id, country, num_vaccinated, available_doses, _change_type, _commit_version, _commit_timestamp
FROM vaccination_changes WHERE _commit_version >= 5 AND _change_type IN ('insert', 'update_postimage')
"""

VACCINATION_STREAM_APPLY_SQL = """
SELECT site_id, country, num_vaccinated, available_doses FROM vaccination_changes
WHERE _change_type <> 'update_preimage'
QUALIFY _commit_version = max(_commit_version) OVER (PARTITION BY site_id) AND _change_type <> 'delete'
"""


# ---------------------------------------------------------------- validity periods

VACCINATION_VALIDITY_SQL = """
WITH c AS (SELECT DISTINCT * FROM vaccination_changes WHERE _change_type <> 'update_preimage'),
n AS (SELECT *, lead(_commit_version) OVER w AS to_version, lead(_commit_timestamp) OVER w AS valid_to
      FROM c WINDOW w AS (PARTITION BY site_id ORDER BY _commit_version, _change_type <> 'delete'))
SELECT site_id, country, num_vaccinated, available_doses, _commit_version AS from_version, to_version, _commit_timestamp AS valid_from, valid_to
FROM n WHERE _change_type <> 'delete'
"""


def vaccination_validity(spark: SparkSession, root: str) -> DataFrame:
    """Every state a site ever had, with the versions and times between which it held."""
    return ch.validity(_log(spark, root), KEYS).select(*SITE_COLS, "from_version", "to_version", "valid_from", "valid_to")


# ---------------------------------------------------------------- totals per country and version

VACCINATION_COUNTRY_TREND_SQL = """
WITH v AS (SELECT *, lag(v) OVER (ORDER BY v) AS before FROM (SELECT _commit_version AS v, max(_commit_timestamp) AS ts FROM vaccination_changes GROUP BY v)),
s AS (SELECT v, arg_max(struct_pack(t := _change_type, c := country, n := num_vaccinated), _commit_version) AS s
      FROM v JOIN vaccination_changes ON _commit_version <= v AND _change_type <> 'update_preimage' GROUP BY v, site_id),
c AS (SELECT v, s.c AS country, count(*) AS sites, CAST(sum(s.n) AS BIGINT) AS n FROM s WHERE s.t <> 'delete' GROUP BY v, s.c)
SELECT c.v AS _commit_version, c.country, v.ts AS _commit_timestamp, c.sites, c.n AS num_vaccinated, c.n - COALESCE(b.n, 0) AS newly_vaccinated
FROM c JOIN v USING (v) LEFT JOIN c AS b ON b.v = v.before AND b.country IS NOT DISTINCT FROM c.country
"""


def extend_country_trend(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Add the totals per country of each version newer than the last one seen to the table ``<path>/trend``. Earlier rows stay as they are.

    ``<path>/sites`` keeps each site's current country and number, so only new changes are read. It is brought up to date last: a run that stopped before is
    repeated as a whole and writes the same rows again.
    """
    sites = KeyedTable(spark, f"{path}/sites", KEYS)
    seen, known = sites.latest_batch(), sites.read()
    new = log if seen is None else log.where(F.col(ch.CV) > seen)
    newest = new.agg(F.max(ch.CV)).first()[0]
    if newest is None:
        return
    changes = new.where(F.col(ch.CT) != "update_preimage").select(*KEYS, ch.CV, (F.col(ch.CT) != "delete").alias("listed"), "country", "num_vaccinated")
    states = changes
    if known is not None:
        before = known.drop("listed").join(changes.select(*KEYS).distinct(), KEYS, "left_semi")
        states = changes.unionByName(before.withColumns({ch.CV: F.lit(seen), "listed": F.lit(True)}))
    site = F.struct("listed", "country", "num_vaccinated")
    moves = states.select(ch.CV, site.alias("now"), F.lag(site).over(Window.partitionBy(*KEYS).orderBy(ch.CV)).alias("old"))
    if seen is not None:
        moves = moves.where(F.col(ch.CV) > seen)
    step = lambda side, sign: F.struct(F.col(f"{side}.country").alias("country"), F.when(F.col(f"{side}.listed"), F.lit(sign)).alias("sites"), (F.col(f"{side}.num_vaccinated") * sign).alias("n"))
    steps = moves.select(ch.CV, F.inline(F.array(step("now", 1), step("old", -1)))).where("sites IS NOT NULL")
    if seen is not None:
        last = spark.read.parquet(f"{path}/trend").where(F.col(ch.CV) == seen)
        steps = steps.unionByName(last.select(ch.CV, "country", "sites", F.col("num_vaccinated").alias("n")))
    # One row per country and version that changed it; the versions in between repeat the totals.
    ordered = Window.partitionBy("country").orderBy(ch.CV)
    changed = steps.groupBy("country", ch.CV).agg(F.sum("sites").alias("sites"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    totals = changed.select("country", F.col(ch.CV).alias("since"), F.sum("sites").over(ordered).alias("sites"), F.sum("n").over(ordered).alias("num_vaccinated"))
    by_time = Window.partitionBy("country").orderBy("since")
    totals = totals.withColumns({"until": F.lead("since").over(by_time), "before": F.coalesce(F.lag("num_vaccinated").over(by_time), F.lit(0))})
    commits = ch.version_timestamps(new).agg(F.collect_list(F.struct(ch.CV, ch.TS)).alias("commits")).scalar()  # one entry per new version
    held = F.filter("commits", lambda c: (c[ch.CV] >= F.col("since")) & (F.col("until").isNull() | (c[ch.CV] < F.col("until"))))
    rows = totals.where("sites > 0").withColumn("commits", commits).select("*", F.inline(held))
    newly = F.when(F.col(ch.CV) == F.col("since"), F.col("num_vaccinated") - F.col("before")).otherwise(F.lit(0))
    rows = rows.select(ch.CV, "country", ch.TS, "sites", "num_vaccinated", newly.cast("bigint").alias("newly_vaccinated"))
    rows.write.mode("overwrite").parquet(f"{path}/trend/_through={newest}")
    latest = changes.groupBy(*KEYS).agg(F.max_by(site, ch.CV).alias("site")).select(*KEYS, "site.*")

    def replace(both: DataFrame) -> DataFrame:
        kept = both.groupBy(*KEYS).agg(F.max_by(site, "_new").alias("site")).select(*KEYS, "site.*")
        return kept.where("listed")

    sites.apply(latest, newest, replace)


def country_trend(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/trend").drop("_through")


def vaccination_country_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sites and vaccinations per country at every version, kept current from the change feed."""
    path = work_dir(spark, "vaccination_trend")
    extend_country_trend(spark, _log(spark, root), path)
    return country_trend(spark, path)


# ---------------------------------------------------------------- reference SQL of snapshots and the gold table


def _snapshot_sql(until: str) -> str:
    return f"""
SELECT site_id, s.country AS country, s.num_vaccinated AS num_vaccinated, s.available_doses AS available_doses
FROM (SELECT site_id, arg_max(vaccination_changes, _commit_version) AS s FROM vaccination_changes WHERE _change_type <> 'update_preimage' AND {until} GROUP BY site_id)
WHERE s._change_type <> 'delete'
"""


VACCINATION_SNAPSHOT_TIME_SQL = _snapshot_sql(
    "_commit_version <= (SELECT max(_commit_version) FROM vaccination_changes WHERE _commit_timestamp <= TIMESTAMPTZ '2024-01-08 12:00:00+00')"
)
VACCINATION_SNAPSHOT_COPY_SQL = _snapshot_sql("_commit_version <= 8")
VACCINATION_GOLD_APPLY_SQL = f"""
SELECT site_id, country, CAST(num_vaccinated AS DOUBLE) / CASE WHEN available_doses <> 0 THEN available_doses END AS vaccination_rate FROM ({_snapshot_sql("true")})
"""
