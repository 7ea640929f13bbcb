"""Workspace configuration review from stored admin-API response pages.

Each stored page holds one JSON list of resources. A resource can appear on two
pages and a page can be fetched twice, so every report first reduces the list
elements to one per resource id (the element text with the least binary order,
a deterministic pick), then parses the fields it needs with a declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import ordered
from tributary.operators.nested import FORBIDDEN, NameCollision, clean_names, depth, flattened, storable, type_of
from tributary.session import materialize, work_dir
from tributary.sources.tables import table

# Endpoint -> (list name in the payload, identifier field of a list element).
LISTS = {
    "clusters/list": ("clusters", "cluster_id"),
    "jobs/list": ("jobs", "job_id"),
    "jobs/runs/list": ("runs", "run_id"),
    "instance-pools/list": ("instance_pools", "instance_pool_id"),
    "sql/warehouses": ("warehouses", "id"),
    "policies/clusters/list": ("policies", "policy_id"),
    "token-management/tokens": ("token_infos", "token_id"),
}

S = T.StringType()
L = T.LongType()
STR_MAP = T.MapType(S, S)

CLUSTER = T.StructType(
    [
        T.StructField("cluster_id", S),
        T.StructField("cluster_name", S),
        T.StructField("spark_version", S),
        T.StructField("node_type_id", S),
        T.StructField("autotermination_minutes", L),
        T.StructField("state", S),
        T.StructField("cluster_source", S),
        T.StructField("num_workers", T.IntegerType()),
        T.StructField("autoscale", S),
        T.StructField("termination_reason", T.StructType([T.StructField("type", S)])),
        T.StructField("custom_tags", STR_MAP),
        T.StructField("default_tags", STR_MAP),
        T.StructField("init_scripts", T.ArrayType(S)),
        T.StructField("cluster_log_conf", S),
        T.StructField("instance_pool_id", S),
    ]
)
JOB = T.StructType(
    [
        T.StructField("job_id", L),
        T.StructField(
            "settings",
            T.StructType(
                [
                    T.StructField("name", S),
                    T.StructField("existing_cluster_id", S),
                    T.StructField("schedule", T.StructType([T.StructField("pause_status", S)])),
                    T.StructField("new_cluster", T.StructType([T.StructField("autoscale", S)])),
                    T.StructField("max_retries", L),
                    T.StructField("email_notifications", T.StructType([T.StructField("on_failure", T.ArrayType(S))])),
                    T.StructField("libraries", T.ArrayType(S)),
                    T.StructField("format", S),
                ]
            ),
        ),
    ]
)
RUN = T.StructType(
    [
        T.StructField("job_id", L),
        T.StructField("run_id", L),
        T.StructField("start_time", L),
        T.StructField("execution_duration", L),
        T.StructField("state", T.StructType([T.StructField("result_state", S)])),
    ]
)
POOL = T.StructType(
    [
        T.StructField("instance_pool_id", S),
        T.StructField("min_idle_instances", L),
        T.StructField("idle_instance_autotermination_minutes", L),
        T.StructField("preloaded_spark_versions", T.ArrayType(S)),
    ]
)
WAREHOUSE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("state", S),
        T.StructField("auto_stop_mins", L),
        T.StructField("min_num_clusters", L),
        T.StructField("max_num_clusters", L),
    ]
)
POLICY = T.StructType([T.StructField("policy_id", S), T.StructField("name", S), T.StructField("definition", S)])
TOKEN = T.StructType(
    [
        T.StructField("token_id", S),
        T.StructField("creation_time", L),
        T.StructField("expiry_time", L),
        T.StructField("created_by_username", S),
    ]
)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "workspace_records")


def elements(records: DataFrame) -> DataFrame:
    """One row per list element of every page: record_id, endpoint, position, the
    element's JSON text and its identifier as text."""
    lists = F.from_json("payload", T.MapType(S, S))
    list_name = F.lit(None).cast("string")
    for endpoint, (name, _) in LISTS.items():
        list_name = F.when(F.col("endpoint") == endpoint, F.lit(name)).otherwise(list_name)
    items = F.from_json(F.element_at(lists, list_name), T.ArrayType(S))
    exploded = records.select("record_id", "endpoint", F.posexplode(items).alias("position", "element"))
    rid = F.lit(None).cast("string")
    for endpoint, (_, ident) in LISTS.items():
        rid = F.when(F.col("endpoint") == endpoint, F.get_json_object("element", f"$.{ident}")).otherwise(rid)
    return exploded.select("record_id", "endpoint", F.col("position").cast("int"), "element", rid.alias("resource_id"))


def workspace_records_explode(spark: SparkSession, root: str) -> DataFrame:
    return elements(_records(spark, root)).select("record_id", "endpoint", "position", "resource_id")


def resources(records: DataFrame, endpoint: str, schema: T.StructType) -> DataFrame:
    """The resources of one endpoint, one per identifier, parsed with ``schema``."""
    el = elements(records.where(F.col("endpoint") == endpoint))
    one = el.groupBy("resource_id").agg(F.min("element").alias("element"))
    return one.select(F.from_json("element", schema).alias("r")).select("r.*")


def _findings(df: DataFrame, keys: list[str], rules: dict[str, Column], detail: dict[str, Column] | None = None):
    detail = detail or {}
    arr = F.array(
        *[
            F.struct(
                F.lit(n).alias("finding"),
                F.coalesce(c, F.lit(False)).alias("holds"),
                detail.get(n, F.lit(None).cast("string")).alias("detail"),
            )
            for n, c in rules.items()
        ]
    )
    return df.select(*keys, F.explode(arr).alias("f")).where("f.holds").select(*keys, "f.finding", "f.detail")


def cluster_findings(clusters: DataFrame) -> DataFrame:
    """One row per cluster and configuration rule it breaks."""
    # A cluster without a name is not a job-run cluster.
    not_job = ~F.coalesce(F.col("cluster_name"), F.lit("")).like("job-%-run-%")
    v = F.col("spark_version")
    rules = {
        "no_autotermination": (F.col("autotermination_minutes") == 0) & not_job,
        "long_autotermination": (F.col("autotermination_minutes") > 120) & not_job,
        "failed_termination": F.col("termination_reason.type").isNotNull()
        & (F.col("termination_reason.type") != "SUCCESS"),
        "autoscaling": F.col("autoscale").isNotNull(),
        "photon": v.contains("photon"),
        "ml_cpu": v.contains("cpu"),
        "ml_gpu": v.contains("gpu"),
        "single_node": F.element_at("custom_tags", F.lit("ResourceClass")) == "SingleNode",
    }
    return _findings(clusters, ["cluster_id", "cluster_name"], rules).select("cluster_id", "finding", "cluster_name")


def workspace_cluster_findings(spark: SparkSession, root: str) -> DataFrame:
    return cluster_findings(resources(_records(spark, root), "clusters/list", CLUSTER))


def cluster_breakdown(clusters: DataFrame) -> DataFrame:
    """Per configuration dimension and value: cluster count and sorted cluster ids."""
    dims = {
        "spark_version": F.col("spark_version"),
        "node_type_id": F.col("node_type_id"),
        "state": F.col("state"),
        "cluster_source": F.col("cluster_source"),
        "init_scripts": F.when(F.coalesce(F.size("init_scripts"), F.lit(-1)) > 0, "true").otherwise("false"),
        "log_conf": F.when(F.col("cluster_log_conf").isNotNull(), "true").otherwise("false"),
        "pooled": F.when(F.col("instance_pool_id").isNotNull(), "true").otherwise("false"),
    }
    arr = F.array(*[F.struct(F.lit(d).alias("dimension"), c.alias("value")) for d, c in dims.items()])
    return (
        clusters.select("cluster_id", F.explode(arr).alias("d"))
        .groupBy("d.dimension", "d.value")
        .agg(F.count(F.lit(1)).alias("clusters"), F.array_sort(F.collect_list("cluster_id")).alias("cluster_ids"))
    )


def workspace_cluster_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return cluster_breakdown(resources(_records(spark, root), "clusters/list", CLUSTER))


def tag_coverage(clusters: DataFrame) -> DataFrame:
    """Per custom tag key: clusters carrying it, those with a value, distinct values."""
    tags = clusters.select("cluster_id", F.explode("custom_tags").alias("tag", "value"))
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count("value").alias("valued"),
        F.array_sort(F.collect_set("value")).alias("distinct_values"),
    )


def workspace_tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    return tag_coverage(resources(_records(spark, root), "clusters/list", CLUSTER))


def sanitize(name: Column) -> Column:
    return F.regexp_replace(name, FORBIDDEN, "_")


def sanitized_names(names: DataFrame) -> DataFrame:
    """Distinct original names with their sanitised form; a collision raises."""
    pairs = names.distinct().select(F.col("name").alias("original_name"), sanitize(F.col("name")).alias("sanitized_name"))
    clash = pairs.groupBy("sanitized_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if clash.limit(1).count():
        raise NameCollision("different field names map to one sanitised name")
    return pairs


def workspace_sanitize_names(spark: SparkSession, root: str) -> DataFrame:
    clusters = resources(_records(spark, root), "clusters/list", CLUSTER)
    return sanitized_names(clusters.select(F.explode(F.map_keys("custom_tags")).alias("name")))


def job_findings(jobs: DataFrame) -> DataFrame:
    def s(field: str) -> Column:
        return F.col(f"settings.{field}")

    rules = {
        "existing_cluster": s("existing_cluster_id").isNotNull(),
        "scheduled": s("schedule.pause_status") == "UNPAUSED",
        "paused_schedule": s("schedule.pause_status") == "PAUSED",
        "autoscaling": s("new_cluster.autoscale").isNotNull(),
        "retries": s("max_retries").isNotNull() & (s("max_retries") != 0),
        "no_failure_alert": F.coalesce(F.size(s("email_notifications.on_failure")), F.lit(-1)) <= 0,
        "unnamed": s("name").isNull(),
        "libraries": F.coalesce(F.size(s("libraries")), F.lit(-1)) > 0,
        "multi_task": s("format") == "MULTI_TASK",
    }
    return _findings(jobs, ["job_id"], rules).select("job_id", "finding")


def workspace_job_findings(spark: SparkSession, root: str) -> DataFrame:
    return job_findings(resources(_records(spark, root), "jobs/list", JOB))


def run_report(runs: DataFrame) -> DataFrame:
    done = F.col("state.result_state").isNotNull()
    dur = F.when(done, F.col("execution_duration") / 1000.0)
    return runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("state.result_state").isin("FAILED", "TIMEDOUT")).cast("bigint").alias("failed_runs"),
        F.min(dur).alias("min_duration_s"),
        F.max(dur).alias("max_duration_s"),
        F.avg(dur).alias("mean_duration_s"),
        F.max_by(F.when(done & dur.isNotNull(), F.col("run_id")), F.when(done & dur.isNotNull(), F.struct(dur, -F.col("run_id"))))
        .alias("longest_run_id"),
    )


def workspace_run_report(spark: SparkSession, root: str) -> DataFrame:
    return run_report(resources(_records(spark, root), "jobs/runs/list", RUN))


def workspace_run_orphans(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root)
    runs = resources(records, "jobs/runs/list", RUN)
    jobs = resources(records, "jobs/list", JOB).select("job_id").where(F.col("job_id").isNotNull())
    orphans = runs.join(jobs, "job_id", "left_anti")
    return orphans.select("run_id", "job_id", F.timestamp_millis("start_time").alias("start_time"))


def capacity_report(pools: DataFrame, warehouses: DataFrame) -> DataFrame:
    p_rules = {
        "idle_instances": F.col("min_idle_instances") > 0,
        "no_idle_timeout": F.col("idle_instance_autotermination_minutes") == 0,
    }
    p = _findings(
        pools.select(F.col("instance_pool_id").alias("resource_id"), "*"),
        ["resource_id"],
        p_rules,
        {"idle_instances": F.col("min_idle_instances").cast("string")},
    )
    pre = pools.select(
        F.col("instance_pool_id").alias("resource_id"), F.explode("preloaded_spark_versions").alias("detail")
    ).select("resource_id", F.lit("preloaded_version").alias("finding"), "detail")
    w_rules = {
        "running": F.col("state") == "RUNNING",
        "no_auto_stop": F.col("auto_stop_mins") == 0,
        "scales": F.col("max_num_clusters") > F.col("min_num_clusters"),
    }
    scale = F.concat_ws("-", F.col("min_num_clusters").cast("string"), F.col("max_num_clusters").cast("string"))
    w = _findings(warehouses.select(F.col("id").alias("resource_id"), "*"), ["resource_id"], w_rules, {"scales": scale})
    return (
        p.unionByName(pre)
        .select(F.lit("pool").alias("resource_type"), "resource_id", "finding", "detail")
        .unionByName(w.select(F.lit("warehouse").alias("resource_type"), "resource_id", "finding", "detail"))
    )


def workspace_capacity_report(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root)
    return capacity_report(
        resources(records, "instance-pools/list", POOL), resources(records, "sql/warehouses", WAREHOUSE)
    )


def policy_report(policies: DataFrame) -> DataFrame:
    """Enforced auto-termination and the custom tag names each policy definition sets."""
    entry = F.get_json_object("definition", "$.autotermination_minutes")
    value = F.coalesce(
        F.get_json_object("definition", "$.autotermination_minutes.value").try_cast("int"), entry.try_cast("int")
    )
    keys = F.map_keys(F.from_json("definition", T.MapType(S, S)))
    tags = F.filter(F.coalesce(keys, F.array().cast("array<string>")), lambda k: k.startswith("custom_tags."))
    names = F.array_sort(F.array_distinct(F.transform(tags, lambda k: F.call_function("substring", k, F.lit(len("custom_tags.") + 1)))))
    return policies.select("policy_id", "name", value.alias("autotermination_minutes"), names.alias("tag_names"))


def workspace_policy_report(spark: SparkSession, root: str) -> DataFrame:
    return policy_report(resources(_records(spark, root), "policies/clusters/list", POLICY))


def token_expiry(tokens: DataFrame, today: dt.datetime) -> DataFrame:
    ms = int(today.timestamp() * 1000)
    day = 86400 * 1000
    rules = {
        "never_expires": F.col("expiry_time") == -1,
        "long_lived": F.col("expiry_time") > ms + 90 * day,
        "recent": F.col("creation_time") >= ms - 30 * day,
    }
    f = _findings(tokens, ["token_id", "created_by_username", "creation_time", "expiry_time"], rules)
    return f.select(
        "token_id",
        "finding",
        F.col("created_by_username").alias("created_by"),
        F.timestamp_millis("creation_time").alias("creation_time"),
        F.when(F.col("expiry_time") != -1, F.timestamp_millis("expiry_time")).alias("expiry_time"),
    )


def workspace_token_expiry(spark: SparkSession, root: str) -> DataFrame:
    tokens = resources(_records(spark, root), "token-management/tokens", TOKEN)
    return token_expiry(tokens, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))


def largest_clusters(clusters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clusters with most fixed workers (ties by id): a top-k report, so the
    limit is the feature; Spark keeps a k-row heap per partition before merging."""
    top = clusters.where(F.col("num_workers").isNotNull()).orderBy(F.desc("num_workers"), F.asc("cluster_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("num_workers"), F.asc("cluster_id")))
    return top.select(
        rank.cast("int").alias("rank"),
        "cluster_id",
        "cluster_name",
        F.element_at("default_tags", F.lit("RunName")).alias("job_name"),
        "num_workers",
    )


def workspace_largest_clusters(spark: SparkSession, root: str) -> DataFrame:
    return largest_clusters(resources(_records(spark, root), "clusters/list", CLUSTER))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _res(endpoint: str) -> str:
    name, ident = LISTS[endpoint]
    return f"""(SELECT r FROM (
      SELECT unnest(json_extract(payload, '$.{name}[*]')) AS r FROM workspace_records WHERE endpoint = '{endpoint}')
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(r, '$.{ident}') ORDER BY r::VARCHAR) = 1)"""


def _s(path: str) -> str:
    return f"json_extract_string(r, '$.{path}')"


WORKSPACE_RECORDS_EXPLODE_SQL = " UNION ALL ".join(
    f"""SELECT record_id, endpoint, CAST(k.key AS INTEGER) AS position, json_extract_string(k.value, '$.{ident}') AS resource_id
        FROM workspace_records, json_each(json_extract(payload, '$.{name}')) AS k WHERE endpoint = '{ep}'"""
    for ep, (name, ident) in LISTS.items()
)

WORKSPACE_CLUSTER_FINDINGS_SQL = f"""
WITH c AS (SELECT {_s("cluster_id")} AS cluster_id, {_s("cluster_name")} AS cluster_name,
                  CAST({_s("autotermination_minutes")} AS BIGINT) AS aterm, {_s("spark_version")} AS v,
                  {_s("termination_reason.type")} AS tr, json_extract(r, '$.autoscale') AS autoscale,
                  {_s('custom_tags."ResourceClass"')} AS rc FROM {_res("clusters/list")}),
f AS (SELECT cluster_id, cluster_name, [
        {{'finding': 'no_autotermination', 'holds': aterm = 0 AND NOT (COALESCE(cluster_name, '') LIKE 'job-%-run-%')}},
        {{'finding': 'long_autotermination', 'holds': aterm > 120 AND NOT (COALESCE(cluster_name, '') LIKE 'job-%-run-%')}},
        {{'finding': 'failed_termination', 'holds': tr IS NOT NULL AND tr <> 'SUCCESS'}},
        {{'finding': 'autoscaling', 'holds': autoscale IS NOT NULL AND json_type(autoscale) <> 'NULL'}},
        {{'finding': 'photon', 'holds': contains(v, 'photon')}},
        {{'finding': 'ml_cpu', 'holds': contains(v, 'cpu')}},
        {{'finding': 'ml_gpu', 'holds': contains(v, 'gpu')}},
        {{'finding': 'single_node', 'holds': rc = 'SingleNode'}}] AS fs FROM c)
SELECT cluster_id, x.finding, cluster_name FROM (SELECT cluster_id, cluster_name, unnest(fs) AS x FROM f)
WHERE x.holds
"""

WORKSPACE_RUN_REPORT_SQL = f"""
WITH r AS (SELECT CAST({_s("job_id")} AS BIGINT) AS job_id, CAST({_s("run_id")} AS BIGINT) AS run_id,
                  CAST({_s("execution_duration")} AS BIGINT) / 1000.0 AS d, {_s("state.result_state")} AS rs
           FROM {_res("jobs/runs/list")})
SELECT job_id, COUNT(*) AS runs, count_if(rs IN ('FAILED', 'TIMEDOUT')) AS failed_runs,
       MIN(CASE WHEN rs IS NOT NULL THEN d END) AS min_duration_s, MAX(CASE WHEN rs IS NOT NULL THEN d END) AS max_duration_s,
       AVG(CASE WHEN rs IS NOT NULL THEN d END) AS mean_duration_s,
       arg_max(run_id, (d, -run_id)) FILTER (WHERE rs IS NOT NULL AND d IS NOT NULL) AS longest_run_id
FROM r GROUP BY job_id
"""

WORKSPACE_RUN_ORPHANS_SQL = f"""
WITH r AS (SELECT CAST({_s("run_id")} AS BIGINT) AS run_id, CAST({_s("job_id")} AS BIGINT) AS job_id,
                  make_timestamp(CAST({_s("start_time")} AS BIGINT) * 1000) AS start_time FROM {_res("jobs/runs/list")}),
j AS (SELECT CAST({_s("job_id")} AS BIGINT) AS job_id FROM {_res("jobs/list")})
SELECT * FROM r WHERE job_id IS NULL OR job_id NOT IN (SELECT job_id FROM j WHERE job_id IS NOT NULL)
"""

WORKSPACE_TOKEN_EXPIRY_SQL = f"""
WITH t AS (SELECT {_s("token_id")} AS token_id, {_s("created_by_username")} AS created_by,
                  CAST({_s("creation_time")} AS BIGINT) AS c, CAST({_s("expiry_time")} AS BIGINT) AS e
           FROM {_res("token-management/tokens")}),
f AS (SELECT *, 'never_expires' AS finding FROM t WHERE e = -1
      UNION ALL SELECT *, 'long_lived' FROM t WHERE e > 1719792000000 + CAST(90 AS BIGINT) * 86400000
      UNION ALL SELECT *, 'recent' FROM t WHERE c >= 1719792000000 - CAST(30 AS BIGINT) * 86400000)
SELECT token_id, finding, created_by, make_timestamp(c * 1000) AS creation_time,
       CASE WHEN e <> -1 THEN make_timestamp(e * 1000) END AS expiry_time FROM f
"""

WORKSPACE_LARGEST_CLUSTERS_SQL = f"""
WITH c AS (SELECT {_s("cluster_id")} AS cluster_id, {_s("cluster_name")} AS cluster_name,
                  {_s("default_tags.RunName")} AS job_name, CAST({_s("num_workers")} AS INTEGER) AS num_workers
           FROM {_res("clusters/list")})
SELECT CAST(row_number() OVER (ORDER BY num_workers DESC, cluster_id) AS INTEGER) AS rank, cluster_id, cluster_name,
       job_name, num_workers
FROM c WHERE num_workers IS NOT NULL ORDER BY num_workers DESC, cluster_id LIMIT 10
"""

WORKSPACE_JOB_FINDINGS_SQL = f"""
WITH j AS (SELECT CAST({_s("job_id")} AS BIGINT) AS job_id, json_extract(r, '$.settings') AS s FROM {_res("jobs/list")}),
f AS (SELECT job_id, [
        {{'finding': 'existing_cluster', 'holds': json_extract_string(s, '$.existing_cluster_id') IS NOT NULL}},
        {{'finding': 'scheduled', 'holds': json_extract_string(s, '$.schedule.pause_status') = 'UNPAUSED'}},
        {{'finding': 'paused_schedule', 'holds': json_extract_string(s, '$.schedule.pause_status') = 'PAUSED'}},
        {{'finding': 'autoscaling', 'holds': COALESCE(json_type(s, '$.new_cluster.autoscale') NOT IN ('NULL'), false)}},
        {{'finding': 'retries', 'holds': CAST(json_extract_string(s, '$.max_retries') AS BIGINT) <> 0}},
        {{'finding': 'no_failure_alert',
          'holds': COALESCE(json_array_length(s, '$.email_notifications.on_failure'), 0) = 0}},
        {{'finding': 'unnamed', 'holds': json_extract_string(s, '$.name') IS NULL}},
        {{'finding': 'libraries', 'holds': COALESCE(json_array_length(s, '$.libraries'), 0) > 0}},
        {{'finding': 'multi_task', 'holds': json_extract_string(s, '$.format') = 'MULTI_TASK'}}] AS fs FROM j)
SELECT job_id, x.finding FROM (SELECT job_id, unnest(fs) AS x FROM f) WHERE x.holds
"""


# ---------------------------------------------------------------- chargeback

RUN_CLUSTER = T.StructType(
    [
        T.StructField("execution_duration", L),
        T.StructField("cluster_instance", T.StructType([T.StructField("cluster_id", S)])),
    ]
)
CLUSTER_CORES = T.StructType(
    [T.StructField("cluster_id", S), T.StructField("cluster_cores", T.DoubleType()), T.StructField("custom_tags", STR_MAP)]
)
MS_PER_HOUR = 3_600_000

WORKSPACE_CHARGEBACK_SQL = f"""
WITH runs AS (SELECT {_s("cluster_instance.cluster_id")} AS cluster_id, CAST({_s("execution_duration")} AS BIGINT) AS ms FROM {_res("jobs/runs/list")}),
clusters AS (SELECT {_s("cluster_id")} AS cluster_id, CAST({_s("cluster_cores")} AS DOUBLE) AS cores, {_s('custom_tags."Cost Center"')} AS cost_center
             FROM {_res("clusters/list")})
SELECT cost_center, count(*) AS runs, sum(COALESCE(cores * ms / 3600000.0, 0)) AS core_hours
FROM runs LEFT JOIN clusters USING (cluster_id) GROUP BY cost_center
"""


def chargeback(runs: DataFrame, clusters: DataFrame, tag: str) -> DataFrame:
    """Runs and core-hours per value of the cluster tag ``tag``; NULL collects runs without a value or a listed cluster.

    Runs are summed per cluster before the join, so a cluster that runs most jobs costs one row.
    """
    per_cluster = runs.groupBy(F.col("cluster_instance.cluster_id").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("execution_duration").alias("ms")
    )
    hours = F.coalesce(F.col("cluster_cores") * F.col("ms") / MS_PER_HOUR, F.lit(0.0))
    joined = per_cluster.join(clusters, "cluster_id", "left")
    return joined.groupBy(F.col("custom_tags")[tag].alias("cost_center")).agg(F.sum("runs").alias("runs"), F.sum(hours).alias("core_hours"))


def workspace_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """What each cost centre's clusters spent on job runs."""
    records = _records(spark, root)
    return chargeback(resources(records, "jobs/runs/list", RUN_CLUSTER), resources(records, "clusters/list", CLUSTER_CORES), "Cost Center")


# ---------------------------------------------------------------- libraries

WORKSPACE_LIBRARY_INVENTORY_SQL = f"""
WITH libraries AS (SELECT CAST({_s("job_id")} AS BIGINT) AS job_id, unnest(json_extract(r, '$.settings.libraries[*]')) AS l FROM {_res("jobs/list")}),
named AS (SELECT job_id, k.key AS kind, CASE WHEN k.type = 'VARCHAR' THEN json_extract_string(k.value, '$')
                 ELSE COALESCE(json_extract_string(k.value, '$.package'), json_extract_string(k.value, '$.coordinates')) END AS library
          FROM libraries, json_each(l) AS k)
SELECT kind, library, count(DISTINCT job_id) AS jobs, list_sort(list(DISTINCT job_id)) AS job_ids FROM named GROUP BY ALL
"""


def stored_variants(spark: SparkSession, records: DataFrame, endpoint: str) -> DataFrame:
    """Store the resources of one endpoint, one per identifier, as VARIANT values: no schema is declared, every field is kept."""
    one = elements(records.where(F.col("endpoint") == endpoint)).groupBy("resource_id").agg(F.min("element").alias("element"))
    return materialize(spark, one.select("resource_id", F.try_parse_json("element").alias("record")), "workspace_variants")


def library_inventory(spark: SparkSession, jobs: DataFrame) -> DataFrame:
    """Each library that jobs install, by kind and name, with the jobs' ids; ``jobs`` comes from :func:`stored_variants`."""
    named = spark.sql(
        """
        SELECT try_variant_get(record, '$.job_id', 'bigint') AS job_id, named.key AS kind,
               CASE WHEN schema_of_variant(named.value) = 'STRING' THEN try_variant_get(named.value, '$', 'string')
                    ELSE coalesce(try_variant_get(named.value, '$.package', 'string'), try_variant_get(named.value, '$.coordinates', 'string')) END AS library
        FROM {jobs},
             LATERAL variant_explode(try_variant_get(record, '$.settings.libraries', 'variant')) AS listed,
             LATERAL variant_explode(listed.value) AS named
        """,
        jobs=jobs,
    )
    ids = F.array_sort(F.collect_set("job_id"))
    return named.groupBy("kind", "library").agg(F.count_distinct("job_id").alias("jobs"), ids.alias("job_ids"))


def workspace_library_inventory(spark: SparkSession, root: str) -> DataFrame:
    return library_inventory(spark, stored_variants(spark, _records(spark, root), "jobs/list"))


# ---------------------------------------------------------------- every setting

#: Characters of JSON text whose values one task opens; as rows, each with its path, they take many times that in memory.
TEXT_PER_TASK = 4_000_000


def store_nested(spark: SparkSession, variants: DataFrame, shapes: dict[str, T.DataType]) -> str:
    """Store the resources of each endpoint as a nested table of its own, with clean field names at every depth; names that collide are refused. Returns the folder."""
    path = work_dir(spark, "workspace_nested")
    for endpoint, shape in shapes.items():
        text = F.to_json("record")
        rows = variants.where(F.col("endpoint") == endpoint).select(F.from_json(text, storable(shape)).alias("r")).select("r.*")
        clean_names(rows).write.parquet(f"{path}/{endpoint.replace('/', '_')}")
    return path


def attributes(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Every value in every resource, by its path. No field is named here, so new ones need no change.

    The stored resources are dealt evenly to as many tasks as their text asks for: a small compressed file can hold millions of values, too many for one task.
    """
    listed = elements(records).select("endpoint", "resource_id", "element").distinct()
    parsed = listed.select("endpoint", "resource_id", F.parse_json("element").alias("record"), F.length("element").alias("size"))
    variants = materialize(spark, parsed, "workspace_records", partition_by=["endpoint"])
    found = variants.groupBy("endpoint").agg(F.schema_of_variant_agg("record").alias("shape"), F.sum("size").alias("size")).collect()  # one row per endpoint
    shapes = {r["endpoint"]: type_of(r["shape"]) for r in found}
    store_nested(spark, variants, shapes)
    dealt = variants.repartition(1 + sum(r["size"] for r in found) // TEXT_PER_TASK, F.rand(seed=0))
    values = flattened(dealt, ["endpoint", "resource_id"], "record", max(map(depth, shapes.values()), default=0))
    kind, text = F.schema_of_variant("value"), F.try_variant_get("value", "$", "string")
    number = F.when(~kind.isin("STRING", "BOOLEAN", "VOID"), F.try_variant_get("value", "$", "double"))
    return values.select("endpoint", "resource_id", "path", F.when(kind.isin("STRING", "BOOLEAN"), text).alias("text_value"), number.alias("number_value")).distinct()


def workspace_attributes(spark: SparkSession, root: str) -> DataFrame:
    return attributes(spark, _records(spark, root))


# ---------------------------------------------------------------- busiest moment of a day

WORKSPACE_DAILY_PEAK_SQL = f"""
WITH r AS (SELECT CAST({_s("start_time")} AS BIGINT) AS a, CAST({_s("start_time")} AS BIGINT) + CAST({_s("execution_duration")} AS BIGINT) AS b FROM {_res("jobs/runs/list")}),
v AS (SELECT a, b FROM r WHERE b > a),
t AS (SELECT a AS t FROM v UNION SELECT unnest(generate_series((a // 86400000 + 1) * 86400000, b - 1, 86400000)) FROM v),
c AS (SELECT t, count(*) AS n FROM t JOIN v ON a <= t AND t < b GROUP BY t)
SELECT CAST(epoch_ms(t // 86400000 * 86400000) AS DATE) AS day, max(n) AS peak_runs, epoch_ms(arg_min(t, (-n, t))) AS peak_at FROM c GROUP BY day
"""
RUN_TIMES = T.StructType([T.StructField("start_time", T.LongType()), T.StructField("execution_duration", T.LongType())])


def daily_peaks(spans: DataFrame) -> DataFrame:
    """Per UTC day, the greatest number of spans in progress at once and the first instant with it; ``spans`` has ``start`` (inclusive) and ``end`` in epoch milliseconds.

    The number changes only where a span starts or ends. Midnights within a span are added as instants without a change, so that a day begins with what the day before left running.
    """
    day_ms = 86_400_000
    spans = spans.where(F.col("end") > F.col("start"))
    midnight = (F.floor(F.col("start") / day_ms) + 1) * day_ms
    midnights = F.when(midnight < F.col("end"), F.sequence(midnight, F.col("end") - 1, F.lit(day_ms).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).cast("bigint").alias("change"))
    changes = F.concat(F.array(change(F.col("start"), 1), change(F.col("end"), -1)), F.transform(midnights, lambda at: change(at, 0)))
    instants = spans.select(F.inline(changes)).groupBy(F.lit(0).alias("all"), "at").agg(F.sum("change").alias("change"))
    running = ordered.running_totals(instants, ["all"], "at", ["change"]).where("cum_change > 0")
    best = F.max(F.struct(F.col("cum_change").alias("runs"), (-F.col("at")).alias("before")))
    found = running.groupBy(F.floor(F.col("at") / day_ms).cast("int").alias("day")).agg(best.alias("best"))
    return found.select(F.date_from_unix_date("day").alias("day"), F.col("best.runs").alias("peak_runs"), F.timestamp_millis(-F.col("best.before")).alias("peak_at"))


def workspace_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    """For every day, how many job runs were in progress at the busiest moment, and when that was."""
    runs = resources(_records(spark, root), "jobs/runs/list", RUN_TIMES)
    return daily_peaks(runs.select(F.col("start_time").alias("start"), (F.col("start_time") + F.col("execution_duration")).alias("end")))


# ---------------------------------------------------------------- reference SQL of capacity and policies

WORKSPACE_CAPACITY_REPORT_SQL = f"""
WITH p AS (SELECT r, {_s("instance_pool_id")} AS id FROM {_res("instance-pools/list")}),
w AS (SELECT r, {_s("id")} AS id, CAST({_s("min_num_clusters")} AS BIGINT) AS low, CAST({_s("max_num_clusters")} AS BIGINT) AS high FROM {_res("sql/warehouses")})
SELECT 'pool' AS resource_type, id AS resource_id, 'idle_instances' AS finding, {_s("min_idle_instances")} AS detail FROM p WHERE CAST({_s("min_idle_instances")} AS BIGINT) > 0
UNION ALL SELECT 'pool', id, 'no_idle_timeout', NULL FROM p WHERE CAST({_s("idle_instance_autotermination_minutes")} AS BIGINT) = 0
UNION ALL SELECT 'pool', id, 'preloaded_version', unnest(CAST(json_extract(r, '$.preloaded_spark_versions') AS VARCHAR[])) FROM p
UNION ALL SELECT 'warehouse', id, 'running', NULL FROM w WHERE {_s("state")} = 'RUNNING'
UNION ALL SELECT 'warehouse', id, 'no_auto_stop', NULL FROM w WHERE CAST({_s("auto_stop_mins")} AS BIGINT) = 0
UNION ALL SELECT 'warehouse', id, 'scales', low || '-' || high FROM w WHERE high > low
"""

WORKSPACE_POLICY_REPORT_SQL = f"""
WITH p AS (SELECT {_s("policy_id")} AS policy_id, {_s("name")} AS name, {_s("definition")} AS d FROM {_res("policies/clusters/list")}),
v AS (SELECT policy_id, name, CASE WHEN json_valid(d) THEN d END AS d FROM p)
SELECT policy_id, name, TRY_CAST(COALESCE(json_extract_string(d, '$.autotermination_minutes.value'), json_extract_string(d, '$.autotermination_minutes')) AS INTEGER) AS autotermination_minutes,
       COALESCE(list_sort(list_distinct(list_transform(list_filter(json_keys(d), lambda k: starts_with(k, 'custom_tags.')), lambda k: k[13:]))), []) AS tag_names
FROM v
"""
