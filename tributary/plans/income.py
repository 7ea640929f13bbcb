"""Income classifier monitoring: cleaning, late labels, quality, drift, fairness, profiles.

The inference log holds one scored row per prediction id with raw census
features (leading spaces, ``?`` for missing). Ground-truth labels arrive days
later in their own table and are attached with an update-only merge.

Time windows are UTC days of ``scored_at`` for quality and profiles, and the
seven-day periods from 2024-02-05 for drift and fairness. The baseline is every
row scored in the first of those weeks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import ordered
from tributary.operators.metrics import Aggregate, Derived, Drift, drifted, measured
from tributary.operators.merge import When, latest_per_key, merge, src
from tributary.session import materialize
from tributary.sources.tables import table

NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
TEXT = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
POSITIVE = ">50K"
UTC = dt.timezone.utc
WEEK0 = dt.datetime(2024, 2, 5, tzinfo=UTC)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "income_inference")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "income_labels")


# ---------------------------------------------------------------- cleaning and labels


def clean_text(c: Column) -> Column:
    """Spaces and tabs trimmed at both ends; the ``?`` placeholder becomes NULL."""
    t = F.trim(c, F.lit(" \t"))
    return F.when(t == "?", F.lit(None)).otherwise(t)


def clean_features(log: DataFrame) -> DataFrame:
    """Every text column cleaned with :func:`clean_text`; other columns unchanged."""
    strings = {f.name for f in log.schema.fields if f.dataType.typeName() == "string"}
    return log.select(*[clean_text(F.col(c)).alias(c) if c in strings else F.col(c) for c in log.columns])


def cleaned_log(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned log, identical rows once (rows sharing an id are copies: one shuffle on id)."""
    return clean_features(_log(spark, root)).dropDuplicates(["id"])


def income_clean_features(spark: SparkSession, root: str) -> DataFrame:
    return clean_features(_log(spark, root))


def label_text(c: Column) -> Column:
    """Label text trimmed of white space and of one trailing full stop."""
    return F.regexp_replace(F.trim(c), r"\.$", "")


def attach_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """The log (identical rows once) with ``label`` and ``labeled_at`` of each id's latest
    label, by an update-only merge; labels of unknown ids insert nothing."""
    target = (
        log.dropDuplicates(["id"])
        .withColumn("label", F.lit(None).cast("string"))
        .withColumn("labeled_at", F.lit(None).cast("timestamp"))
    )
    latest = latest_per_key(labels, ["id"], "labeled_at")
    source = latest.select("id", label_text(F.col("income")).alias("label"), "labeled_at")
    assign = {"label": src("label"), "labeled_at": src("labeled_at")}
    return merge(target, source, ["id"], [When("matched", "update", assign=assign)]).table


LABELLED_COLS = ["id", "scored_at", "model_version", "probability", "prediction", "label", "labeled_at"]


def income_late_labels(spark: SparkSession, root: str) -> DataFrame:
    stored = materialize(spark, attach_labels(_log(spark, root), _labels(spark, root)), "income_log_labelled")
    return stored.select(*LABELLED_COLS)


def label_orphans(labels: DataFrame, log: DataFrame) -> DataFrame:
    """Non-NULL label ids without a scored row, with their label row counts."""
    return (
        labels.where(F.col("id").isNotNull())
        .join(log.select("id"), "id", "left_anti")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("label_rows"))
    )


def income_label_orphans(spark: SparkSession, root: str) -> DataFrame:
    return label_orphans(_labels(spark, root), _log(spark, root))


def null_audit(log: DataFrame) -> DataFrame:
    """Per column: NULLs (and NaN in doubles), and text values that are ``?`` once trimmed."""
    aggs = []
    for f in log.schema.fields:
        c = F.col(f.name)
        kind = f.dataType.typeName()
        missing = c.isNull() | F.isnan(c) if kind in ("double", "float") else c.isNull()
        aggs.append(F.count_if(missing).alias(f"m_{f.name}"))
        aggs.append((F.count_if(F.trim(c, F.lit(" \t")) == "?") if kind == "string" else F.lit(0)).alias(f"p_{f.name}"))
    wide = log.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("m"), F.col(f"p_{c}").alias("p")) for c in log.columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", F.col("r.m").cast("bigint").alias("missing"), F.col("r.p").cast("bigint").alias("placeholder")
    )


def income_null_audit(spark: SparkSession, root: str) -> DataFrame:
    return null_audit(_log(spark, root))


def split_ids(log: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Distinct ids assigned to shares by a hash of the id text alone, so reruns,
    repeated rows and any partitioning give the same split."""
    weights = weights or {"train": 0.6, "validation": 0.2, "test": 0.2}
    u = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    expr, edge = None, 0.0
    for name, w in list(weights.items())[:-1]:
        edge += w
        expr = F.when(u < edge, name) if expr is None else expr.when(u < edge, name)
    last = list(weights)[-1]
    expr = F.lit(last) if expr is None else expr.otherwise(last)
    return log.select("id").distinct().select("id", expr.alias("split"))


def income_split(spark: SparkSession, root: str) -> DataFrame:
    return split_ids(_log(spark, root))


# ---------------------------------------------------------------- windows


def day_window(ts: str = "scored_at") -> tuple[Column, Column]:
    start = F.date_trunc("day", F.col(ts))
    return start, start + F.expr("INTERVAL 1 DAY")


def week_index(ts: str = "scored_at") -> Column:
    """0-based week of ``ts`` from 2024-02-05 00:00 UTC (negative before it)."""
    us = F.unix_micros(F.col(ts)) - F.lit(int(WEEK0.timestamp() * 1_000_000))
    return F.floor(us / F.lit(7 * 86400 * 1_000_000)).cast("int")


def week_start(index: Column) -> Column:
    return F.timestamp_micros(F.lit(int(WEEK0.timestamp() * 1_000_000)) + index.cast("bigint") * 7 * 86400 * 1_000_000)


def with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("__w", week_index()).where(F.col("__w").isNotNull()).withColumn(
        "window_start", week_start(F.col("__w"))
    ).drop("__w")


# ---------------------------------------------------------------- quality


def _ratio(n: Column, d: Column) -> Column:
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def classification_quality(labelled: DataFrame) -> DataFrame:
    """Confusion counts and ratios per UTC day of scoring and model version."""
    start, end = day_window()
    pl = F.col("label") == POSITIVE
    pp = F.col("prediction") == POSITIVE
    g = (
        labelled.where(F.col("label").isNotNull())
        .groupBy(start.alias("window_start"), "model_version")
        .agg(
            F.count_if(pl & pp).cast("bigint").alias("tp"),
            F.count_if(~pl & pp).cast("bigint").alias("fp"),
            F.count_if(~pl & ~pp).cast("bigint").alias("tn"),
            F.count_if(pl & ~pp).cast("bigint").alias("fn"),
        )
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return g.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "model_version",
        "tp",
        "fp",
        "tn",
        "fn",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall != 0, 2 * precision * recall / (precision + recall)).alias("f1"),
    )


def income_classification_quality(spark: SparkSession, root: str) -> DataFrame:
    return classification_quality(attach_labels(_log(spark, root), _labels(spark, root)))


def refresh_quality(
    spark: SparkSession, stored: DataFrame, log: DataFrame, labels: DataFrame, new_log: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Stored quality after new log rows and labels arrive: windows (day, model) that
    gained rows or labels are recomputed from all data; the others are kept as stored."""
    keys = ["window_start", "model_version"]
    start, _ = day_window()
    relabelled = log.join(new_labels.select("id").distinct(), "id", "left_semi")
    touched = (
        new_log.select(start.alias("window_start"), "model_version")
        .unionByName(relabelled.select(start.alias("window_start"), "model_version"))
        .distinct()
    )
    affected = log.withColumn("window_start", start).join(touched, keys, "left_semi").drop("window_start")
    recomputed = classification_quality(attach_labels(affected, labels))
    kept = stored.join(touched, keys, "left_anti").select(*stored.columns)
    return materialize(spark, kept.unionByName(recomputed).select(*stored.columns), "income_quality")


def income_monitor_refresh(spark: SparkSession, root: str) -> DataFrame:
    """First run over the log before 2024-02-26 and labels before 2024-03-01, then a
    refresh once the rest arrives."""
    log, labels = _log(spark, root), _labels(spark, root)
    log_cut = F.lit(dt.datetime(2024, 2, 26, tzinfo=UTC))
    label_cut = F.lit(dt.datetime(2024, 3, 1, tzinfo=UTC))
    old_log, old_labels = log.where(F.col("scored_at") < log_cut), labels.where(F.col("labeled_at") < label_cut)
    new_log = log.where(~F.coalesce(F.col("scored_at") < log_cut, F.lit(False)))
    new_labels = labels.where(~F.coalesce(F.col("labeled_at") < label_cut, F.lit(False)))
    stored = materialize(spark, classification_quality(attach_labels(old_log, old_labels)), "income_quality")
    return refresh_quality(spark, stored, log, labels, new_log, new_labels)


def roc_auc(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC with ties counting one half (the Mann-Whitney statistic), of all rows or per group of ``by``.

    Rows collapse to one row per score first; cumulative negatives per score come
    from :func:`tributary.operators.ordered.running_totals`, never a global sort.
    """
    rows = labelled.where(F.col("label").isNotNull())
    pos = F.col("label") == POSITIVE
    groups = list(by) or ["__g"]
    per_score = rows.withColumn("__g", F.lit(0)).groupBy(*groups, F.col("probability").alias("score")).agg(
        F.count_if(pos).cast("bigint").alias("pos"), F.count_if(~pos).cast("bigint").alias("neg")
    )
    cum = ordered.running_totals(per_score, groups, "score", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    u = cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + F.col("neg") / 2)).alias("u"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
    )
    p, n = F.col("positives"), F.col("negatives")
    return u.select(*by, F.when((p > 0) & (n > 0), F.col("u") / (p.cast("double") * n)).alias("auc"), "positives", "negatives")


def income_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    log = clean_features(_log(spark, root))
    return roc_auc(attach_labels(log, _labels(spark, root)))


def fairness(labelled: DataFrame, protected: Column) -> DataFrame:
    """Gaps (protected minus the rest) in precision, false-positive rate, recall and
    positive-prediction share per week and model; rows with a NULL group are left out."""
    rows = with_week(labelled.where(F.col("label").isNotNull()))
    grp = protected
    pl = F.col("label") == POSITIVE
    pp = F.col("prediction") == POSITIVE
    aggs = []
    for name, g in (("a", grp), ("b", ~grp)):
        aggs += [
            F.count_if(g & pl & pp).alias(f"tp_{name}"),
            F.count_if(g & ~pl & pp).alias(f"fp_{name}"),
            F.count_if(g & ~pl & ~pp).alias(f"tn_{name}"),
            F.count_if(g & pl & ~pp).alias(f"fn_{name}"),
            F.count_if(g).alias(f"n_{name}"),
        ]
    s = rows.where(grp.isNotNull()).groupBy("window_start", "model_version").agg(*aggs)

    def gap(f) -> Column:
        return f("a") - f("b")

    def c(k: str, n: str) -> Column:
        return F.col(f"{k}_{n}")

    return s.select(
        "window_start",
        "model_version",
        gap(lambda n: _ratio(c("tp", n), c("tp", n) + c("fp", n))).alias("predictive_parity"),
        gap(lambda n: _ratio(c("fp", n), c("fp", n) + c("tn", n))).alias("predictive_equality"),
        gap(lambda n: _ratio(c("tp", n), c("tp", n) + c("fn", n))).alias("equal_opportunity"),
        gap(lambda n: _ratio(c("tp", n) + c("fp", n), c("n", n))).alias("statistical_parity"),
    )


def income_fairness(spark: SparkSession, root: str) -> DataFrame:
    labelled = attach_labels(clean_features(_log(spark, root)), _labels(spark, root))
    return fairness(labelled, F.col("sex") == "Female")


# ---------------------------------------------------------------- statistics


def impute(clean: DataFrame) -> DataFrame:
    """NULL (or NaN) numbers take their column's lower median, NULL texts the most
    frequent value (ties to the smallest). Statistics are exact and distributed: the
    median is a rank query over value counts; the result is one value per column."""
    num = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMERIC])).alias("r")
    ).select("r.*").where(~F.isnan("v"))
    counts = ordered.value_counts(num, ["column_name"], "v")
    ranks = counts.groupBy("column_name").agg(F.ceil(F.sum("n") / 2).alias("k")).withColumn("name", F.lit("median"))
    medians = ordered.kth_smallest(counts, ["column_name"], "v", ranks).select("column_name", "v")
    txt = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in TEXT])).alias("r")
    ).select("r.*")
    modes = (
        ordered.value_counts(txt, ["column_name"], "s")
        .groupBy("column_name")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("s").alias("s"))).alias("m"))
        .select("column_name", "m.s")
    )
    # Fourteen statistics, one per column: a fixed-size result brought to the driver.
    fill_num = {r["column_name"]: r["v"] for r in medians.collect()}
    fill_txt = {r["column_name"]: r["s"] for r in modes.collect()}
    out = [F.col("id")]
    for c in NUMERIC:
        v = F.when(F.col(c).isNull() | F.isnan(c), F.lit(fill_num.get(c)).cast("double")).otherwise(F.col(c))
        out.append(v.alias(c))
    for c in TEXT:
        out.append(F.coalesce(F.col(c), F.lit(fill_txt.get(c)).cast("string")).alias(c))
    return clean.select(*out)


def income_impute(spark: SparkSession, root: str) -> DataFrame:
    return impute(cleaned_log(spark, root))


def box_stats(log: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, whiskers (1.5 IQR rule, snapped to observed values) and outlier counts."""
    q = ordered.interpolated_quantiles(log, [group], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    w = (
        log.where(v.isNotNull())
        .join(q, group)
        .groupBy(group)
        .agg(
            F.min(F.when(v >= lo, v)).alias("lower_whisker"),
            F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        )
    )
    o = log.where(v.isNotNull()).join(w, group).groupBy(group).agg(
        F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).cast("bigint").alias("outliers")
    )
    return q.join(w, group).join(o, group).select(
        group, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def income_age_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(_log(spark, root), "prediction", "age")


# ---------------------------------------------------------------- drift


def _long_numeric(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMERIC]
    return df.select(*keys, F.explode(F.array(*cols)).alias("r")).select(*keys, "r.*")


def _long_text(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in TEXT]
    return df.select(*keys, F.explode(F.array(*cols)).alias("r")).select(*keys, "r.*")


WEEKLY = ["window_start", "model_version"]


def weekly_counts(clean: DataFrame) -> DataFrame:
    """How often each feature has each value per week and model: ``v`` of numbers, ``s`` of texts, NULL in both for a missing value.

    Stored once; all drift measures are computed from it and never read the log again.
    """
    rows = with_week(clean)
    values = _long_numeric(rows, WEEKLY).unionByName(_long_text(rows, WEEKLY), allowMissingColumns=True)
    counts = values.groupBy(*WEEKLY, "column_name", "v", "s").agg(F.count(F.lit(1)).alias("n"))
    return materialize(clean.sparkSession, counts, "weekly_counts")


def _moments(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and feature: mean of non-NULL values (numbers only) and NULL share."""
    n, v = F.col("n"), F.col("v")
    missing = F.sum(F.when(v.isNull() & F.col("s").isNull(), n).otherwise(0))
    return counts.groupBy(*keys, "column_name").agg(
        (F.sum(v * n) / F.sum(F.when(v.isNotNull(), n))).alias("mean"), (missing / F.sum(n)).alias("null_rate")
    )


def _drift(cur: DataFrame, ref: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drift of ``cur`` windows against reference windows, both from :func:`weekly_counts`. ``ref`` carries ``__ref`` (an id
    of its reference group) and ``pairs`` maps each current (window_start,
    model_version) to the ``__ref`` it is compared with."""
    gkeys = WEEKLY + ["column_name"]
    cm = _moments(cur, WEEKLY)
    rm = _moments(ref, ["__ref"]).join(pairs, "__ref").drop("__ref")
    stats = cm.alias("c").join(rm.alias("r"), gkeys).select(
        *gkeys,
        (F.col("c.mean") - F.col("r.mean")).alias("mean_delta"),
        (F.col("c.null_rate") - F.col("r.null_rate")).alias("null_rate_delta"),
    )

    def both(value: str) -> tuple[DataFrame, DataFrame]:
        known = F.col(value).isNotNull()
        summed = ref.where(known).groupBy("__ref", "column_name", value).agg(F.sum("n").alias("n"))
        return cur.where(known).select(*gkeys, value, "n"), summed.join(pairs, "__ref").drop("__ref")

    ks = ordered.ks_statistic(*both("v"), gkeys, "v")
    js = ordered.js_distance(*both("s"), gkeys, "s")
    out = stats.join(ks, gkeys, "left").join(js, gkeys, "left")
    return out.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 7 DAYS")).alias("window_end"),
        "model_version",
        "column_name",
        "mean_delta",
        "null_rate_delta",
        "ks_statistic",
        "js_distance",
    )


def drift_against_baseline(clean: DataFrame) -> DataFrame:
    """Each week and model against the first week's rows (all models together)."""
    cur = weekly_counts(clean)
    base = cur.where(F.col("window_start") == F.lit(WEEK0)).withColumn("__ref", F.lit(0))
    pairs = cur.select(*WEEKLY).distinct().withColumn("__ref", F.lit(0))
    return _drift(cur, base, pairs)


def drift_consecutive(clean: DataFrame) -> DataFrame:
    """Each week and model against the latest earlier non-empty week of the same model."""
    cur = weekly_counts(clean)
    prev = F.lag("window_start").over(Window.partitionBy("model_version").orderBy("window_start"))
    pairs = (
        cur.select(*WEEKLY)
        .distinct()
        .withColumn("__prev", prev)
        .where(F.col("__prev").isNotNull())
        .select(*WEEKLY, F.struct(F.col("__prev"), F.col("model_version")).alias("__ref"))
    )
    ref = cur.withColumn("__ref", F.struct(F.col("window_start").alias("__prev"), F.col("model_version")))
    compared = cur.join(pairs.select(*WEEKLY), WEEKLY, "left_semi")
    return _drift(compared, ref, pairs)


def income_drift_baseline(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, drift_against_baseline(cleaned_log(spark, root)), "income_drift_baseline")


def income_drift_consecutive(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, drift_consecutive(cleaned_log(spark, root)), "income_drift_consecutive")


# ---------------------------------------------------------------- profiles


def _profile_groups(clean: DataFrame) -> DataFrame:
    """Rows tagged with their profile group: per day and model (INPUT) and, once more,
    the first week's rows as the BASELINE group."""
    start, end = day_window()
    inputs = clean.select(
        "*",
        start.alias("window_start"),
        end.alias("window_end"),
        F.lit("1 day").alias("granularity"),
        F.lit("INPUT").alias("log_type"),
        F.col("model_version").alias("__model"),
    )
    wk = week_index()
    base = clean.where(wk == 0).select(
        "*",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        F.lit(None).cast("string").alias("granularity"),
        F.lit("BASELINE").alias("log_type"),
        F.lit(None).cast("string").alias("__model"),
    )
    return inputs.unionByName(base)


def profile(clean: DataFrame) -> DataFrame:
    """Per group and column (features and prediction): count, NULLs, distinct values,
    and for numbers mean, sample standard deviation, min and max."""
    g = _profile_groups(clean)
    keys = ["window_start", "window_end", "granularity", "__model", "log_type"]
    cols = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"), F.lit(None).cast("string").alias("s")) for c in NUMERIC]
    cols += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("v"), F.col(c).alias("s")) for c in TEXT + ["prediction"]]
    long = g.select(*keys, F.explode(F.array(*cols)).alias("r")).select(*keys, "r.*")
    agg = long.groupBy(*keys, "column_name").agg(
        (F.count("v") + F.count("s")).alias("count"),
        (F.count(F.lit(1)) - F.count("v") - F.count("s")).alias("num_nulls"),
        (F.count_distinct("v") + F.count_distinct("s")).alias("distinct_count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return agg.select(
        "window_start",
        "window_end",
        "granularity",
        F.col("__model").alias("model_version"),
        "log_type",
        "column_name",
        F.col("count").cast("bigint"),
        F.col("num_nulls").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        "mean",
        "stddev",
        "min",
        "max",
    )


def income_profile(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, profile(cleaned_log(spark, root)), "income_profile")


def slices(clean: DataFrame) -> DataFrame:
    """Per day, model and slice: rows, positive-prediction share and mean probability.
    Slices are the whole table, each sex value and ``age >= 40``; a row lands in
    one slice of each slicing expression."""
    start, _ = day_window()
    age40 = F.when(F.col("age").isNull(), F.lit(None).cast("string")).otherwise(
        F.when(F.col("age") >= 40, "true").otherwise("false")
    )
    s = F.array(
        F.struct(F.lit(None).cast("string").alias("slice_key"), F.lit(None).cast("string").alias("slice_value")),
        F.struct(F.lit("sex").alias("slice_key"), F.col("sex").alias("slice_value")),
        F.struct(F.lit("age >= 40").alias("slice_key"), age40.alias("slice_value")),
    )
    rows = clean.select(start.alias("window_start"), "model_version", "prediction", "probability", F.explode(s).alias("x"))
    return rows.groupBy("window_start", "model_version", "x.slice_key", "x.slice_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == POSITIVE).cast("double")).alias("positive_rate"),
        F.avg("probability").alias("mean_probability"),
    )


def income_slices(spark: SparkSession, root: str) -> DataFrame:
    return slices(cleaned_log(spark, root))


#: The mean of a column's logarithms, its exponential (both little moved by single large values) and the share of missing values.
MONITOR_METRICS = [
    Derived("exp_log", "exp(log_avg)"),
    Aggregate("log_avg", "avg(ln(abs({column}) + 1))", NUMERIC),
    Aggregate("missing", "avg(CAST({column} IS NULL AS DOUBLE))", NUMERIC + TEXT),
]
MONITOR_DRIFTS = [Drift("exp_log_change", "exp_log", "current / baseline - 1", 0.1), Drift("missing_change", "missing", "current - baseline", 0.02)]


def income_custom_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One column's metrics per day and model, with the difference to the first week."""
    start, _ = day_window()
    metrics = [Aggregate("log_avg", "avg(ln(abs({column}) + 1))", ["fnlwgt"]), Derived("exp_log", "exp(log_avg)")]
    clean = cleaned_log(spark, root)
    values = measured(clean.withColumn("window_start", start), WEEKLY, metrics)
    baseline = measured(clean.where(week_index() == 0), [], metrics)
    changes = drifted(values, baseline, [Drift("delta_exp", "exp_log", "current - baseline")])
    every = values.unionByName(changes.select(*WEEKLY, "column_name", "metric", F.col("change").alias("value")))
    wide = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in ("log_avg", "exp_log", "delta_exp")]
    return every.groupBy(*WEEKLY, "column_name").agg(*wide)


def metric_alerts(clean: DataFrame, metrics: Sequence[Aggregate | Derived], drifts: Sequence[Drift]) -> DataFrame:
    """Per week and model, the columns where a metric moved further from the first week than its limit allows.

    The values of all metrics, and all changes, are stored before alerts are picked from them."""
    spark, rows = clean.sparkSession, with_week(clean)
    values = materialize(spark, measured(rows, WEEKLY, metrics), "metric_values")
    baseline = measured(rows.where(F.col("window_start") == F.lit(WEEK0)), [], metrics)
    changes = materialize(spark, drifted(values, baseline, drifts), "metric_changes")
    return changes.where("alert").drop("alert")


def income_metric_alerts(spark: SparkSession, root: str) -> DataFrame:
    return metric_alerts(cleaned_log(spark, root), MONITOR_METRICS, MONITOR_DRIFTS)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_ALL = ["id", "scored_at", "model_version", "age", "workclass", "fnlwgt", "education", "education_num",
        "marital_status", "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
        "hours_per_week", "native_country", "probability", "prediction"]
_STRINGS = set(TEXT) | {"id", "model_version", "prediction"}
_CLEAN_COLS = ", ".join(f"NULLIF(trim({c}, ' \t'), '?') AS {c}" if c in _STRINGS else c for c in _ALL)

INCOME_CLEAN_FEATURES_SQL = f"SELECT {_CLEAN_COLS} FROM income_inference"

_CTE = f"""
c AS (SELECT DISTINCT {_CLEAN_COLS} FROM income_inference),
ll AS (SELECT id, regexp_replace(trim(income), '\\.$', '') AS label, labeled_at FROM (SELECT DISTINCT * FROM income_labels)
       QUALIFY labeled_at = max(labeled_at) OVER (PARTITION BY id)),
g AS (SELECT DISTINCT * FROM income_inference),
lab AS (SELECT g.id, g.scored_at, g.model_version, g.probability, g.prediction, ll.label, ll.labeled_at
        FROM g LEFT JOIN ll ON ll.id = g.id),
clab AS (SELECT c.*, ll.label FROM c LEFT JOIN ll ON ll.id = c.id),
wk AS (SELECT *, CAST(floor((epoch_us(scored_at) - epoch_us(TIMESTAMPTZ '2024-02-05 00:00:00+00'))
                             / (7 * 86400 * 1000000.0)) AS INTEGER) AS w FROM c)
"""

INCOME_LATE_LABELS_SQL = f"WITH {_CTE} SELECT * FROM lab"

INCOME_LABEL_ORPHANS_SQL = """
SELECT id, COUNT(*) AS label_rows FROM income_labels
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM income_inference WHERE id IS NOT NULL)
GROUP BY id
"""

_DOUBLES = set(NUMERIC) | {"probability"}
INCOME_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + (f"count_if({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"count_if({c} IS NULL)")
    + " AS missing, "
    + (f"count_if(trim({c}, ' \t') = '?')" if c in _STRINGS else "CAST(0 AS BIGINT)")
    + " AS placeholder FROM income_inference"
    for c in _ALL
)

INCOME_CLASSIFICATION_QUALITY_SQL = f"""
WITH {_CTE},
q AS (SELECT date_trunc('day', scored_at) AS window_start, model_version,
             count_if(label = '>50K' AND prediction = '>50K') AS tp,
             count_if(label <> '>50K' AND prediction = '>50K') AS fp,
             count_if(label <> '>50K' AND prediction <> '>50K') AS tn,
             count_if(label = '>50K' AND prediction <> '>50K') AS fn
      FROM lab WHERE label IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS recall FROM q)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, model_version, tp, fp, tn, fn,
       CASE WHEN tp + fp + tn + fn <> 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

INCOME_ROC_AUC_SQL = f"""
WITH {_CTE},
s AS (SELECT probability, count_if(label = '>50K') AS p, count_if(label <> '>50K') AS n
      FROM lab WHERE label IS NOT NULL GROUP BY probability),
k AS (SELECT *, COALESCE(SUM(n) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS below FROM s)
SELECT CASE WHEN SUM(p) > 0 AND SUM(n) > 0
            THEN CAST(SUM(p * (below + n / 2.0)) AS DOUBLE) / (CAST(SUM(p) AS DOUBLE) * SUM(n)) END AS auc,
       CAST(COALESCE(SUM(p), 0) AS BIGINT) AS positives, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS negatives
FROM k
"""

INCOME_FAIRNESS_SQL = f"""
WITH {_CTE},
f AS (SELECT clab.*, CAST(floor((epoch_us(scored_at) - epoch_us(TIMESTAMPTZ '2024-02-05 00:00:00+00'))
                               / (7 * 86400 * 1000000.0)) AS INTEGER) AS w,
             sex = 'Female' AS a, label = '>50K' AS pl, prediction = '>50K' AS pp
      FROM clab WHERE label IS NOT NULL AND sex IS NOT NULL),
s AS (SELECT TIMESTAMPTZ '2024-02-05 00:00:00+00' + to_days(7 * w) AS window_start, model_version,
             count_if(a AND pl AND pp) AS tp_a, count_if(a AND NOT pl AND pp) AS fp_a,
             count_if(a AND NOT pl AND NOT pp) AS tn_a, count_if(a AND pl AND NOT pp) AS fn_a, count_if(a) AS n_a,
             count_if(NOT a AND pl AND pp) AS tp_b, count_if(NOT a AND NOT pl AND pp) AS fp_b,
             count_if(NOT a AND NOT pl AND NOT pp) AS tn_b, count_if(NOT a AND pl AND NOT pp) AS fn_b,
             count_if(NOT a) AS n_b
      FROM f WHERE w BETWEEN 0 AND 3 GROUP BY 1, 2)
SELECT window_start, model_version,
  (CASE WHEN tp_a + fp_a <> 0 THEN tp_a / (tp_a + fp_a) END) - (CASE WHEN tp_b + fp_b <> 0 THEN tp_b / (tp_b + fp_b) END)
    AS predictive_parity,
  (CASE WHEN fp_a + tn_a <> 0 THEN fp_a / (fp_a + tn_a) END) - (CASE WHEN fp_b + tn_b <> 0 THEN fp_b / (fp_b + tn_b) END)
    AS predictive_equality,
  (CASE WHEN tp_a + fn_a <> 0 THEN tp_a / (tp_a + fn_a) END) - (CASE WHEN tp_b + fn_b <> 0 THEN tp_b / (tp_b + fn_b) END)
    AS equal_opportunity,
  (CASE WHEN n_a <> 0 THEN (tp_a + fp_a) / n_a END) - (CASE WHEN n_b <> 0 THEN (tp_b + fp_b) / n_b END)
    AS statistical_parity
FROM s
"""


def _impute_sql() -> str:
    parts = []
    for col in NUMERIC:
        parts.append(
            f"(SELECT v FROM (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS rn, COUNT(*) OVER () AS n "
            f"FROM c WHERE {col} IS NOT NULL AND NOT isnan({col})) WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS m_{col}"
        )
    for col in TEXT:
        parts.append(
            f"(SELECT {col} FROM c WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY COUNT(*) DESC, {col} LIMIT 1)"
            f" AS m_{col}"
        )
    fills = ", ".join(
        [f"CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}" for c in NUMERIC]
        + [f"COALESCE({c}, m_{c}) AS {c}" for c in TEXT]
    )
    return f"WITH {_CTE}, m AS (SELECT {', '.join(parts)}) SELECT id, {fills} FROM c, m"


INCOME_IMPUTE_SQL = _impute_sql()

INCOME_AGE_BOX_STATS_SQL = """
WITH q AS (SELECT prediction, COUNT(age) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
                  quantile_cont(age, 0.75) AS q3 FROM income_inference WHERE age IS NOT NULL GROUP BY prediction),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT MIN(age) FROM income_inference i WHERE i.prediction = q.prediction AND age >= q1 - 1.5 * (q3 - q1))
               AS lower_whisker,
             (SELECT MAX(age) FROM income_inference i WHERE i.prediction = q.prediction AND age <= q3 + 1.5 * (q3 - q1))
               AS upper_whisker FROM q)
SELECT prediction, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT COUNT(*) FROM income_inference i WHERE i.prediction = w.prediction AND age IS NOT NULL
          AND (age < lower_whisker OR age > upper_whisker)) AS outliers
FROM w
"""

INCOME_SLICES_SQL = f"""
WITH {_CTE},
x AS (SELECT date_trunc('day', scored_at) AS window_start, model_version, prediction, probability,
             NULL::VARCHAR AS slice_key, NULL::VARCHAR AS slice_value FROM c
      UNION ALL
      SELECT date_trunc('day', scored_at), model_version, prediction, probability, 'sex', sex FROM c
      UNION ALL
      SELECT date_trunc('day', scored_at), model_version, prediction, probability, 'age >= 40',
             CASE WHEN age IS NULL THEN NULL WHEN age >= 40 THEN 'true' ELSE 'false' END FROM c)
SELECT window_start, model_version, slice_key, slice_value, COUNT(*) AS rows,
       AVG(CASE WHEN prediction = '>50K' THEN 1.0 ELSE 0.0 END) AS positive_rate, AVG(probability) AS mean_probability
FROM x GROUP BY ALL
"""

INCOME_METRIC_ALERTS_SQL = f"""
WITH {_CTE},
long AS ({" UNION ALL ".join(
    f"SELECT w, model_version, '{c}' AS column_name, " + (f"ln(abs({c}) + 1)" if c in NUMERIC else "NULL") + f" AS l, CAST({c} IS NULL AS INTEGER) AS m FROM wk WHERE w IS NOT NULL"
    for c in NUMERIC + TEXT)}),
cur AS (SELECT w, model_version, column_name, exp(AVG(l)) AS e, AVG(m) AS m FROM long GROUP BY ALL),
base AS (SELECT column_name, exp(AVG(l)) AS e, AVG(m) AS m FROM long WHERE w = 0 GROUP BY ALL),
d AS (SELECT w, model_version, column_name, 'exp_log_change' AS metric, c.e AS current_value, b.e AS baseline_value, c.e / b.e - 1 AS change, 0.1 AS most
      FROM cur c JOIN base b USING (column_name)
      UNION ALL SELECT w, model_version, column_name, 'missing_change', c.m, b.m, c.m - b.m, 0.02 FROM cur c JOIN base b USING (column_name))
SELECT TIMESTAMPTZ '2024-02-05 00:00:00+00' + to_days(7 * w) AS window_start, model_version, column_name, metric, current_value, baseline_value, change
FROM d WHERE abs(change) > most
"""

INCOME_CUSTOM_METRICS_SQL = f"""
WITH {_CTE},
p AS (SELECT date_trunc('day', scored_at) AS window_start, model_version, AVG(ln(abs(fnlwgt) + 1)) AS log_avg
      FROM c GROUP BY 1, 2),
b AS (SELECT exp(AVG(ln(abs(fnlwgt) + 1))) AS base FROM wk WHERE w = 0)
SELECT window_start, model_version, 'fnlwgt' AS column_name, log_avg, exp(log_avg) AS exp_log,
       exp(log_avg) - base AS delta_exp
FROM p, b
"""


def _profile_sql_named() -> str:
    parts = []
    for col in NUMERIC + TEXT + ["prediction"]:
        num = col in NUMERIC
        stats = (
            f"AVG({col}) AS mean, STDDEV_SAMP({col}) AS stddev, MIN({col}) AS min, MAX({col}) AS max"
            if num
            else "NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS max"
        )
        common = (
            f"'{col}' AS column_name, COUNT({col}) AS count, COUNT(*) - COUNT({col}) AS num_nulls, "
            f"COUNT(DISTINCT {col}) AS distinct_count, {stats}"
        )
        parts.append(
            "SELECT date_trunc('day', scored_at) AS window_start, date_trunc('day', scored_at) + INTERVAL 1 DAY "
            "AS window_end, '1 day' AS granularity, model_version, 'INPUT' AS log_type, "
            f"{common} FROM wk GROUP BY ALL"
        )
        parts.append(
            "SELECT NULL::TIMESTAMPTZ AS window_start, NULL::TIMESTAMPTZ AS window_end, NULL::VARCHAR AS granularity, "
            f"NULL::VARCHAR AS model_version, 'BASELINE' AS log_type, {common} FROM wk WHERE w = 0 GROUP BY ALL"
        )
    return f"WITH {_CTE} " + " UNION ALL ".join(parts)


INCOME_PROFILE_SQL = _profile_sql_named()


def _drift_sql(consecutive: bool) -> str:
    num_long = " UNION ALL ".join(
        f"SELECT w, model_version, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM wk WHERE w BETWEEN 0 AND 3"
        for c in NUMERIC
    )
    txt_long = " UNION ALL ".join(
        f"SELECT w, model_version, '{c}' AS column_name, {c} AS s FROM wk WHERE w BETWEEN 0 AND 3" for c in TEXT
    )
    if consecutive:
        pairs = """pairs AS (SELECT w, model_version, prev_w AS rw, model_version AS rm FROM (
                     SELECT w, model_version, lag(w) OVER (PARTITION BY model_version ORDER BY w) AS prev_w
                     FROM (SELECT DISTINCT w, model_version FROM wk WHERE w BETWEEN 0 AND 3)) WHERE prev_w IS NOT NULL)"""
        ref_num = "SELECT p.w, p.model_version, n.column_name, n.v FROM pairs p JOIN nl n ON n.w = p.rw AND n.model_version = p.rm"
        ref_txt = "SELECT p.w, p.model_version, t.column_name, t.s FROM pairs p JOIN tl t ON t.w = p.rw AND t.model_version = p.rm"
    else:
        pairs = "pairs AS (SELECT DISTINCT w, model_version FROM wk WHERE w BETWEEN 0 AND 3)"
        ref_num = "SELECT p.w, p.model_version, n.column_name, n.v FROM pairs p JOIN nl n ON n.w = 0"
        ref_txt = "SELECT p.w, p.model_version, t.column_name, t.s FROM pairs p JOIN tl t ON t.w = 0"
    cur_num = "SELECT n.* FROM nl n JOIN pairs p USING (w, model_version)"
    cur_txt = "SELECT t.* FROM tl t JOIN pairs p USING (w, model_version)"
    return f"""
WITH {_CTE},
nl AS ({num_long}), tl AS ({txt_long}), {pairs},
cn AS ({cur_num}), rn AS ({ref_num}), ct AS ({cur_txt}), rt AS ({ref_txt}),
mom AS (
  SELECT a.w, a.model_version, a.column_name, a.mean - b.mean AS mean_delta, a.nr - b.nr AS null_rate_delta FROM
    (SELECT w, model_version, column_name, AVG(v) AS mean, 1 - COUNT(v) / COUNT(*) AS nr FROM cn GROUP BY ALL) a JOIN
    (SELECT w, model_version, column_name, AVG(v) AS mean, 1 - COUNT(v) / COUNT(*) AS nr FROM rn GROUP BY ALL) b
    USING (w, model_version, column_name)
  UNION ALL
  SELECT a.w, a.model_version, a.column_name, NULL::DOUBLE, a.nr - b.nr FROM
    (SELECT w, model_version, column_name, 1 - COUNT(s) / COUNT(*) AS nr FROM ct GROUP BY ALL) a JOIN
    (SELECT w, model_version, column_name, 1 - COUNT(s) / COUNT(*) AS nr FROM rt GROUP BY ALL) b
    USING (w, model_version, column_name)),
vals AS (SELECT w, model_version, column_name, v, SUM(a) AS a, SUM(b) AS b FROM (
           SELECT w, model_version, column_name, v, 1 AS a, 0 AS b FROM cn WHERE v IS NOT NULL
           UNION ALL SELECT w, model_version, column_name, v, 0, 1 FROM rn WHERE v IS NOT NULL) GROUP BY ALL),
cdf AS (SELECT *, SUM(a) OVER g / SUM(a) OVER t AS fa, SUM(b) OVER g / SUM(b) OVER t AS fb FROM vals
        WINDOW g AS (PARTITION BY w, model_version, column_name ORDER BY v),
               t AS (PARTITION BY w, model_version, column_name)),
ks AS (SELECT w, model_version, column_name, MAX(abs(fa - fb)) AS ks_statistic FROM cdf GROUP BY ALL),
pc AS (SELECT w, model_version, column_name, s, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY w, model_version, column_name) AS p
       FROM ct WHERE s IS NOT NULL GROUP BY w, model_version, column_name, s),
qc AS (SELECT w, model_version, column_name, s, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY w, model_version, column_name) AS q
       FROM rt WHERE s IS NOT NULL GROUP BY w, model_version, column_name, s),
js AS (SELECT w, model_version, column_name,
              sqrt(greatest(SUM(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END) / 2
                          + SUM(CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) / 2, 0)) AS js_distance
       FROM (SELECT COALESCE(pc.w, qc.w) AS w, COALESCE(pc.model_version, qc.model_version) AS model_version,
                    COALESCE(pc.column_name, qc.column_name) AS column_name, COALESCE(p, 0) AS p, COALESCE(q, 0) AS q
             FROM pc FULL OUTER JOIN qc USING (w, model_version, column_name, s)) GROUP BY ALL)
SELECT TIMESTAMPTZ '2024-02-05 00:00:00+00' + to_days(7 * m.w) AS window_start,
       TIMESTAMPTZ '2024-02-05 00:00:00+00' + to_days(7 * m.w + 7) AS window_end,
       m.model_version, m.column_name, m.mean_delta, m.null_rate_delta, ks.ks_statistic, js.js_distance
FROM mom m LEFT JOIN ks USING (w, model_version, column_name) LEFT JOIN js USING (w, model_version, column_name)
"""


INCOME_DRIFT_BASELINE_SQL = _drift_sql(False)
INCOME_DRIFT_CONSECUTIVE_SQL = _drift_sql(True)


# ---------------------------------------------------------------- champion

INCOME_CHAMPION_MODEL_SQL = f"""
WITH {_CTE},
r AS (SELECT TIMESTAMPTZ '2024-02-05 00:00:00+00' + to_days(7 * CAST(floor((epoch_us(scored_at) - epoch_us(TIMESTAMPTZ '2024-02-05 00:00:00+00'))
             / (7 * 86400 * 1000000.0)) AS INTEGER)) AS week_start, model_version, scored_at, probability, label = '>50K' AS y
      FROM lab WHERE label IS NOT NULL),
s AS (SELECT week_start, model_version, probability, count_if(y) AS p, count_if(NOT y) AS n, max(scored_at) AS latest FROM r GROUP BY ALL),
k AS (SELECT *, COALESCE(sum(n) OVER (PARTITION BY week_start, model_version ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
v AS (SELECT week_start, model_version, CAST(sum(p + n) AS BIGINT) AS labelled, max(latest) AS latest,
             CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN CAST(sum(p * (below + n / 2.0)) AS DOUBLE) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc
      FROM k GROUP BY ALL)
SELECT week_start, model_version, labelled, auc, auc IS NOT NULL AND
       row_number() OVER (PARTITION BY week_start ORDER BY auc DESC NULLS LAST, latest DESC, model_version DESC) = 1 AS champion
FROM v
"""


def champions(labelled: DataFrame) -> DataFrame:
    """Per week and model version its AUC, and whether it is the week's best: ties go to the version that scored last, then to the greater name."""
    keys = ["window_start", "model_version"]
    rows = with_week(labelled.where(F.col("label").isNotNull()))
    scored = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("labelled"), F.max("scored_at").alias("latest"))
    found = scored.join(roc_auc(rows, keys), keys, "left")
    best = Window.partitionBy("window_start").orderBy(F.desc_nulls_last("auc"), F.desc("latest"), F.desc("model_version"))  # a row per version
    champion = F.col("auc").isNotNull() & (F.row_number().over(best) == 1)
    return found.select(F.col("window_start").alias("week_start"), "model_version", "labelled", "auc", champion.alias("champion"))


def income_champion_model(spark: SparkSession, root: str) -> DataFrame:
    labelled = attach_labels(_log(spark, root), _labels(spark, root))
    return champions(materialize(spark, labelled.select("scored_at", "model_version", "probability", "label"), "income_labelled"))
