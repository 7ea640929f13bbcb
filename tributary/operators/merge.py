"""MERGE for plain DataFrames: ordered, guarded clauses over a keyed join.

A merge returns the whole target afterwards as a new DataFrame; the caller writes it
to a new location (a new table version). Sides are told apart by presence flags,
never by NULL keys, so NULL key values and NULL columns behave like SQL MERGE.

Physical strategy. One join on the key serves all clauses. Spark chooses it by the
sides' sizes: where no clause inserts, a small source is broadcast and the target is
not shuffled; otherwise both sides are partitioned on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

_S = "__src_"
_TP = "__t_present"
_SP = "__s_present"
_ACT = "__action"


class MergeConflict(ValueError):
    """Several source rows would change the same target row."""


def src(name: str) -> Column:
    """The source side's column ``name`` inside merge conditions and assignments."""
    return F.col(_S + name)


def tgt(name: str) -> Column:
    """The target side's column ``name`` inside merge conditions and assignments."""
    return F.col(name)


@dataclass(frozen=True)
class When:
    """One merge clause.

    ``kind``: ``matched``, ``not_matched`` (source only) or ``not_matched_by_source``
    (target only). ``action``: ``update``, ``delete``, ``insert`` or ``ignore``.
    ``assign`` maps target columns to expressions; ``None`` means every same-named
    source column (``UPDATE SET *`` / ``INSERT *``).
    """

    kind: str
    action: str
    condition: Column | None = None
    assign: Mapping[str, Column] | None = None


@dataclass
class MergeResult:
    table: DataFrame
    actions: DataFrame = field(repr=False)

    def metrics(self) -> DataFrame:
        """One row: rows inserted, updated, deleted, and source rows matching no clause."""
        a = F.col(_ACT)
        return self.actions.agg(
            F.count_if(a == "insert").cast("bigint").alias("num_inserted"),
            F.count_if(a == "update").cast("bigint").alias("num_updated"),
            F.count_if(a == "delete").cast("bigint").alias("num_deleted"),
            F.count_if(a == "source_unmatched").cast("bigint").alias("num_ignored"),
        )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Prepare a merge source: exact copies once, then the row with the greatest
    ``order_col`` per key. Two different rows sharing a key's greatest value raise
    :class:`MergeConflict`. When every row of a key has a NULL ``order_col``, those
    rows compete as the latest.

    The per-key maximum and the conflict count are partial aggregates, and the rows
    reach their key's maximum through an equi-join that adaptive execution splits
    when one key is hot, so no task has to hold all rows of one key.
    """
    distinct = df.distinct()
    mk = [f"__mk{i}" for i in range(len(keys))]
    maxima = distinct.groupBy(*[F.col(k).alias(m) for k, m in zip(keys, mk)]).agg(F.max(order_col).alias("__max"))
    on = [F.col(k).eqNullSafe(F.col(m)) for k, m in zip(keys, mk)]
    ranked = (
        distinct.join(maxima, on, "inner")
        .where(F.col(order_col).eqNullSafe(F.col("__max")))
        .drop(*mk, "__max")
    )
    ranked = materialize(df.sparkSession, ranked, "latest_rows")
    if ranked.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
        raise MergeConflict(f"different source rows share the latest {order_col} of one key")
    return ranked


def unique_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact copies once; two different rows with one key raise :class:`MergeConflict`.
    The check is a partially aggregated count per key."""
    distinct = materialize(df.sparkSession, df.distinct(), "distinct_rows")
    if distinct.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
        raise MergeConflict(f"different rows share one key {list(keys)}")
    return distinct


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    clauses: Sequence[When],
    evolve: bool = False,
) -> MergeResult:
    """Merge ``source`` into ``target`` on equal ``on`` keys; the first true clause wins.

    Source rows must be unique per key (a second row for one target row raises).
    With ``evolve`` and a ``*`` clause, source-only columns join the target schema;
    rows that do not take them read NULL.
    """
    on = list(on)
    if source.groupBy(*on).count().where("count > 1").limit(1).count():
        raise MergeConflict(f"source holds several rows for one key of {on}")

    star = any(c.assign is None and c.action in ("update", "insert") for c in clauses)
    out_cols = list(target.columns)
    if evolve and star:
        out_cols += [c for c in source.columns if c not in target.columns]
    tcols = set(target.columns)
    scols = set(source.columns)

    t = target.withColumn(_TP, F.lit(True))
    s = source.select(*[F.col(c).alias(_S + c) for c in source.columns], F.lit(True).alias(_SP))
    cond = None
    for k in on:
        c = F.col(k) == F.col(_S + k)
        cond = c if cond is None else cond & c

    kinds = {c.kind for c in clauses}
    need_source_only = "not_matched" in kinds
    # Spark chooses the join by the sides' sizes; a source-only row needs both sides kept.
    joined = t.join(s, cond, "full_outer" if need_source_only else "left")

    tp = F.coalesce(F.col(_TP), F.lit(False))
    sp = F.coalesce(F.col(_SP), F.lit(False))
    side = {
        "matched": tp & sp,
        "not_matched": ~tp & sp,
        "not_matched_by_source": tp & ~sp,
    }
    act_idx = None
    for i, c in enumerate(clauses):
        guard = side[c.kind]
        if c.condition is not None:
            guard = guard & F.coalesce(c.condition, F.lit(False))
        act_idx = F.when(guard, F.lit(i)) if act_idx is None else act_idx.when(guard, F.lit(i))
    act_idx = F.lit(-1) if act_idx is None else act_idx.otherwise(F.lit(-1))
    joined = joined.withColumn("__clause", act_idx)
    ci = F.col("__clause")

    def value(col: str) -> Column:
        expr = None
        for i, c in enumerate(clauses):
            if c.action not in ("update", "insert"):
                continue
            if c.assign is not None:
                if col in c.assign:
                    v = c.assign[col]
                elif c.action == "update":
                    v = F.col(col) if col in tcols else F.lit(None)
                else:
                    v = F.lit(None)
            else:
                if col in scols:
                    v = F.col(_S + col)
                elif c.action == "update" and col in tcols:
                    v = F.col(col)
                else:
                    v = F.lit(None)
            expr = F.when(ci == i, v) if expr is None else expr.when(ci == i, v)
        base = F.col(col) if col in tcols else F.lit(None)
        dtype = target.schema[col].dataType if col in tcols else source.schema[col].dataType
        full = base if expr is None else expr.otherwise(base)
        return full.cast(dtype).alias(col)

    labels = None
    for i, c in enumerate(clauses):
        lab = F.lit(c.action if c.action != "ignore" else "none")
        labels = F.when(ci == i, lab) if labels is None else labels.when(ci == i, lab)
    labels = (labels.otherwise(F.lit("none")) if labels is not None else F.lit("none"))
    action = F.when((ci == -1) & ~tp & sp, F.lit("source_unmatched")).when(
        (ci >= 0) & ~tp & sp & (labels == "none"), F.lit("source_unmatched")
    ).otherwise(labels)
    joined = joined.withColumn(_ACT, action)

    keep = ~(F.col(_ACT) == "delete") & (tp | (F.col(_ACT) == "insert"))
    table = joined.where(keep).select(*[value(c) for c in out_cols])
    return MergeResult(table=table, actions=joined.select(_ACT))


def upsert(target: DataFrame, source: DataFrame, on: Sequence[str], evolve: bool = False) -> MergeResult:
    """``UPDATE SET *`` on matches and ``INSERT *`` otherwise."""
    return merge(
        target,
        source,
        on,
        [When("matched", "update"), When("not_matched", "insert")],
        evolve=evolve,
    )
