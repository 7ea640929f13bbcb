"""Change tables: history as data.

A change table holds the rows of a keyed table plus ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage``, ``delete``), ``_commit_version`` and
``_commit_timestamp``. A key has at most one change per version. Everything a
versioned table format offers (time travel, change ranges, history, restore,
retention, incremental extracts) is a DataFrame function over that table.

State of a key at version ``v``: the values of its last ``insert`` or
``update_postimage`` with version <= v, unless its last change up to ``v`` is a
``delete``. States at several versions come from *one* grouped aggregate with one
``max_by`` per version (partial aggregation, one shuffle on the key), so diffs of
two versions need no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CT, CV, TS = "_change_type", "_commit_version", "_commit_timestamp"
META = [CT, CV, TS]


def value_columns(log: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in log.columns if c not in META and c not in keys]


def read_changes(log: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Change rows committed in ``[start, end]``; without ``end`` up to the last version.

    A plain range predicate on the version column, so it prunes version partitions.
    """
    cond = F.col(CV) >= start
    if end is not None:
        cond = cond & (F.col(CV) <= end)
    return log.where(cond)


def version_at(log: DataFrame, instant: dt.datetime) -> int | None:
    """The highest version committed at or before ``instant`` (one scalar aggregate)."""
    return log.where(F.col(TS) <= F.lit(instant)).agg(F.max(CV)).first()[0]


def _state_struct(log: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in value_columns(log, keys)], (F.col(CT) != "delete").alias("__present"))


def states_at(log: DataFrame, keys: Sequence[str], versions: dict[str, int | None]) -> DataFrame:
    """Per key, its state at each named version as a struct column (NULL when absent).

    One aggregate: ``max_by(state, version)`` restricted to versions <= v. A version
    of ``None`` means the last version.
    """
    rows = log.where(F.col(CT) != "update_preimage")
    if None not in versions.values():
        rows = rows.where(F.col(CV) <= max(versions.values()))  # later versions are not read
    st = _state_struct(log, keys)
    aggs = []
    for name, v in versions.items():
        order = F.col(CV) if v is None else F.when(F.col(CV) <= v, F.col(CV))
        aggs.append(F.max_by(st, order).alias(f"__{name}"))
    agg = rows.groupBy(*keys).agg(*aggs)
    vals = value_columns(log, keys)
    out = [F.col(k) for k in keys]
    for name in versions:
        s = F.col(f"__{name}")
        present = F.coalesce(s["__present"], F.lit(False))
        out.append(F.when(present, F.struct(*[s[c].alias(c) for c in vals])).alias(name))
    return agg.select(*out)


def snapshot(log: DataFrame, keys: Sequence[str], version: int | None = None) -> DataFrame:
    """The table as of ``version`` (the last version when ``None``): one row per present key."""
    st = states_at(log, keys, {"s": version})
    return st.where(F.col("s").isNotNull()).select(*keys, "s.*")


def snapshot_at_time(log: DataFrame, keys: Sequence[str], instant: dt.datetime) -> DataFrame:
    """The table as of the version in force at ``instant``; empty before the first commit."""
    v = version_at(log, instant)
    if v is None:
        return snapshot(log, keys, -1)
    return snapshot(log, keys, v)


def _diff_rows(old: Column, new: Column, vals: Sequence[str]) -> Column:
    """Array of ``(type, values)`` change rows turning ``old`` into ``new``.

    Struct comparison is null-safe field by field, so NULL equals NULL.
    """

    def row(kind: str, s: Column) -> Column:
        return F.struct(F.lit(kind).alias(CT), *[s[c].alias(c) for c in vals])

    return (
        F.when(old.isNull() & new.isNotNull(), F.array(row("insert", new)))
        .when(old.isNotNull() & new.isNull(), F.array(row("delete", old)))
        .when(
            old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new),
            F.array(row("update_preimage", old), row("update_postimage", new)),
        )
    )


def diff_states(states: DataFrame, keys: Sequence[str], vals: Sequence[str], old: str, new: str) -> DataFrame:
    """Change rows (``_change_type`` plus values) turning state column ``old`` into ``new``."""
    rows = states.select(*keys, F.explode(_diff_rows(F.col(old), F.col(new), vals)).alias("__c"))
    return rows.select(*keys, "__c.*")


def changes_between_versions(
    log: DataFrame, keys: Sequence[str], old_version: int | None, new_version: int | None
) -> DataFrame:
    """Change rows that turn the state at ``old_version`` into the state at ``new_version``."""
    vals = value_columns(log, keys)
    st = states_at(log, keys, {"__old": old_version, "__new": new_version})
    return diff_states(st, keys, vals, "__old", "__new")


def capture_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows between two snapshots of a keyed table (a full outer join on the key)."""
    vals = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*vals).alias("__old"))
    a = after.select(*keys, F.struct(*vals).alias("__new"))
    j = b.join(a, list(keys), "full_outer")
    return diff_states(j, keys, vals, "__old", "__new")


def version_timestamps(log: DataFrame) -> DataFrame:
    """One row per version with its commit time (a tiny aggregate)."""
    return log.groupBy(CV).agg(F.max(TS).alias(TS))


def history(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per version: commit time, inserted, updated and deleted rows, and rows present after.

    Presence changes are derived per key with a ``lag`` over that key's own changes
    (a window partitioned by the key); rows present after ``v`` is the running sum
    of those changes over the (few) per-version totals.
    """
    rows = log.where(F.col(CT) != "update_preimage")
    w = Window.partitionBy(*keys).orderBy(CV)
    present = (F.col(CT) != "delete").cast("int")
    delta = rows.select(
        CV, (present - F.coalesce(F.lag(present).over(w), F.lit(0))).alias("delta")
    )
    per_version = log.groupBy(CV).agg(
        F.max(TS).alias(TS),
        F.count_if(F.col(CT) == "insert").cast("bigint").alias("inserted"),
        F.count_if(F.col(CT) == "update_postimage").cast("bigint").alias("updated"),
        F.count_if(F.col(CT) == "delete").cast("bigint").alias("deleted"),
    )
    deltas = delta.groupBy(CV).agg(F.sum("delta").alias("delta"))
    # One row per version reaches this running sum.
    running = Window.orderBy(CV).rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_version.join(deltas, CV, "left")
        .select(
            F.col(CV).cast("bigint").alias(CV),
            TS,
            "inserted",
            "updated",
            "deleted",
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("rows_after"),
        )
    )


def expire_history(log: DataFrame, keys: Sequence[str], cutoff: int) -> DataFrame:
    """Fold all changes up to ``cutoff`` into one base version of ``insert`` rows.

    Snapshots at any version >= ``cutoff`` are unchanged; earlier ones are gone.
    """
    ts = log.where(F.col(CV) == cutoff).agg(F.max(TS)).first()[0]  # one scalar
    base = snapshot(log, keys, cutoff).select(
        *[F.col(c) for c in log.columns if c not in META],
        F.lit("insert").alias(CT),
        F.lit(cutoff).cast(log.schema[CV].dataType).alias(CV),
        F.lit(ts).cast(log.schema[TS].dataType).alias(TS),
    )
    later = log.where(F.col(CV) > cutoff)
    return base.select(*log.columns).unionByName(later)


def slice_changes(log: DataFrame, keys: Sequence[str], in_slice: Column, since: int) -> DataFrame:
    """Incremental extract of a slice: for every version ``v > since``, the change rows
    turning the slice's state at ``v - 1`` into its state at ``v``.

    A key's slice state only moves at its own changes, so each change row is
    compared with the key's previous change (``lag`` over a window partitioned by
    the key). A key leaving the slice yields a ``delete``.
    """
    vals = value_columns(log, keys)
    rows = log.where(F.col(CT) != "update_preimage")
    w = Window.partitionBy(*keys).orderBy(CV)
    cur = F.struct(*[F.col(c) for c in vals])
    present = (F.col(CT) != "delete") & F.coalesce(in_slice, F.lit(False))
    staged = rows.select(
        *keys,
        CV,
        TS,
        F.when(present, cur).alias("__new"),
    )
    staged = staged.withColumn("__old", F.lag("__new").over(w))
    out = staged.where(F.col(CV) > since).select(
        *keys, CV, TS, F.explode(_diff_rows(F.col("__old"), F.col("__new"), vals)).alias("__c")
    )
    return out.select(*keys, *[F.col(f"__c.{c}") for c in vals], F.col(f"__c.{CT}").alias(CT), CV, TS)


def validity(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The full history as validity periods: one row per change that sets values, from its version up to, but not including, that of the key's next change.

    ``to_version`` and ``valid_to`` are NULL while the values still hold. A delete ends a period and starts none. Copies of a change count once.
    A window holds one key's changes, at most a few per version.
    """
    changes = log.where(F.col(CT) != "update_preimage").dropDuplicates([*keys, CT, CV])
    following = Window.partitionBy(*keys).orderBy(CV, F.col(CT) != "delete")
    ended = changes.withColumn("to_version", F.lead(CV).over(following)).withColumn("valid_to", F.lead(TS).over(following))
    return ended.where(F.col(CT) != "delete").withColumnsRenamed({CV: "from_version", TS: "valid_from"}).drop(CT)
