"""Monitor metrics that users define as SQL formulas.

An :class:`Aggregate` summarises columns of a table, a :class:`Derived` metric is computed from other metrics, and a :class:`Drift` compares a metric with its value
in a baseline. Definitions may come in any order. All aggregates of all columns are computed in one pass over the rows; what is derived from them works on the small result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names in a formula; quoted text and names of functions are passed over.
_NAME = re.compile(r"'(?:[^'\\]|\\.)*'|`[^`]*`|\b[A-Za-z_]\w*+(?!\s*\()")


@dataclass(frozen=True)
class Aggregate:
    """``formula`` is an aggregate expression in which ``{column}`` stands for each of ``columns`` in turn."""

    name: str
    formula: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Derived:
    """``formula`` uses other metrics by name; there is a value for each column that all of them have."""

    name: str
    formula: str


@dataclass(frozen=True)
class Drift:
    """``formula`` compares the metric ``of``, as ``current`` and ``baseline``. A change whose size exceeds ``limit`` is an alert."""

    name: str
    of: str
    formula: str
    limit: float | None = None


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _renamed(formula: str, names: dict[str, str]) -> str:
    return _NAME.sub(lambda found: names.get(found[0], found[0]), formula)


def _in_order(metrics: Iterable[Aggregate | Derived]) -> list[tuple[Derived, list[str]]]:
    """Derived metrics so that each comes after those it uses, with the columns it has values for."""
    metrics = list(metrics)
    names = [m.name for m in metrics]
    if len(set(names)) < len(names):
        raise ValueError(f"metrics share a name: {sorted({n for n in names if names.count(n) > 1})}")
    columns = {m.name: list(m.columns) for m in metrics if isinstance(m, Aggregate)}
    waiting, found = [m for m in metrics if isinstance(m, Derived)], []
    while waiting:
        uses = {m.name: [n for n in dict.fromkeys(_NAME.findall(m.formula)) if n in names] for m in waiting}
        ready = [m for m in waiting if uses[m.name] and all(n in columns for n in uses[m.name])]
        if not ready:
            raise ValueError(f"metrics that use no other metric, or each other: {[m.name for m in waiting]}")
        for m in ready:
            first, *others = (columns[n] for n in uses[m.name])
            columns[m.name] = [c for c in first if all(c in other for other in others)]
            found.append((m, columns[m.name]))
        waiting = [m for m in waiting if m not in ready]
    return found


def measured(rows: DataFrame, keys: Sequence[str], metrics: Iterable[Aggregate | Derived]) -> DataFrame:
    """One row per group of ``keys``, column and metric: the keys, ``column_name``, ``metric`` and ``value`` (a double)."""
    metrics = list(metrics)
    derived = _in_order(metrics)
    place = lambda metric, column: f"{metric}:{column}"
    held = [(m.name, c) for m in metrics if isinstance(m, Aggregate) for c in m.columns]
    formulas = {(m.name, c): m.formula.replace("{column}", _quoted(c)) for m in metrics if isinstance(m, Aggregate) for c in m.columns}
    wide = rows.groupBy(*keys).agg(*[F.expr(formulas[x]).cast("double").alias(place(*x)) for x in held])
    names = [m.name for m in metrics]
    for metric, columns in derived:
        wide = wide.withColumns({place(metric.name, c): F.expr(_renamed(metric.formula, {n: _quoted(place(n, c)) for n in names})).cast("double") for c in columns})
        held += [(metric.name, c) for c in columns]
    values = [F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric"), F.col(_quoted(place(m, c))).alias("value")) for m, c in held]
    return wide.select(*keys, F.explode(F.array(*values)).alias("found")).select(*keys, "found.*")


def drifted(values: DataFrame, baseline: DataFrame, drifts: Iterable[Drift]) -> DataFrame:
    """Changes of ``values`` against ``baseline``, both from :func:`measured`: the keys, ``column_name``, ``metric`` (the drift's name), ``current_value``, ``baseline_value``, ``change`` and ``alert``.

    ``baseline`` has one value per column and metric. A change that is NULL raises no alert.
    """
    base = baseline.select("column_name", "metric", F.col("value").alias("baseline_value"))
    both = values.withColumnRenamed("value", "current_value").join(base, ["column_name", "metric"])
    found = []
    for d in drifts:
        change = F.expr(_renamed(d.formula, {"current": "current_value", "baseline": "baseline_value"})).cast("double")
        alert = F.coalesce(F.abs(change) > d.limit, F.lit(False)) if d.limit is not None else F.lit(False)
        found.append(F.when(F.col("metric") == d.of, F.struct(F.lit(d.name).alias("metric"), change.alias("change"), alert.alias("alert"))))
    changes = both.select("*", F.explode(F.array(*found)).alias("found")).where("found IS NOT NULL")
    keys = [c for c in values.columns if c not in ("column_name", "metric", "value")]
    return changes.select(*keys, "column_name", "found.metric", "current_value", "baseline_value", "found.change", "found.alert")
