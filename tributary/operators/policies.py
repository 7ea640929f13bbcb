"""Access policies stored as SQL functions.

A :class:`RowRule` or :class:`MaskRule` is defined once in the session under its name. Every view and report then calls it by that name, with the reader's groups as a bound
parameter, so a change to a rule holds for all of them, and SQL users can call the same functions. Spark expands them into plain expressions: filters still reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """Which rows a reader sees: ``condition`` over ``columns`` (name to SQL type) and ``groups``, the reader's groups. NULL hides the row."""

    name: str
    columns: Mapping[str, str]
    condition: str


@dataclass(frozen=True)
class MaskRule:
    """What readers for whom ``applies`` (over ``groups``) holds see in place of ``value``, a text. NULL stays NULL."""

    name: str
    applies: str
    replacement: str


@dataclass(frozen=True)
class Policy:
    """The rules of one table: at most one for its rows, and masks by column."""

    rows: RowRule | None = None
    masks: Mapping[str, MaskRule] | None = None

    def rules(self) -> list[RowRule | MaskRule]:
        return [*([self.rows] if self.rows else []), *dict.fromkeys((self.masks or {}).values())]


def define(spark: SparkSession, rules: Iterable[RowRule | MaskRule]) -> None:
    """Store each rule as a function: a row rule as ``name(columns..., groups)``, a mask as ``name(value, groups)`` and ``name_applies(groups)``."""
    create = "CREATE OR REPLACE TEMPORARY FUNCTION"
    for rule in rules:
        if isinstance(rule, RowRule):
            inputs = ", ".join(f"`{c}` {kind}" for c, kind in rule.columns.items())
            spark.sql(f"{create} {rule.name}({inputs}, `groups` ARRAY<STRING>) RETURNS BOOLEAN RETURN {rule.condition}")
        else:
            spark.sql(f"{create} {rule.name}_applies(`groups` ARRAY<STRING>) RETURNS BOOLEAN RETURN coalesce({rule.applies}, true)")
            shown = f"CASE WHEN value IS NULL OR NOT {rule.name}_applies(`groups`) THEN value ELSE {rule.replacement} END"
            spark.sql(f"{create} {rule.name}(value STRING, `groups` ARRAY<STRING>) RETURNS STRING RETURN {shown}")


def _groups(groups: Sequence[str]) -> Column:
    return F.array(*map(F.lit, groups)).cast("array<string>")


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def visible_rows(table: DataFrame, policy: Policy, groups: Sequence[str]) -> DataFrame:
    """The rows of ``table`` that a reader in ``groups`` gets, with all values as stored."""
    rule = policy.rows
    return table.where(F.call_function(rule.name, *map(_column, rule.columns), _groups(groups))) if rule else table


def view_for(table: DataFrame, policy: Policy, groups: Sequence[str]) -> DataFrame:
    """``table`` as a reader in ``groups`` sees it. Masked columns are texts for every reader, so that the view's schema doesn't depend on who reads."""
    masks = policy.masks or {}
    shown = [F.call_function(masks[c].name, _column(c).cast("string"), _groups(groups)).alias(c) if c in masks else _column(c) for c in table.columns]
    return visible_rows(table, policy, groups).select(*shown)


def access_review(table: DataFrame, policy: Policy, readers: Mapping[str, Sequence[str]]) -> DataFrame:
    """How much of each column each of ``readers`` (name to groups) sees: ``reader``, ``column_name``, ``rows_visible``, and of these rows the ``clear``, ``masked`` and ``empty`` values.

    One pass over the table counts for all readers; only a row of counts per task is shuffled. An empty table gives zeros.
    """
    masks = policy.masks or {}
    sees = {r: F.call_function(policy.rows.name, *map(_column, policy.rows.columns), _groups(g)) if policy.rows else F.lit(True) for r, g in readers.items()}
    place = {r: f"r{i}" for i, r in enumerate(readers)}
    totals = [F.count_if(sees[r]).alias(place[r]) for r in readers]
    totals += [F.count_if(sees[r] & _column(c).isNotNull()).alias(f"{place[r]}_{i}") for r in readers for i, c in enumerate(table.columns)]
    hidden = {(r, c): F.call_function(f"{masks[c].name}_applies", _groups(g)) for r, g in readers.items() for c in masks}
    flags = {key: f"m{i}" for i, key in enumerate(hidden)}
    counts = table.agg(*totals).select("*", *[hidden[key].alias(name) for key, name in flags.items()])
    found = []
    for reader in readers:
        for i, c in enumerate(table.columns):
            rows, filled = F.col(place[reader]), F.col(f"{place[reader]}_{i}")
            replaced = F.col(flags[reader, c]) if c in masks else F.lit(False)
            none = F.lit(0).cast("bigint")
            found.append(
                F.struct(
                    F.lit(reader).alias("reader"), F.lit(c).alias("column_name"), rows.alias("rows_visible"),
                    F.when(replaced, none).otherwise(filled).alias("clear"), F.when(replaced, filled).otherwise(none).alias("masked"), (rows - filled).alias("empty"),
                )
            )
    return counts.select(F.inline(F.array(*found)))
