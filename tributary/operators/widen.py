"""Column type changes that can never lose a value.

Whether a change is accepted depends on the two types alone, never on the rows at hand: what fits today may not fit tomorrow.
For refused changes a report counts the values that would be lost, so that somebody can decide on them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: For every type, the types that hold each of its values exactly.
LOSSLESS = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
    "date": {"timestamp_ntz"},
}


def is_lossless(old: str, new: str) -> bool:
    return old == new or new in LOSSLESS.get(old, ())


def _types(df: DataFrame, changes: Mapping[str, str]) -> dict[str, tuple[str, str]]:
    """Old and new type per column, under their canonical names."""
    new = T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in changes.items()))
    return {c: (df.schema[c].dataType.simpleString(), new[c].dataType.simpleString()) for c in changes}


def widen(df: DataFrame, changes: Mapping[str, str]) -> DataFrame:
    """``df`` with the accepted ones of ``changes`` (column to new type); other columns keep type and values."""
    accepted = {c: F.col(c).cast(new) for c, (old, new) in _types(df, changes).items() if is_lossless(old, new)}
    return df.withColumns(accepted)


def widening_report(df: DataFrame, changes: Mapping[str, str]) -> DataFrame:
    """Per change: ``column_name``, ``new_type``, ``accepted`` and ``lossy_rows``, the rows whose value doesn't survive the way there and back.

    All changes are counted in one scan.
    """
    rows = []
    for c, (old, new) in _types(df, changes).items():
        back = F.col(c).try_cast(new).try_cast(old)
        lost = F.count_if(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(back))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(new.upper()).alias("new_type"), F.lit(is_lossless(old, new)).alias("accepted"), lost.alias("lossy_rows")))
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
