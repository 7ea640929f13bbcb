"""Masks by tag and write guards as plain DataFrame functions.

- Tags live in the column metadata of the schema (``{"tags": [...]}``), so a mask
  driven by a tag follows the column wherever the schema goes.
- Constraints and schema checks run before a write and reject the whole batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Reader:
    """Who is reading: a name and the groups the reader belongs to."""

    name: str
    groups: frozenset[str] = field(default_factory=frozenset)

    def is_member(self, group: str) -> Column:
        return F.lit(group in self.groups)


def tag_columns(df: DataFrame, tags: Mapping[str, Sequence[str]]) -> DataFrame:
    """Attach tags to columns as schema metadata."""
    for col, ts in tags.items():
        meta = dict(df.schema[col].metadata)
        meta["tags"] = sorted(set(meta.get("tags", [])) | set(ts))
        df = df.withMetadata(col, meta)
    return df


def tagged(df: DataFrame, tag: str) -> list[str]:
    return [f.name for f in df.schema.fields if tag in f.metadata.get("tags", [])]


def mask_tagged(df: DataFrame, tag: str, reader: Reader, group: str) -> DataFrame:
    """Every column carrying ``tag`` hashed (MD5 of its text; timestamps as
    ``yyyy-MM-dd HH:mm:ss``) unless the reader is in ``group``."""
    cols = set(tagged(df, tag))

    def text(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return c.cast("string")

    out = []
    for f in df.schema.fields:
        if f.name in cols:
            t = text(f)
            out.append(F.when(reader.is_member(group), t).otherwise(F.md5(t)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


class ConstraintViolation(ValueError):
    """A batch broke a declared constraint and was not written."""


def check_constraints(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: rows on which it is false (NULL passes), and whether the whole
    batch passes every rule. All rules are counted in one aggregate."""
    wide = df.agg(*[F.count_if(~F.coalesce(expr, F.lit(True))).alias(name) for name, expr in rules.items()])
    rows = [F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in rules]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    # The per-rule table has one row per rule; the verdict spans those few rows.
    ok = F.max(F.col("violations")).over(Window.partitionBy(F.lit(0))) == 0
    return long.withColumn("batch_accepted", ok)


def schema_problems(batch: T.StructType, declared: T.StructType) -> list[tuple[str, str]]:
    """Mismatches that block a write: ``extra``, ``case``, ``type`` and ``missing``."""
    exact = {f.name: f for f in declared.fields}
    folded = {f.name.lower(): f for f in declared.fields}
    seen = set()
    problems = []
    for f in batch.fields:
        if f.name in exact:
            seen.add(f.name)
            if exact[f.name].dataType != f.dataType:
                problems.append((f.name, "type"))
        elif f.name.lower() in folded:
            seen.add(folded[f.name.lower()].name)
            problems.append((f.name, "case"))
        else:
            problems.append((f.name, "extra"))
    problems += [(f.name, "missing") for f in declared.fields if f.name not in seen]
    return problems
