"""Nested records of any shape: clean field names at every depth, and flat rows of path and value."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NameCollision(ValueError):
    """Two different field names become the same once cleaned."""


#: Characters not allowed in column names, each replaced by an underscore.
FORBIDDEN = r'[: \-&"\[\].]'


def clean_type(kind: T.DataType, at: str = "") -> T.DataType:
    """The same type with clean field names in it, in structs within arrays and maps too."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(clean_type(kind.elementType, f"{at}[]"), kind.containsNull)
    if isinstance(kind, T.MapType):
        return T.MapType(clean_type(kind.keyType, at), clean_type(kind.valueType, at), kind.valueContainsNull)
    if not isinstance(kind, T.StructType):
        return kind
    names: dict[str, str] = {}
    for f in kind:
        clean = re.sub(FORBIDDEN, "_", f.name)
        if clean in names:
            raise NameCollision(f"fields {names[clean]!r} and {f.name!r} in {at or 'the record'} both become {clean!r}")
        names[clean] = f.name
    return T.StructType([T.StructField(clean, clean_type(kind[name].dataType, f"{at}.{name}"), kind[name].nullable) for clean, name in names.items()])


def clean_names(rows: DataFrame) -> DataFrame:
    """``rows`` with clean names of all columns and nested fields. Only the schema changes: values are neither parsed nor rebuilt by name."""
    kind = clean_type(rows.schema)
    return rows.select(*[F.col(f"`{old.name}`").cast(new.dataType).alias(new.name) for old, new in zip(rows.schema, kind, strict=True)])


def storable(kind: T.DataType) -> T.DataType | None:
    """A type that files can hold: values of mixed types become their JSON text, fields that never held anything text, and objects without fields go."""
    if isinstance(kind, T.ArrayType):
        inner = storable(kind.elementType)
        return T.ArrayType(inner if inner is not None else T.StringType())
    if isinstance(kind, T.StructType):
        fields = [T.StructField(f.name, inner) for f in kind if (inner := storable(f.dataType)) is not None]
        return T.StructType(fields) if fields else None
    return T.StringType() if isinstance(kind, (T.NullType, T.VariantType)) else kind


def type_of(shape: str) -> T.DataType:
    """The Spark type for what ``schema_of_variant_agg`` says."""
    return T._parse_datatype_string(re.sub(r"\bOBJECT<", "STRUCT<", shape))


def depth(kind: T.DataType) -> int:
    """How many levels of objects and lists a type has."""
    if isinstance(kind, T.ArrayType):
        return 1 + depth(kind.elementType)
    if isinstance(kind, T.StructType):
        return 1 + max((depth(f.dataType) for f in kind), default=0)
    return 8 if isinstance(kind, T.VariantType) else 0  # of mixed types, which can be nested again


_LEVEL = """
SELECT <keys>, CASE WHEN e.pos IS NULL THEN path
                    WHEN e.key IS NULL THEN concat(path, '[', e.pos, ']')
                    ELSE concat(path, if(path = '', '', '.'), regexp_replace(e.key, :forbidden, '_')) END AS path,
       CASE WHEN e.pos IS NULL THEN opened.value ELSE e.value END AS value
FROM {rows} AS opened, LATERAL variant_explode_outer(opened.value) AS e
WHERE e.pos IS NOT NULL OR NOT schema_of_variant(opened.value) RLIKE '^(OBJECT|ARRAY)<'
"""


def flattened(rows: DataFrame, keys: Sequence[str], record: str, levels: int) -> DataFrame:
    """One row for each value in the VARIANT column ``record`` that is neither object nor list: ``keys``, ``path`` and the VARIANT ``value``.

    Field names in a path are joined by dots and cleaned, places in lists are written ``[0]``. ``levels`` is at least the records' :func:`depth`. All
    levels are opened within one pass over the rows, without a shuffle.
    """
    level = _LEVEL.replace("<keys>", ", ".join(f"opened.`{k}`" for k in keys))
    found = rows.select(*keys, F.lit("").alias("path"), F.col(record).alias("value"))
    for _ in range(levels):
        found = rows.sparkSession.sql(level, args={"forbidden": FORBIDDEN}, rows=found)
    return found
