"""Data-quality operators: expectations, batch constraints, key audits and schema checks.

Rule semantics follow SQL three-valued logic: a constraint fails a row only when it
evaluates to FALSE (NULL passes), while an expectation passes a row only when it is TRUE.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchRejected(ValueError):
    """A batch broke a rule that rejects the whole batch."""


def _as_col(rule: str | Column) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def expect_warn(df: DataFrame, rules: Mapping[str, str | Column]) -> tuple[DataFrame, Observation]:
    """Keep every row; count the rows failing each rule while the data flows.

    The counts are gathered by ``observe`` during whatever action consumes the
    result, so checking costs no extra pass over the data. Read them with
    ``observation.get`` after that action.
    """
    obs = Observation("expect_warn")
    metrics = [F.count_if(~F.coalesce(_as_col(r), F.lit(False))).alias(n) for n, r in rules.items()]
    return df.observe(obs, *metrics), obs


def expect_drop(df: DataFrame, rules: Mapping[str, str | Column]) -> tuple[DataFrame, Observation]:
    """Remove rows failing any rule; the failure count per rule is observed on the way."""
    obs = Observation("expect_drop")
    passes = {n: F.coalesce(_as_col(r), F.lit(False)) for n, r in rules.items()}
    metrics = [F.count_if(~p).alias(n) for n, p in passes.items()]
    keep = F.lit(True)
    for p in passes.values():
        keep = keep & p
    return df.observe(obs, *metrics).where(keep), obs
