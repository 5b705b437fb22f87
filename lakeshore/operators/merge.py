"""Upserts (``MERGE``) and overlays for keyed Parquet tables.

A merge is one full outer join of the target with the source on the key:
Spark shuffles both sides once by key (or broadcasts a small source when
adaptive execution sees it is small), and each output column is a single
``when`` expression over the matched / target-only / source-only cases. A
marker column on each side tells "matched" apart from "null values"; null
keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SRC_PREFIX = "__src_"
_IN_T = "__in_target"
_IN_S = "__in_source"


def src(name: str) -> Column:
    """The source side's value of ``name`` inside merge expressions."""
    return F.col(f"{SRC_PREFIX}{name}")


def tgt(name: str) -> Column:
    """The target side's value of ``name`` inside merge expressions."""
    return F.col(name)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep per key the row greatest in ``order`` (nulls lowest).

    One struct-maximum aggregate, partially combined before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("__w"))
    return picked.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in order + rest]).select(*df.columns)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a non-null key occurs more than once."""
    all_set = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dup = df.where(all_set).groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"source has duplicate keys, for example {dup[0].asDict()}; pass order_by to pick a winner")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """``MERGE INTO target USING source ON keys``.

    * ``update``: target column -> expression (over :func:`src` / :func:`tgt`) for
      matched rows; columns not named keep their values. ``None`` means update
      every column the source has (``UPDATE SET *``).
    * ``insert``: target column -> expression for source-only rows; columns not
      named are null. ``None`` means insert every source column by name
      (``INSERT *``).
    * ``order_by``: resolves duplicate source keys (greatest wins, nulls lowest);
      without it duplicate source keys raise an error.

    Results are cast to the target's column types.
    """
    keys = list(keys)
    if order_by:
        source = latest_per_key(source, keys, list(order_by))
    else:
        assert_unique_keys(source, keys)
    target_cols = target.columns
    lower_src = {c.lower(): c for c in source.columns}
    if update is None:
        update = {c: src(lower_src[c.lower()]) for c in target_cols if c.lower() in lower_src and c not in keys}
    if insert is None:
        insert = {c: src(lower_src[c.lower()]) for c in target_cols if c.lower() in lower_src}

    s = source.select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"{SRC_PREFIX}{c}") for c in source.columns],
        F.lit(True).alias(_IN_S),
    )
    t = target.withColumn(_IN_T, F.lit(True))
    j = t.join(s, keys, "full_outer")
    matched = F.col(_IN_T).isNotNull() & F.col(_IN_S).isNotNull()
    source_only = F.col(_IN_T).isNull()
    out = []
    for c in target_cols:
        dtype = target.schema[c].dataType
        if c in keys:
            expr = F.col(c)
        else:
            on_match = update.get(c, tgt(c))
            on_insert = insert.get(c, F.lit(None))
            expr = F.when(matched, on_match).when(source_only, on_insert).otherwise(tgt(c))
        out.append(expr.cast(dtype).alias(c))
    return j.select(*out)


def overlay(target: DataFrame, increment: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Apply an increment: per column, a non-null increment value replaces the
    current one and a null keeps it; new keys are added with the increment's
    values, nulls included. Duplicate increment keys resolve by ``order_by``."""
    cols = [c for c in target.columns if c not in keys]
    return merge(
        target,
        increment.select(*target.columns),
        keys,
        update={c: F.coalesce(src(c), tgt(c)) for c in cols},
        insert={c: src(c) for c in target.columns},
        order_by=order_by,
    )
