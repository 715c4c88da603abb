"""Row classes: stored match specs and rule trees compiled to Column
predicates, id-set algebra, and segmentations.

A spec is compiled once on the driver into an ordinary boolean Column, so
Catalyst sees a plain filter (pushed to the scan where possible) instead of
an interpreter running per row.  Many specs are evaluated in one scan: each
row gets the array of spec names it satisfies, which is then exploded.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _equals(column: str, value) -> Column:
    c = F.col(column)
    if value is None:
        return F.lit(False)
    if isinstance(value, bool):
        return F.coalesce(c.try_cast("boolean") == F.lit(value), F.lit(False))
    if isinstance(value, (int, float)):
        return F.coalesce(c.try_cast("double") == F.lit(float(value)), F.lit(False))
    return F.coalesce(c.cast("string") == F.lit(str(value)), F.lit(False))


def match_predicate(spec) -> Column:
    """Predicate of a match spec: an object of column equalities (all must
    hold; empty matches every row) or a list of such objects (any may hold;
    empty matches none).  A NULL cell never equals a value."""
    if isinstance(spec, str):
        spec = json.loads(spec)
    if isinstance(spec, dict):
        pred = F.lit(True)
        for column, value in spec.items():
            pred = pred & _equals(column, value)
        return pred
    if isinstance(spec, list):
        pred = F.lit(False)
        for item in spec:
            pred = pred | match_predicate(item)
        return pred
    raise ValueError(f"not a match spec: {spec!r}")


def rule_predicate(node) -> Column:
    """Predicate of a rule tree of 'and' / 'or' lists, 'not' nodes and
    {label, value, assert} leaves ('equals' exact, 'contains' a regular
    expression found anywhere).  A NULL cell makes a leaf false."""
    if isinstance(node, str):
        node = json.loads(node)
    if "and" in node:
        pred = F.lit(True)
        for child in node["and"]:
            pred = pred & rule_predicate(child)
        return pred
    if "or" in node:
        pred = F.lit(False)
        for child in node["or"]:
            pred = pred | rule_predicate(child)
        return pred
    if "not" in node:
        return ~rule_predicate(node["not"])
    label, value, kind = node["label"], node["value"], node.get("assert", "equals")
    c = F.col(label).cast("string")
    if kind == "equals":
        return _equals(label, value)
    if kind == "contains":
        return F.coalesce(c.rlike(str(value)), F.lit(False))
    raise ValueError(f"unknown assertion {kind!r}")


def rows_matching_specs(df: DataFrame, specs: Sequence[tuple[str, Column]], key: str,
                        name_col: str = "spec_name") -> DataFrame:
    """(spec name, key) for every row and spec whose predicate holds, in one scan."""
    if not specs:
        return df.sparkSession.createDataFrame([], f"{name_col} string, {key} bigint")
    hits = F.array(*[F.when(pred, F.lit(name)) for name, pred in specs])
    return (df.select(key, F.explode(F.filter(hits, lambda x: x.isNotNull())).alias(name_col))
            .select(name_col, key))


def id_set_algebra(a_ids: DataFrame, b_ids: DataFrame, key: str) -> DataFrame:
    """Union of two id sets with membership flags and the region of each id:
    'both' (intersection), 'a_only' and 'b_only' (the two differences)."""
    a = a_ids.select(key).distinct().withColumn("in_a", F.lit(True))
    b = b_ids.select(key).distinct().withColumn("in_b", F.lit(True))
    both = a.join(b, key, "full_outer")
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    in_b = F.coalesce(F.col("in_b"), F.lit(False))
    op = F.when(in_a & in_b, F.lit("both")).when(in_a, F.lit("a_only")).otherwise(F.lit("b_only"))
    return both.select(key, in_a.alias("in_a"), in_b.alias("in_b"), op.alias("op"))
