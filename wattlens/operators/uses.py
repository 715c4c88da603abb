"""Multi-valued use lists and the allocation of floor area across them.

A building lists its uses in one text field and names up to three of them
in 'slots' with their floor areas.  Allocation gives each listed use the
area of the first slot naming it and splits the unexplained remainder of
the total area evenly over the uses no slot names.  Everything is a row-wise
array expression followed by an explode: no shuffle, and a building with
many uses costs one row per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.columns import split_uses

LIST_COLUMN = "list_of_all_property_use_types"
SLOTS = [
    (1, "largest_property_use_type", "largest_property_use_type_gfa"),
    (2, "second_largest_property_use_type", "second_largest_property_use_type_gfa"),
    (3, "third_largest_property_use_type", "third_largest_property_use_type_gfa"),
]
UNKNOWN_USE = "Unknown"


def slot_area_sum() -> Column:
    """Sum of the three slot areas, NULL as 0."""
    total = F.lit(0.0)
    for _, _, area in SLOTS:
        total = total + F.coalesce(F.col(area), F.lit(0.0))
    return total


def slot_area_of(item: Column) -> Column:
    """Area of the first slot whose label equals ``item`` (NULL area as 0);
    NULL when no slot names it."""
    out = F.lit(None).cast("double")
    for _, label, area in reversed(SLOTS):
        out = F.when(F.col(label) == item, F.coalesce(F.col(area), F.lit(0.0))).otherwise(out)
    return out


def unmatched_count(items: Column) -> Column:
    """Number of list items minus the slots whose label is in the list."""
    n = F.size(items)
    for _, label, _ in SLOTS:
        n = n - F.when(F.coalesce(F.array_contains(items, F.col(label)), F.lit(False)), 1).otherwise(0)
    return n


def with_allocation_terms(df: DataFrame, truncate: bool = True) -> DataFrame:
    """Adds ``_items`` (the split list), ``_a_u`` (slot area sum, truncated
    to its integer part when ``truncate``), ``_n`` (unmatched items) and
    ``_rest`` (remainder per unmatched item, NULL when there is none)."""
    a_u = slot_area_sum()
    if truncate:
        a_u = a_u.cast("long").cast("double")
    out = (df.withColumn("_items", split_uses(LIST_COLUMN))
           .withColumn("_a_u", a_u)
           .withColumn("_n", unmatched_count(F.col("_items"))))
    rest = F.try_divide(F.col("property_gfa_total").cast("double") - F.col("_a_u"), F.col("_n").cast("double"))
    return out.withColumn("_rest", rest)


def allocated_area(item: Column) -> Column:
    """Area allocated to a listed item, given the allocation terms."""
    return F.coalesce(slot_area_of(item), F.col("_rest"))


def allocate_uses(df: DataFrame, key: str, truncate: bool = True, unknown: bool = False) -> DataFrame:
    """(key, use, area, share) for every building and distinct listed use.

    With ``unknown`` an extra use 'Unknown' receives the remainder when no
    listed use is left unmatched (empty lists included).
    """
    terms = with_allocation_terms(df, truncate)
    uses = F.array_distinct(F.col("_items"))
    if unknown:
        uses = F.when(F.col("_n") == 0, F.array_union(uses, F.array(F.lit(UNKNOWN_USE)))).otherwise(uses)
    exploded = terms.select(key, "property_gfa_total", "_a_u", "_n", "_rest", *[c for _, c, _ in SLOTS],
                            *[a for _, _, a in SLOTS], F.explode(uses).alias("use"))
    area = allocated_area(F.col("use"))
    if unknown:
        area = F.when((F.col("_n") == 0) & (F.col("use") == UNKNOWN_USE) & slot_area_of(F.col("use")).isNull(),
                      F.col("property_gfa_total").cast("double") - F.col("_a_u")).otherwise(area)
    out = exploded.select(key, "use", area.alias("area"), "property_gfa_total")
    share = F.try_divide(F.col("area"), F.col("property_gfa_total").cast("double"))
    return out.select(key, "use", "area", share.alias("share"))


def parking_allocation(df: DataFrame) -> Column:
    """Area allocated to 'Parking' when it is listed, else 0 (needs the
    allocation terms)."""
    listed = F.coalesce(F.array_contains(F.col("_items"), F.lit("Parking")), F.lit(False))
    return F.when(listed, F.coalesce(allocated_area(F.lit("Parking")), F.lit(0.0))).otherwise(F.lit(0.0))


def slot_labels_long(df: DataFrame, key: str) -> DataFrame:
    """(key, slot, label, area) for every non-null slot label."""
    parts = ", ".join(f"{n}, {label}, cast({area} as double)" for n, label, area in SLOTS)
    long = df.select(key, F.expr(f"stack({len(SLOTS)}, {parts}) as (slot, label, area)"))
    return long.where(F.col("label").isNotNull())
