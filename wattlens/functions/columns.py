"""Column expressions shared by the jobs.

All are built-in Spark SQL expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import ast
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIFAMILY = "Multifamily"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, the pandas/NumPy rule.

    Scaling then ``rint`` matches NumPy's ``round`` bit for bit; Spark's
    ``bround`` works on the exact decimal expansion and differs on values
    such as 8.345.
    """
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


#: Number of values that ``md5_rank_hash`` can take.
RANK_HASHES = 16**15


def md5_rank_hash(seed_text: str | Column, key: str | Column) -> Column:
    """First 15 hex digits of md5('<seed>:<key>') read as a non-negative long.

    The same integer is obtained in any SQL engine with md5, so splits made
    with it are reproducible and independent of partitioning.
    """
    seed_col = F.lit(seed_text) if isinstance(seed_text, str) else seed_text
    text = F.concat(seed_col.cast("string"), F.lit(":"), col_(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or an operand is NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def audit_ratio(num: str | Column, den: str | Column) -> Column:
    """Ratio for consistency audits: 0/0 is 1, non-zero over 0 is +/-infinity."""
    n = col_(num).cast("double")
    d = col_(den).cast("double")
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when((d == 0) & (n == 0), F.lit(1.0))
            .when(d == 0, F.when(n > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
            .otherwise(n / d))


def finite_or_null(c: str | Column) -> Column:
    """NULL for an infinite value."""
    x = col_(c)
    return F.when(x.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(x)


def safe_ln(c: str | Column) -> Column:
    """Natural log, NULL when the argument is NULL, zero or negative."""
    x = col_(c).cast("double")
    return F.when(x > 0, F.log(x))


def contains_multifamily(c: str | Column) -> Column:
    """True when the text contains 'Multifamily' (case-sensitive); NULL-safe false."""
    return F.coalesce(col_(c).contains(MULTIFAMILY), F.lit(False))


def is_residential(btype: str | Column = "building_type",
                   ptype: str | Column = "primary_property_type") -> Column:
    """Residential when either type contains 'Multifamily'."""
    return contains_multifamily(btype) | contains_multifamily(ptype)


def family_label(btype: str | Column = "building_type",
                 ptype: str | Column = "primary_property_type") -> Column:
    """'residential' or 'business' from the two type columns."""
    return F.when(is_residential(btype, ptype), F.lit("residential")).otherwise(F.lit("business"))


def residential_label(c: str | Column) -> Column:
    """'Residential' if the text contains 'Multifamily', else 'NonResidential'."""
    return F.when(contains_multifamily(c), F.lit("Residential")).otherwise(F.lit("NonResidential"))


def abstract_btype(c: str | Column = "building_type") -> Column:
    """Coarse building type: Multifamily, NonResidential or School."""
    x = col_(c)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x.contains(MULTIFAMILY), F.lit("Multifamily"))
            .when(F.lower(x).contains("nonresidential"), F.lit("NonResidential"))
            .otherwise(F.lit("School")))


def repair_neighborhood(c: str | Column = "neighborhood") -> Column:
    """Upper-case a neighbourhood name; any name containing DELRIDGE becomes DELRIDGE."""
    up = F.upper(col_(c))
    return F.when(up.contains("DELRIDGE"), F.lit("DELRIDGE")).otherwise(up)


def is_compliant(c: str | Column = "compliance_status") -> Column:
    """compliance_status is exactly 'Compliant'; NULL is false."""
    return col_(c).eqNullSafe(F.lit("Compliant"))


# Use lists separate items by ", " except inside parentheses.
USE_LIST_SEPARATOR = r", (?![^()]*\))"


def split_uses(c: str | Column = "list_of_all_property_use_types") -> Column:
    """Items of a use list in order; a NULL list gives an empty array."""
    x = col_(c)
    return F.when(x.isNull(), F.array().cast("array<string>")).otherwise(F.split(x, USE_LIST_SEPARATOR))


def value_as_text(c: str | Column) -> Column:
    """A value as text; doubles in their shortest exact decimal form."""
    return col_(c).cast("string")


FORMULA_NAMES = "xyzabcdefghijklmnopqrstuvw"
OPERATIONS = {ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul, ast.Div: F.try_divide}


def formula_column(text: str, columns: Sequence[str]) -> Column:
    """The value of a formula of numbers, + - * / and parentheses over
    ``columns``, which it calls x, y, z, a, b and so on in their order; NULL
    where it divides by 0."""
    named = dict(zip(FORMULA_NAMES, columns))

    def build(node: ast.expr) -> Column:
        match node:
            case ast.Constant(value=int() | float()):
                return F.lit(float(node.value))
            case ast.Name() if node.id in named:
                return F.col(named[node.id]).cast("double")
            case ast.UnaryOp(op=ast.USub()):
                return -build(node.operand)
            case ast.BinOp() if type(node.op) in OPERATIONS:
                return OPERATIONS[type(node.op)](build(node.left), build(node.right))
        raise ValueError(f"not a formula over {', '.join(named)}: {text!r}")

    return build(ast.parse(text.strip(), mode="eval").body)
