"""Exact money arithmetic.

Money stays in decimals end to end. Quotients are rounded half up (away from
zero) exactly, by integer division on scaled decimals, so a value never goes
through a binary double and is never rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type used for sums of line values (scale 6 holds quantity*price*percent/100 exactly).
LINE_VALUE_TYPE = "decimal(34,6)"


def dec(value: str | int) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def int_div(a: Column, b: Column) -> Column:
    """SQL ``a div b``: the quotient truncated toward zero, exact for decimals."""
    return F.call_function("div", a, b)


def line_value(prefix: str = "") -> Column:
    """Value of an order line: the stored ``line_total``, or when that is NULL
    ``quantity * unit_price * (1 - discount / 100)`` unrounded, a NULL discount
    counting as 0."""
    qty = F.col(f"{prefix}quantity").cast("decimal(12,0)")
    price = F.col(f"{prefix}unit_price")
    pct = dec(100) - F.coalesce(F.col(f"{prefix}discount"), dec("0.00"))
    computed = qty * price * pct * dec("0.01")
    return F.coalesce(F.col(f"{prefix}line_total").cast(LINE_VALUE_TYPE), computed.cast(LINE_VALUE_TYPE))


def computed_line_total() -> Column:
    """``quantity * unit_price * (1 - discount/100)`` rounded half up to cents."""
    qty = F.col("quantity").cast("decimal(12,0)")
    pct = dec(100) - F.coalesce(F.col("discount"), dec("0.00"))
    return F.round((qty * F.col("unit_price") * pct * dec("0.01")).cast(LINE_VALUE_TYPE), 2)


def round_div(num: Column, den: Column, scale: int, out_type: str | None = None) -> Column:
    """``num / den`` rounded half up to ``scale`` places, exactly; NULL when ``den``
    is 0 or either side is NULL.

    Computes ``(2*|num|*10^scale + |den|) div (2*|den|)`` and restores the sign,
    which is exact for decimal and integer operands.
    """
    num_d = num.cast("decimal(38,8)")
    den_d = den.cast("decimal(38,8)")
    scaled = F.abs(num_d) * F.lit(Decimal(2 * 10 ** scale))
    units = int_div(scaled + F.abs(den_d), F.abs(den_d) * F.lit(Decimal(2)))
    sign = (F.signum(num_d) * F.signum(den_d)).cast("bigint")
    value = (sign * units).cast("decimal(36,0)") / F.lit(Decimal(10 ** scale))
    return F.when(den_d != 0, value.cast(out_type or f"decimal(38,{scale})"))


def round_money(col: Column, out_type: str = "decimal(18,2)") -> Column:
    """Round a decimal half up to cents."""
    return F.round(col, 2).cast(out_type)
