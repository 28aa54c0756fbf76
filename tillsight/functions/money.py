"""Line values and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line values are summed as decimals with six places.  A double sum depends on
# the order rows meet in, so a total that sits on a score threshold could land
# on either side between runs; the decimal sum is exact and order-free.
MONEY_DECIMAL = "decimal(28,6)"


def line_value(sale_value: Column, qty: Column, trx_type: Column, refund_type: str = "Refund") -> Column:
    """Unit price times quantity, negated for refunds; NULL for a NULL or NaN price or NULL quantity."""
    product = sale_value * qty.cast("double")
    signed = F.when(trx_type == F.lit(refund_type), -product).otherwise(product)
    usable = sale_value.isNotNull() & ~F.isnan(sale_value) & qty.isNotNull()
    return F.when(usable, signed).cast("double")


def money(col: Column) -> Column:
    """A money amount as an exact decimal, ready for summing."""
    return col.cast(MONEY_DECIMAL)


def sum_decimals(col: Column, empty_as_zero: bool = True) -> Column:
    """Sum of an already-decimal money column, returned as a double."""
    total = F.sum(col).cast("double")
    return F.coalesce(total, F.lit(0.0)) if empty_as_zero else total
