"""Revenue and discount expressions for order lines.

Amounts remain exact decimals until they are reported, because a distributed sum of doubles depends on
summation order. An amount is null if any of its operands is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY


def gross_revenue(price: Column, quantity: Column) -> Column:
    """Return an order line's revenue before discount."""
    return (price * quantity).cast(MONEY)


def discount_amount(price: Column, quantity: Column, discount_rate: Column) -> Column:
    """Return an order line's discount amount. ``discount_rate`` is a fraction, so 0.05 is five percent."""
    return (price * quantity * discount_rate).cast(MONEY)


def net_revenue(price: Column, quantity: Column, discount_rate: Column) -> Column:
    """Return an order line's revenue after discount, excluding tax and freight."""
    return (price * quantity * (1 - discount_rate)).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
