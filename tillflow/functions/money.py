"""Monetary functions that take and return amounts as doubles but aggregate them in whole cents.

Cents use a high-precision decimal type, so sums are exact, independent of partitioning and batching, and can hold
ten billion maximum-size amounts without overflow. NaN and infinite values are treated as null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.columns import ColumnOrName, as_column

_CENTS_TYPE = "decimal(28,0)"
# Amounts of this magnitude or greater overflow the cents type.
_OVERFLOW_THRESHOLD = 1e26


def finite(amount: ColumnOrName) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return F.when(exceeds(amount, -math.inf), as_column(amount))


def exceeds(amount: ColumnOrName, threshold: float) -> Column:
    """Check whether the amount is finite and above `threshold`. A plain comparison would match NaN and infinity."""
    amount = as_column(amount)
    return (amount > threshold) & (amount < math.inf)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert the amount to whole cents, rounding half away from zero. Magnitudes of 10^26 or more raise an error."""
    amount = as_column(amount)
    overflow_error = F.raise_error(
        F.concat(F.lit("too large to count in cents: "), amount)
    )
    decimal_amount = F.when(_is_too_large(amount), overflow_error).otherwise(
        amount.try_cast("decimal(28,2)")
    )
    return _round_cents(amount * 100, decimal_amount)


def split_amount(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split the amount into cents and overflow columns: (cents, null) if it fits the cents type, else (0, amount)."""
    amount = as_column(amount)
    decimal_amount = F.when(_is_too_large(amount), 0).otherwise(
        amount.try_cast("decimal(28,2)")
    )
    return _round_cents(amount * 100, decimal_amount), F.when(
        _is_too_large(amount), amount
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert whole cents to an amount of type double."""
    return as_column(cents).cast("double") / 100


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the amounts, each rounded to cents.

    Amounts that overflow the cents type are summed as doubles, so they are not dropped and do not raise an error.
    """
    cents, overflow = split_amount(amount)
    return from_cents(F.sum(cents)) + F.coalesce(F.sum(overflow), F.lit(0.0))


def line_total(unit_price: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Multiply price by quantity using decimal arithmetic, then round to cents."""
    unit_price, quantity = as_column(unit_price), as_column(quantity)
    # No single decimal type can represent every double, so use the largest scale that fits the price.
    products = [
        unit_price.try_cast(f"decimal(27,{scale})") * quantity for scale in (26, 17, 7)
    ]
    exact = F.coalesce(*(product.try_cast("decimal(28,2)") for product in products))
    return F.coalesce(
        from_cents(_round_cents(unit_price * quantity * 100, exact)),
        finite(unit_price * quantity),
    )


def _is_too_large(amount: Column) -> Column:
    return (F.abs(amount) >= _OVERFLOW_THRESHOLD) & (F.abs(amount) < math.inf)


def _round_cents(cents: Column, decimal_amount: Column) -> Column:
    """Round `cents`, falling back to the slower `decimal_amount` only where floating-point error could matter."""
    rounded = F.rint(cents)
    is_safe = (F.abs(cents - rounded) < 0.49) & (F.abs(cents) < 1e13)
    return F.when(is_safe, rounded.cast("bigint").cast(_CENTS_TYPE)).otherwise(
        (decimal_amount * 100).cast(_CENTS_TYPE)
    )
