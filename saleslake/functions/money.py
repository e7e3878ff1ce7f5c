"""Line amounts and cent rounding.

Three rounding rules exist for a line amount ``quantity * unit_price *
(1 - discount)``:

* exact and unrounded (batch Silver candidates),
* exact, rounded to cents with ties away from zero (full Silver and every
  Gold sum),
* IEEE double arithmetic, then ties-to-even on the value scaled by 100 (the
  flat sales extract).

"Exact" means decimal arithmetic on the values the doubles print as.  Spark
casts a double to a decimal through its shortest printed form, so casting
the operands to decimals gives exactly that.  Sums over exact cents do not
depend on partitioning or row order, which the reconciliation of Silver and
Gold totals needs: it compares them for equality.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Decimal types of the operands.  Their product has 38 digits, 12 of them
# decimals, so it is exact; operands with more digits raise an error.
QUANTITY_DECIMAL = DecimalType(12, 0)
PRICE_DECIMAL = DecimalType(16, 6)
RATE_DECIMAL = DecimalType(7, 6)
# Cents, wide enough for any sum of line amounts.
CENTS_DECIMAL = DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact(c: Column | str, kind: DecimalType) -> Column:
    """A number as a decimal of the given type; an error if it doesn't fit without rounding."""
    value = _col(c).try_cast(kind)
    fits = value.cast(DoubleType()) == _col(c).cast(DoubleType())
    problem = F.concat(F.lit(f"{kind.simpleString()} can't hold "), _col(c).cast("string"))
    return F.when(_col(c).isNull() | fits, value).otherwise(F.raise_error(problem).cast(kind))


def exact_line_amount(quantity: Column | str, unit_price: Column | str,
                      discount: Column | str) -> Column:
    """``quantity * unit_price * (1 - discount)`` in exact decimal.

    NULL when any operand is NULL.  An operand with more digits than its
    decimal type holds stops the job instead of being rounded.
    """
    q = _exact(quantity, QUANTITY_DECIMAL)
    p = _exact(unit_price, PRICE_DECIMAL)
    d = _exact(discount, RATE_DECIMAL)
    return q * p * (F.lit(Decimal("1")) - d)


def round_half_up_cents(amount: Column | str) -> Column:
    """Round a decimal to cents, half a cent going away from zero."""
    return F.round(_col(amount), 2).cast(CENTS_DECIMAL)


def line_total_cents(quantity: Column | str, unit_price: Column | str,
                     discount: Column | str) -> Column:
    """Exact line amount rounded half-up to cents, as a decimal."""
    return round_half_up_cents(exact_line_amount(quantity, unit_price, discount))


def as_cents(amount: Column | str) -> Column:
    """Read a stored double amount of whole cents back as an exact decimal."""
    return _col(amount).cast(CENTS_DECIMAL)


def sum_cents(amount_cents: Column | str) -> Column:
    """Exact sum of cent amounts, rounded half-up to cents, as a double.

    NULLs are skipped; the result is NULL when no value is non-NULL.
    """
    return round_half_up_cents(F.sum(_col(amount_cents))).cast(DoubleType())


def sum_amounts(amount: Column | str) -> Column:
    """Exact sum of stored double amounts (whole cents), rounded to cents."""
    return sum_cents(as_cents(amount))


def half_even_line_total(quantity: Column | str, unit_price: Column | str,
                         discount: Column | str) -> Column:
    """The flat extract's total: double arithmetic, ties to even on x * 100.

    ``x = quantity * unit_price * (1 - discount)`` is evaluated left to right
    in IEEE double, then ``rint(x * 100) / 100``.
    """
    q = _col(quantity).cast(DoubleType())
    p = _col(unit_price).cast(DoubleType())
    d = _col(discount).cast(DoubleType())
    x = (q * p) * (F.lit(1.0) - d)
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def to_double(amount: Column | str) -> Column:
    return _col(amount).cast(DoubleType())
