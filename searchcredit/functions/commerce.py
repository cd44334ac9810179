"""Column expressions over event lists and product lists.

A product list is comma-separated ``Category;Name;Qty;Revenue;Events``
pieces. Every comma splits, so an amount written ``1,299.00`` becomes two
pieces. Quantity never multiplies the amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.schema import MONEY_TYPE, PURCHASE_EVENT

# A decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Surrounding white space removed before a field is read as a number.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_tokens(event_list) -> Column:
    """Exact, untrimmed comma-separated tokens; a missing list gives ['']."""
    return F.split(F.coalesce(_col(event_list), F.lit("")), ",")


def has_event(event_list, code: str = PURCHASE_EVENT) -> Column:
    """True when the event list holds the exact token ``code`` ('2, 1' holds ' 1', not '1')."""
    return F.array_contains(event_tokens(event_list), code)


def product_pieces(product_list) -> Column:
    """Product pieces of the list; a missing list gives ['']."""
    return F.split(F.coalesce(_col(product_list), F.lit("")), ",")


def piece_field(piece, index: int) -> Column:
    """Field ``index`` (0-based) of a product piece split at ';', null when absent."""
    return F.get(F.split(_col(piece), ";"), index)


def parse_amount(text) -> Column:
    """Trimmed text read as an exact decimal, null when it is not a decimal number."""
    trimmed = F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, "")
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(MONEY_TYPE))


def piece_amount(piece) -> Column:
    """Revenue of one product piece: its fourth field as a number, else 0."""
    return F.coalesce(parse_amount(piece_field(piece, 3)), F.lit(0).cast(MONEY_TYPE))


def hit_revenue(product_list) -> Column:
    """Exact sum of the revenue fields of every piece in the product list."""
    zero = F.lit(0).cast(MONEY_TYPE)
    return F.aggregate(
        product_pieces(product_list),
        zero,
        lambda acc, piece: (acc + piece_amount(piece)).cast(MONEY_TYPE),
    )


def signed_revenue(product_list, sign: int) -> Column:
    """Sum of the positive (sign=1) or the magnitude of negative (sign=-1) piece amounts."""
    zero = F.lit(0).cast(MONEY_TYPE)

    def step(acc, piece):
        amount = piece_amount(piece)
        keep = amount > 0 if sign > 0 else amount < 0
        return (acc + F.when(keep, F.abs(amount)).otherwise(zero)).cast(MONEY_TYPE)

    return F.aggregate(product_pieces(product_list), zero, step)
