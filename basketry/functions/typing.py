"""Typing rules for raw purchase text, as Column expressions.

Every rule is a built-in expression, so it stays inside whole-stage codegen
and is pushed through projections by Catalyst.  A value that does not match
its declared form becomes null instead of failing the job; callers that must
reject such rows compare the typed value with the raw text (see
``operators.cleaning``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schemas import MISSING_TOKENS, PRICE_TYPE

# Declared forms of the raw text, as Java regular expressions.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
MDY_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null for the CSV reader's missing-value tokens ('' NA N/A NULL null NaN nan).

    The comparison is exact: untrimmed and case-sensitive.
    """
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def parse_quantity(c: Column | str) -> Column:
    """Trimmed text as a signed whole number (int), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def parse_unit_price(c: Column | str) -> Column:
    """Trimmed text of the form [-]digits[.digits] as decimal(18,4), half up, else null.

    '', 'NaN' and '1,25' give null, so a blank price can never pass a
    ``> 0`` test (NaN compares greater than every number in Spark).
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(PRICE_TYPE))


def parse_mdy_time(c: Column | str) -> Column:
    """Trimmed text read as M/d/yyyy H:mm (zone-less), else null.

    The text is rewritten to ISO order with one regex replacement and cast;
    the cast rejects impossible dates and times (13/45/2021, 2/30, 24:00).
    """
    t = F.trim(_col(c))
    iso = F.regexp_replace(t, MDY_TIME, "$3-$1-$2 $4:$5:00")
    return F.when(t.rlike(MDY_TIME), iso.try_cast("timestamp_ntz"))


def parse_iso_time(c: Column | str) -> Column:
    """Trimmed text read as yyyy-MM-dd HH:mm:ss (zone-less), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_TIME), t.try_cast("timestamp_ntz"))


def parse_invoice_date(c: Column | str) -> Column:
    """Invoice time from either declared format, else null."""
    return F.coalesce(parse_mdy_time(c), parse_iso_time(c))


def invoice_date_format(c: Column | str) -> Column:
    """'mdy' or 'iso' for the declared format that reads the text, else null."""
    return (
        F.when(parse_mdy_time(c).isNotNull(), F.lit("mdy"))
        .when(parse_iso_time(c).isNotNull(), F.lit("iso"))
    )


def has_customer(c: Column | str) -> Column:
    """A customer id is present when neither null nor '' (untrimmed: ' ' passes)."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)


def is_valid_purchase(customer_id: Column | str, quantity: Column | str, unit_price: Column | str) -> Column:
    """A purchase line counts as spend: a customer, quantity > 0 and price > 0.

    Null (an untyped quantity or price) filters like false.  The plain
    conjunction lets Catalyst push ``IsNotNull(customer_id)`` into the scan.
    """
    return has_customer(customer_id) & (_col(quantity) > 0) & (_col(unit_price) > 0)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price, exact: int x decimal(18,4) is decimal(29,4)."""
    return _col(quantity) * _col(unit_price)
