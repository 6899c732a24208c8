"""Column expressions shared by the operators."""

from basketry.functions.text import clean_words, normal_customer_id, tokens
from basketry.functions.typing import (
    has_customer,
    invoice_date_format,
    is_valid_purchase,
    line_amount,
    missing_to_null,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
)

__all__ = [
    "clean_words",
    "normal_customer_id",
    "tokens",
    "has_customer",
    "invoice_date_format",
    "is_valid_purchase",
    "line_amount",
    "missing_to_null",
    "parse_invoice_date",
    "parse_quantity",
    "parse_unit_price",
]
