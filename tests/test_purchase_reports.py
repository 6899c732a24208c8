"""Purchase and metric reports against their plain-SQL statements at sf0.01."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from basketry.operators import purchases


def test_largest_negative_quantity_is_a_return(spark):
    lines = spark.createDataFrame([("7", "-2147483648", "1.5")], "customer_id string, quantity string, unit_price string")
    assert purchases.returns_by_customer(lines).first()["returned_amount"] == 2147483648 * 3 / 2
