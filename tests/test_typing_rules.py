"""Typing expressions against the plain-Python statement of the rules, on generated text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.functions import typing as T
from tests import python_rules as ref

# Hand-picked edge cases plus random strings built from the characters that matter.
EDGES = [
    "", " ", "0", "-0", "+0", "007", " 12 ", "12 ", "1.5", "1e3", "two", "2147483647", "2147483648", "-2147483649",
    "1,25", "NaN", "0.001", "0.00005", "0.00004", "1.23455", "-1.23455", ".5", "5.", "99999999999999.9999",
    "100000000000000", "1/5/2021 8:26", "01/05/2021 08:26", "13/45/2021 8:26", "2/29/2021 8:26", "2/29/2020 8:26",
    "12/31/2021 23:59", "12/31/2021 24:00", "1/1/2021 0:60", "2021-01-05 08:26:00", "2021-1-5 08:26:00",
    "2021-02-29 00:00:00", "2021-12-31 23:59:59", "2021-12-31 23:59:60", " 2021-01-05 08:26:00 ", "junk", "N/A",
    "1/5/21 8:26", "1/5/2021 8:26:00", "0/5/2021 8:26", "1/0/2021 8:26",
]


def _generated(n: int = 3000, seed: int = 11) -> list[str]:
    rnd = random.Random(seed)
    alphabet = "0123456789 -+./:,eN"
    out = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.3:
            out.append(f"{rnd.randint(0, 13)}/{rnd.randint(0, 32)}/{rnd.randint(1999, 2024)} {rnd.randint(0, 25)}:{rnd.randint(0, 61):02d}")
        elif kind < 0.5:
            out.append(
                f"{rnd.randint(1999, 2024)}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d} "
                f"{rnd.randint(0, 25):02d}:{rnd.randint(0, 61):02d}:{rnd.randint(0, 61):02d}"
            )
        elif kind < 0.7:
            out.append(f"{rnd.choice(['', '-', ' '])}{rnd.randint(0, 10**rnd.randint(1, 16))}.{rnd.randint(0, 99999)}")
        else:
            out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))))
    return out


def test_typing_matches_python_rules(spark):
    texts = EDGES + _generated()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t",
        T.parse_quantity("t").alias("q"),
        T.parse_unit_price("t").alias("p"),
        T.parse_invoice_date("t").alias("d"),
    ).collect()
    mismatches = []
    for r in got:
        want = (ref.quantity(r.t), ref.price(r.t), ref.when(r.t))
        if (r.q, r.p, r.d) != want:
            mismatches.append((r.t, (r.q, r.p, r.d), want))
    assert not mismatches, mismatches[:5]


def test_missing_to_null(spark):
    df = spark.createDataFrame([(t,) for t in ["", "NA", " NA", "na", "N/A ", "NULL", "null", "NaN", "nan", "x"]], "t string")
    out = [r.v for r in df.select(T.missing_to_null(F.col("t")).alias("v")).collect()]
    assert out == [None, None, " NA", "na", "N/A ", None, None, None, None, "x"]
