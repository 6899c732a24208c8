"""Plain-Python statement of the landing rules, used as the brute-force check of the Spark jobs."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
FIELDS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]


def glob_re(glob: str) -> re.Pattern:
    out = "".join("[^/]*" if c == "*" else "[^/]" if c == "?" else re.escape(c) for c in glob)
    return re.compile("^" + out + "$")


def files(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def decode(body: bytes) -> str:
    return body.decode("utf-8", errors="ignore").replace("�", "")


def latest(rows: list[dict], glob: str = "incoming/user_purchase_*.csv") -> list[dict]:
    pat = glob_re(glob)
    best: dict[str, dict] = {}
    for r in rows:
        if pat.match(r["file_key"]) and (r["file_key"] not in best or r["landed_at"] > best[r["file_key"]]["landed_at"]):
            best[r["file_key"]] = r
    return list(best.values())


def records(text: str):
    """(row_no, fields) for each data row of a decoded body, or None when the header is not the declared one."""
    first, _, rest = text.partition("\n")
    if first.rstrip("\r").removeprefix("﻿") != HEADER:
        return None
    out = []
    n = 0
    for rec in csv.reader(io.StringIO(rest, newline="")):
        if not rec or (len(rec) == 1 and rec[0] != "" and rec[0].strip(" \t") == ""):
            continue
        n += 1
        out.append((n, rec))
    return out


def scan(rows: list[dict]) -> list[tuple]:
    out = []
    for f in latest(rows):
        recs = records(decode(f["body"]))
        for n, rec in recs or []:
            vals = [(rec[i] if i < len(rec) else None) for i in range(8)]
            vals = [None if v == "" else v for v in vals]
            out.append((f["file_key"], n, *vals))
    return out


# --- loader rules ------------------------------------------------------------------

import datetime as _dt
from decimal import ROUND_HALF_UP, Decimal

TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan"}
WIDTHS = {"invoice_no": 10, "stock_code": 20, "description": 70, "customer_id": 10, "country": 30}


def quantity(v):
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def price(v):
    t = v.strip(" ")
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        d = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        if abs(d) < Decimal(10) ** 14:
            return d
    return None


def when(v):
    t = v.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", t)
    parts = None
    if m:
        mo, d, y, h, mi = map(int, m.groups())
        parts = (y, mo, d, h, mi, 0)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", t)
    if m:
        parts = tuple(map(int, m.groups()))
    if parts is None:
        return None
    try:
        return _dt.datetime(*parts)
    except ValueError:
        return None


def check(rec, fill=True, integer_ids=False):
    """(typed tuple or None, reason) for one parsed record."""
    vals = [(rec[i] if i < len(rec) else None) for i in range(8)]
    vals = [None if (v is None or v in TOKENS) else v for v in vals]
    f = dict(zip(FIELDS, vals))
    reason = None
    if len(rec) > 8:
        reason = "fields"
    elif f["quantity"] is not None and quantity(f["quantity"]) is None:
        reason = "quantity"
    elif f["unit_price"] is not None and price(f["unit_price"]) is None:
        reason = "unit_price"
    elif f["invoice_date"] is not None and when(f["invoice_date"]) is None:
        reason = "invoice_date"
    else:
        for c, w in WIDTHS.items():
            if f[c] is not None and len(f[c]) > w:
                reason = "width:" + c
                break
    cid = f["customer_id"]
    if integer_ids:
        if cid is not None:
            t = cid.strip(" ")
            ok = re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63
            if not ok and reason is None:
                reason = "customer_id"
            cid = int(t) if ok else None
        else:
            cid = None
    elif fill and cid is None:
        cid = ""
    desc = f["description"]
    if fill and desc is None:
        desc = ""
    typed = (
        f["invoice_no"], f["stock_code"], desc,
        None if f["quantity"] is None else quantity(f["quantity"]),
        None if f["invoice_date"] is None else when(f["invoice_date"]),
        None if f["unit_price"] is None else price(f["unit_price"]),
        cid, f["country"],
    )
    return typed, reason


def load(rows: list[dict], glob: str = "incoming/user_purchase_*.csv", fill=True, integer_ids=False):
    """(loaded rows ordered by file_key, row_no; rejected (file_key, row_no, reason))."""
    good, bad = [], []
    for fobj in sorted(latest(rows, glob), key=lambda r: r["file_key"]):
        for n, rec in records(decode(fobj["body"])) or []:
            typed, reason = check(rec, fill, integer_ids)
            if reason:
                bad.append((fobj["file_key"], n, reason))
            else:
                good.append(typed)
    return good, bad


def behaviour_metric(tables_dir: str, *days) -> Counter:
    """Rows of the behaviour metric, one set per run date, summed line by line."""
    spend: dict[str, Decimal] = {}
    for row in files(f"{tables_dir}/purchase_lines.parquet"):
        n, each = quantity(row["quantity"] or ""), price(row["unit_price"] or "")
        if row["customer_id"] and n is not None and each is not None and n > 0 and each > 0:
            spend[row["customer_id"]] = spend.get(row["customer_id"], Decimal(0)) + n * each
    flags: dict[str, list[int]] = {}
    for row in files(f"{tables_dir}/review_flags.parquet"):
        own = flags.setdefault(row["cid"], [])
        if row["positive_review"] is not None:
            own.append(row["positive_review"])
    return Counter(
        (cid, spend[cid].quantize(Decimal("0.0001")), sum(own) if own else None, len(own), day)
        for cid, own in flags.items() if cid in spend for day in days
    )
