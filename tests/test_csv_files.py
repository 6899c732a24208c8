"""CSV files on storage: Spark's reader and the landing view agree with the landing-table parser."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from basketry.sources import csv_files
from tests import python_rules as ref


@pytest.fixture(scope="module")
def landed_folder(sf001):
    """The latest version of each landed object of sf0.01, written out as files."""
    folder = tempfile.mkdtemp(prefix="basketry-landed-")
    latest = {}
    for r in ref.files(os.path.join(sf001, "purchase_files.parquet")):
        if r["file_key"] not in latest or r["landed_at"] > latest[r["file_key"]]["landed_at"]:
            latest[r["file_key"]] = r
    for r in latest.values():
        path = os.path.join(folder, r["file_key"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(r["body"])
    return folder


def _ok_files(folder):
    out = []
    for root, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(root, n)
            text = ref.decode(open(p, "rb").read())
            if ref.records(text) is not None and n.endswith(".csv") and "user_purchase_" in n:
                out.append(p)
    return sorted(out)


def test_spark_csv_reader_matches_landing_parser(spark, sf001, landed_folder):
    ok = _ok_files(landed_folder)
    assert ok
    df = csv_files.read_purchase_csv(spark, ok)
    got = Counter(tuple(r)[2:] for r in df.collect())
    want = Counter()
    for p in ok:
        for _, rec in ref.records(ref.decode(open(p, "rb").read())):
            vals = [(rec[i] if i < len(rec) else None) for i in range(8)]
            want[tuple(None if v == "" else v for v in vals)] += 1
    assert got == want


def test_mismatched_header_fails_the_read(spark, tmp_path):
    # A made-up file whose header names are in another order.
    p = tmp_path / "r.csv"
    p.write_text("StockCode,InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\nS,A,D,1,x,1,7,UK\n")
    with pytest.raises(Exception, match="header"):
        csv_files.read_purchase_csv(spark, str(p)).collect()


def test_first_match_by_name(spark, landed_folder):
    first = csv_files.first_match(spark, os.path.join(landed_folder, "incoming", "user_purchase_*.csv"))
    names = sorted(n for n in os.listdir(os.path.join(landed_folder, "incoming")) if n.startswith("user_purchase_"))
    assert first.endswith(names[0])


def test_csv_file_stream_ingests_each_matching_file_once(spark, tmp_path):
    # Made-up files landing one after another; only *.csv names match.
    src = tmp_path / "landing"
    src.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    header = ref.HEADER + "\n"

    def run():
        stream = csv_files.csv_file_stream(spark, str(src), "*.csv")
        q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
        q.trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(out).count()

    (src / "a.csv").write_text(header + "A1,S1,X,1,1/5/2021 8:26,1,7,UK\n")
    assert run() == 1
    (src / "b.txt").write_text(header + "B1,S1,X,1,1/5/2021 8:26,1,7,UK\n")
    assert run() == 1
    (src / "c.csv").write_text(header + "C1,S1,X,1,1/5/2021 8:26,1,7,UK\n")
    assert run() == 2


def test_ingest_stream_from_storage(spark, tmp_path):
    # Made-up files landing in a folder: the second upload of a.csv must be ignored.
    from basketry.streaming import jobs

    src = tmp_path / "landing" / "incoming"
    src.mkdir(parents=True)
    root, ckpt = str(tmp_path / "ingest"), str(tmp_path / "ckpt")
    header = ref.HEADER + "\n"

    def run():
        stream = csv_files.landed_object_stream(spark, str(tmp_path / "landing"))
        jobs.stream_ingest_purchase_files(stream, root, ckpt, trigger={"availableNow": True}).awaitTermination()
        return sorted(r.invoice_no for r in jobs.ingested_rows(spark, root).collect())

    (src / "user_purchase_1.csv").write_text(header + "A1,S1,X,1,1/5/2021 8:26,1,7,UK\n")
    assert run() == ["A1"]
    (src / "user_purchase_2.csv").write_text(header + "B1,S1,X,1,1/5/2021 8:26,1,7,UK\n")
    (src / "other.txt").write_text(header + "C1,S1,X,1,1/5/2021 8:26,1,7,UK\n")
    assert run() == ["A1", "B1"]
