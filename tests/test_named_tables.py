"""Loads into versioned folders, catalog tables and database tables: what a run leaves, also when it fails."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest

from basketry import cli
from basketry.schemas import  purchase_column_list
from basketry.session import read_table, scratch_path
from tests import python_rules as ref

#: Derby takes Spark's null strings only into CLOB columns.
DERBY_COLUMNS = purchase_column_list("CLOB")


def expected(tables_dir: str) -> Counter:
    good, _ = ref.load(ref.files(os.path.join(tables_dir, "purchase_files.parquet")))
    return Counter((n, *row) for n, row in enumerate(good, 1))


def valid_of(rows: Counter) -> Counter:
    return Counter((r[4], r[6], r[7]) for r in rows if r[7] and (r[4] or 0) > 0 and (r[6] or 0) > 0)


def broken(*_args, **_kwargs):
    raise RuntimeError("made up for the test")


# --- database ------------------------------------------------------------------------


# --- catalog and folders -------------------------------------------------------------


# --- months --------------------------------------------------------------------------


# --- command line --------------------------------------------------------------------


def test_command_line_streams_until_caught_up(spark, sf0001):
    source, output = scratch_path(spark, "lines"), scratch_path(spark, "daily")
    read_table(spark, sf0001, "purchase_lines").write.parquet(source)
    assert cli.main(["stream", "daily_spend", source, output, scratch_path(spark, "progress"), "--catch-up"]) == 0
    assert spark.read.parquet(output).count() > 0
