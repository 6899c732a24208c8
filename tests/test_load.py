"""The load, strict load, refresh, audit and transfer jobs against a plain-Python statement."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from basketry.plans import transfer
from basketry.session import read_table, scratch_path
from tests import python_rules as ref
from tests.conftest import data_dir
from tests.helpers import rows_of


def _dir(sf):
    return os.path.join(os.path.dirname(data_dir("sf0.01")), sf)


def test_transfer_wildcard_all(spark, sf001):
    files = read_table(spark, sf001, "purchase_files")
    good, _ = ref.load(ref.files(os.path.join(sf001, "purchase_files.parquet")), fill=False, integer_ids=True)
    target = transfer.ParquetTarget(spark, scratch_path(spark, "target"))
    out = transfer.transfer_purchases_wildcard(files, target, match="all")
    assert rows_of(out) == Counter(good)
