"""Key-value snapshots from stored days."""

from __future__ import annotations

import re

import pytest

from acctwarden.operators.changelog import kv_snapshot, kv_snapshot_stored, store_daily
from acctwarden.sources.tables import read_table
from compare import rows_of


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("kv") / "days")
    store_daily(read_table(spark, sf0001, "kv_log"), folder)
    return folder


@pytest.mark.parametrize("cutoff", ["2026-03-16 00:00:00", "2026-03-20 13:45:00", "2026-03-01 00:00:01", "2026-02-01 00:00:00", "2026-05-01 00:00:00"])
def test_equals_the_snapshot_of_the_whole_log(spark, sf0001, stored, cutoff):
    got = kv_snapshot_stored(spark, stored, cutoff)
    assert rows_of(got) == rows_of(kv_snapshot(read_table(spark, sf0001, "kv_log"), cutoff))
    assert len({re.sub(r"/[^/]*$", "", f) for f in got.inputFiles()}) <= 2
