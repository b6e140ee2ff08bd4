"""Streaming jobs: restarts neither lose nor double rows, and final tables equal batch answers.

The odd sales table is split, in arrival order, into several landing files. Each
job first runs on the early files, stops, and runs again after the remaining
files have landed, one file per micro-batch.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.oracle import duckdb_rows, normalise, reference_sql
from tillroll import schema as S
from tillroll.streaming import jobs as streams
from tillroll.streaming.feed import SALES_FEED

PIECES = 5


def _land(table, landing: str, first: int, last: int) -> None:
    chunk = -(-table.num_rows // PIECES)
    for i in range(first, last):
        path = os.path.join(landing, f"{S.SALES}-{i:04d}.parquet")
        pq.write_table(table.slice(i * chunk, chunk), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def feed():
    source = data_dir("odd")
    table = pq.read_table(os.path.join(source, f"{S.SALES}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending")]))
    scratch = tempfile.mkdtemp(prefix="run-stream-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(source, f"{S.CUSTOMER_DIM}.parquet"), landing)
    return table, landing, os.path.join(scratch, "out"), source


def _two_stage(run, table, landing):
    _land(table, landing, 0, 2)
    run()
    _land(table, landing, 2, PIECES)
    return run()


def _expected(name: str, source: str) -> Counter:
    return normalise(duckdb_rows(reference_sql(name), source)[1])


def test_weekly_totals_update_late_weeks(spark, feed):
    table, landing, out, source = feed
    result = _two_stage(lambda: streams.weekly_sales_totals(spark, landing, out, files_per_batch=1), table, landing)
    assert normalise(tuple(r) for r in result.collect()) == _expected("stream_weekly_sales_totals", source)


def test_daily_usage_counts_every_row_in_any_order_of_files(spark, feed):
    table, landing, out, source = feed
    table = table.take(np.random.default_rng(5).permutation(table.num_rows))
    result = _two_stage(lambda: streams.daily_usage_totals(spark, landing, out, files_per_batch=1), table, landing)
    assert normalise(tuple(r) for r in result.collect()) == _expected("stream_daily_usage_totals", source)
    late = spark.read.parquet(os.path.join(out, "daily_usage_late")).count()
    assert late + sum(r[2] for r in _expected("stream_daily_usage_totals", source)) == table.num_rows


def test_each_day_is_marked_closed_once(spark, feed):
    table, landing, out, _ = feed
    table = table.slice(0, table.num_rows // 2)  # the feed stops while days are open
    result = _two_stage(lambda: streams.daily_usage_totals(spark, landing, out, files_per_batch=1), table, landing)
    newest = pc.max(table["loaded_at"]).as_py()
    days = [(r.purchase_date, r.cust_usage, r.purchases, r.total_amount) for r in result.collect()]
    ended = {d for d in days if newest.date() >= d[0] + timedelta(days=8)}
    log = spark.read.parquet(os.path.join(out, "daily_usage_changes")).where("closed").drop("closed", "batch_id").collect()
    assert 0 < len(ended) < len(days)
    assert Counter(map(tuple, log)) == Counter(ended)


def test_sales_stored_as_a_folder_of_parts_arrive(spark, feed):
    table, landing, out, _ = feed
    folder = os.path.join(landing, f"{S.SALES}.parquet")
    os.makedirs(folder)
    for part in range(2):
        half = table.num_rows // 2
        pq.write_table(table.slice(part * half, half + part * table.num_rows), os.path.join(folder, f"part-{part}.parquet"))
    assert streams.incremental_sales_load(spark, landing, out).count() == table.num_rows


def test_feed_without_bulk_sales_gives_no_notices(spark, feed):
    table, landing, out, _ = feed
    few = table.filter(pc.equal(table["quantity"], "1"))
    pq.write_table(few, os.path.join(landing, f"{S.SALES}.parquet"))
    assert streams.bulk_order_notices(spark, landing, landing, out).count() == 0


@pytest.mark.parametrize("files_per_batch", [1, 3, None])
def test_days_are_published_once_when_they_close(spark, files_per_batch):
    source = data_dir("odd")
    table = pq.read_table(os.path.join(source, f"{SALES_FEED}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending")]))
    scratch = tempfile.mkdtemp(prefix="run-closing-")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    chunk = -(-table.num_rows // PIECES)
    for first, last in ((0, 2), (2, PIECES)):
        for i in range(first, last):
            path = os.path.join(landing, f"{SALES_FEED}-{i}.parquet")
            pq.write_table(table.slice(i * chunk, chunk), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        result = streams.closed_daily_totals(spark, landing, out, files_per_batch=files_per_batch)
    assert normalise(map(tuple, result.collect())) == _expected("stream_daily_usage_totals_closed", source)
    late = spark.read.parquet(os.path.join(out, "closed_daily_late")).count()
    versions = [spark.read.parquet(os.path.join(out, "closed_daily_open", str(n))).collect() for n in (0, 1)]
    last = max(versions, key=lambda rows: max(r.newest or 0 for r in rows))
    open_days = [r for r in last if r.purchase_date]
    closed_until = result.agg({"purchase_date": "max"}).first()[0]
    assert min(r.purchase_date for r in open_days) > closed_until, "closed days are released"
    assert result.agg({"purchases": "sum"}).first()[0] + sum(r.purchases for r in open_days) + late == table.num_rows
