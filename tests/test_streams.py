"""Streams over a table split into files: a stop and restart loses and repeats nothing,
and the final sinks equal the batch results."""

import os
import tempfile

import pytest

from kibble.jobs import catalog, orders
from kibble.streaming import jobs as streams
from kibble.sources.tables import read_table
from support import rows


def _split(spark, base, table, parts):
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    df = read_table(spark, base, table)
    pieces = df.randomSplit([1.0] * parts, seed=5)
    return folder, pieces


def _arrive(folder, piece, i):
    piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    # Move the single data file up so that the stream sees plain files in one folder.
    sub = os.path.join(folder, f"part{i}")
    for name in os.listdir(sub):
        if name.endswith(".parquet"):
            os.rename(os.path.join(sub, name), os.path.join(folder, f"batch{i}.parquet"))


def _same(a, b):
    assert rows(a.toPandas()) == rows(b.toPandas())


@pytest.mark.parametrize("run,batch,table", [
    (streams.run_dedup_orders, orders.dedup_order_export, "order_export"),
    (streams.run_markdown_orders, orders.markdown_q4_prices, "order_export"),
    (streams.run_latest_catalog, None, "catalog_scrape"),
])
def test_restart_gives_batch_result(spark, small, run, batch, table):
    folder, pieces = _split(spark, small, table, 4)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    for i in range(2):
        _arrive(folder, pieces[i], i)
    run(spark, folder, out, max_files=1)
    for i in range(2, 4):
        _arrive(folder, pieces[i], i)
    result = run(spark, folder, out, max_files=1)
    if batch is not None:
        _same(result, batch(spark, small))
    else:
        expected = catalog.dedup_catalog_latest(spark, small)
        assert result.count() == expected.count()
        got = {(r.sku, r.scraped_at) for r in result.collect()}
        assert got == {(r.sku, r.scraped_at) for r in expected.collect()}
    if run is not streams.run_markdown_orders:
        key = "order_id" if table == "order_export" else "sku"
        stored = spark.read.parquet(f"{out}/table")
        assert stored.count() == stored.select(key).distinct().count() == result.count()


def test_daily_counts_and_quarantine_after_restart(spark, small):
    folder, pieces = _split(spark, small, "order_export", 3)
    out_daily = tempfile.mkdtemp(prefix="stream-daily-", dir="/tmp")
    out_q = tempfile.mkdtemp(prefix="stream-q-", dir="/tmp")
    _arrive(folder, pieces[0], 0)
    streams.run_daily_order_counts(spark, folder, out_daily)
    streams.run_quarantine_orders(spark, folder, out_q)
    for i in (1, 2):
        _arrive(folder, pieces[i], i)
    daily = streams.run_daily_order_counts(spark, folder, out_daily, max_files=1)
    clean, bad = streams.run_quarantine_orders(spark, folder, out_q, max_files=1)
    o = read_table(spark, small, "order_export")
    assert daily.agg({"orders": "sum"}).first()[0] == o.count()
    assert clean.count() + bad.count() == o.count()
    _same(clean, orders.quarantine_faulty_orders(spark, small))


def test_stream_faults_do_not_depend_on_the_split(spark, small):
    results = []
    for parts in (1, 3):
        folder, pieces = _split(spark, small, "order_export", parts)
        for i, p in enumerate(pieces):
            _arrive(folder, p, i)
        out = tempfile.mkdtemp(prefix="stream-faults-", dir="/tmp")
        results.append(rows(streams.run_inject_faults(spark, folder, out, max_files=1).toPandas()))
    assert results[0] == results[1]


def test_stream_faults_treat_each_copy_independently(spark, small):
    from pyspark.sql import functions as F

    # Made-up load: one order line repeated 2,000 times, arriving in three files.
    line = read_table(spark, small, "order_export").limit(1)
    hot = line.select(F.explode(F.sequence(F.lit(1), F.lit(2000))).alias("_i"), "*").drop("_i")
    folder = tempfile.mkdtemp(prefix="stream-hot-", dir="/tmp")
    for i, piece in enumerate(hot.randomSplit([1.0, 1.0, 1.0], seed=3)):
        _arrive(folder, piece, i)
    out = tempfile.mkdtemp(prefix="stream-hot-out-", dir="/tmp")
    rows = streams.run_inject_faults(spark, folder, out, max_files=1).collect()
    assert len(rows) == 2000
    blank = sum(r.payment_type == "" for r in rows)
    expected = 2000 * 0.05 * 0.33
    assert abs(blank - expected) <= 4 * (expected * (1 - 0.05 * 0.33)) ** 0.5


def test_replayed_batch_replaces_partial_output(spark, small):
    from pyspark.sql import functions as F

    folder, pieces = _split(spark, small, "order_export", 1)
    _arrive(folder, pieces[0], 0)
    out = tempfile.mkdtemp(prefix="stream-crash-", dir="/tmp")
    # An interrupted first attempt: batch 0 wrote wrong rows (every count doubled) and
    # stopped before the stream recorded the batch as done.
    wrong = (read_table(spark, small, "order_export").groupBy(F.to_date("datetime").alias("order_date"))
             .agg((F.count(F.lit(1)) * 2).alias("orders"), F.lit(0).cast("long").alias("failed")))
    wrong.write.parquet(f"{out}/data/batch=0")
    daily = streams.run_daily_order_counts(spark, folder, out)
    assert daily.agg(F.sum("orders")).first()[0] == read_table(spark, small, "order_export").count()


def test_a_table_of_part_files_streams_whole(spark, odd, tmp_path):
    table = spark.read.parquet(f"{odd}/order_export.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "order_export.parquet"))
    got = streams.stream_daily_order_counts(spark, str(tmp_path)).groupBy().sum("orders").first()[0]
    assert got == table.count()


def test_late_alerts_do_not_depend_on_the_split(spark, small):
    from pyspark.sql import functions as F

    whole = streams.stream_late_row_alerts(spark, small)
    table = read_table(spark, small, "order_export")
    folder, out = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("stream-ordered-", "stream-late-out-"))
    cuts = [0, *[int(q) for q in table.approxQuantile("order_id", [0.3, 0.6], 0.0)], 2**62]
    for i in range(3):
        part = table.where((F.col("order_id") >= cuts[i]) & (F.col("order_id") < cuts[i + 1]))
        # The last id of a file may go on in the next one.
        if i:
            part = part.unionByName(table.where(F.col("order_id") == cuts[i]).limit(1))
        _arrive(folder, part if i == 2 else part.unionByName(table.where(F.col("order_id") == cuts[i + 1]).limit(1)), i)
        got = streams.run_late_row_alerts(spark, folder, out)
    assert set(rows(got.toPandas())) == set(rows(whole.toPandas()))
    assert got.where("late").count() > 0
