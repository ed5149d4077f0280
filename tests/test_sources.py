"""Stored layers: snapshots with commit markers, metric tables, CSV export,
the partitioned raw layer, crawl CSV reading and crawl reports."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import types as T

from pricelens.plans import runs
from pricelens.sources import crawl_files, layers

SCHEMA = T.StructType([T.StructField("row_ord", T.LongType()), T.StructField("store", T.StringType()),
                       T.StructField("name", T.StringType()), T.StructField("price", T.DoubleType())])


def test_latest_committed_snapshot_wins(spark, scratch_dir):
    old = spark.createDataFrame([(1, "a", "x", 1.0)], SCHEMA)
    new = spark.createDataFrame([(2, "b", "y", 2.0), (3, "c", "z", None)], SCHEMA)
    layers.write_snapshot(old, scratch_dir, "processed", "20260101T000000000000Z-aaaaaa")
    layers.write_snapshot(new, scratch_dir, "processed", "20260102T000000000000Z-bbbbbb")
    # a later write that never committed: its files exist but no commit marker
    layers.write_snapshot(old, scratch_dir, "processed", "20260103T000000000000Z-cccccc")
    os.remove(os.path.join(scratch_dir, "processed", "run_id=20260103T000000000000Z-cccccc", "_SUCCESS"))
    got = layers.read_latest_snapshot(spark, scratch_dir, "processed", SCHEMA)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("20260102T000000000000Z-bbbbbb", 2, "b", "y", 2.0), ("20260102T000000000000Z-bbbbbb", 3, "c", "z", None)
    ]


def test_no_snapshot_gives_empty_table_with_schema(spark, scratch_dir):
    got = layers.read_latest_snapshot(spark, scratch_dir, "matched", SCHEMA)
    assert got.count() == 0 and got.columns == ["run_id", "row_ord", "store", "name", "price"]


def test_run_ids_sort_in_time_order():
    a = layers.new_run_id()
    b = layers.new_run_id()
    assert a < b or a[:22] == b[:22]


def test_metric_tables_round_trip_with_declared_schemas(spark, scratch_dir):
    tables = {}
    for name, schema in runs.METRIC_SCHEMAS.items():
        tables[name] = spark.createDataFrame([], schema)
    tables["ldi"] = spark.createDataFrame([("a", 3, 1.5), ("b", 1, 0.5)], runs.METRIC_SCHEMAS["ldi"])
    written = {r.table_name: r.rows for r in layers.write_tables(tables, scratch_dir, "r1").collect()}
    assert written["ldi"] == 2 and written["cross_store_sync"] == 0 and len(written) == 7
    back = layers.read_tables(spark, scratch_dir, runs.METRIC_SCHEMAS, "r1")
    assert sorted(tuple(r) for r in back["ldi"].collect()) == [("a", 3, 1.5), ("b", 1, 0.5)]
    assert back["store_metrics"].schema == runs.METRIC_SCHEMAS["store_metrics"]


def test_csv_export_round_trip_and_skip(spark, scratch_dir):
    # made-up rows with commas, quotes, line breaks, empty text and nulls
    rows = [(1, "s1", 'a, "quoted"\nname', 1.5), (2, "s1", "", None), (3, "s2", None, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    target = os.path.join(scratch_dir, "csv")
    res = layers.export_csv(df, target, "s1").collect()[0]
    assert (res.store, res.rows_written, res.skipped) == ("s1", 2, False)
    files = glob.glob(os.path.join(target, "*.csv"))
    read = []
    for f in files:
        with open(f, newline="", encoding="utf-8") as fh:
            text = fh.read()
            assert not text.startswith("﻿")
            fh.seek(0)
            read += list(csv.DictReader(fh))
    by_ord = {int(r["row_ord"]): r for r in read}
    assert by_ord[1]["name"] == 'a, "quoted"\nname' and by_ord[1]["price"] == "1.5"
    assert by_ord[2]["name"] == "" and by_ord[2]["price"] == ""
    again = layers.export_csv(df, target, None).collect()[0]
    assert again.skipped and again.rows_written == 0
    over = layers.export_csv(df, target, None, overwrite=True).collect()[0]
    assert not over.skipped and over.rows_written == 3


def test_raw_layer_partitions(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("s1", "c1", "n1", "2026-02-01T00:00:00"), ("s1", "c2", "n2", None), ("s2", "c1", "n3", None)],
        "store string, city string, name string, scraped_at string",
    )
    res = {(r.store, r.city): r.rows for r in layers.write_raw_layer(rows, scratch_dir, "r1").collect()}
    assert res == {("s1", "c1"): 1, ("s1", "c2"): 1, ("s2", "c1"): 1}
    back = spark.read.parquet(os.path.join(scratch_dir, "raw")).collect()
    assert all(r._store == r.store and r._city == r.city for r in back) and len(back) == 3
    assert os.path.isdir(os.path.join(scratch_dir, "raw", "run_id=r1", "store=s1", "city=c2"))
    empty = spark.createDataFrame([], rows.schema)
    assert layers.write_raw_layer(empty, os.path.join(scratch_dir, "none"), "r2").count() == 0
    assert not os.path.exists(os.path.join(scratch_dir, "none"))


def test_read_crawl_csv_per_header(spark, scratch_dir):
    # made-up crawl files whose headers order columns differently
    a = os.path.join(scratch_dir, "a.csv")
    b = os.path.join(scratch_dir, "b.csv")
    with open(a, "w", encoding="utf-8") as fh:
        fh.write('﻿store,name,product_id\ns1,"multi\nline",007\n')
    with open(b, "w", encoding="utf-8") as fh:
        fh.write("product_id,store\n0012,s2\n")
    df = crawl_files.read_crawl_csv(spark, [a, b])
    rows = {r.store: r for r in df.collect()}
    assert rows["s1"].name == "multi\nline" and rows["s1"].product_id == "007"
    assert rows["s2"].product_id == "0012" and rows["s2"].name is None


def test_read_raw_dir_skips_checkpoints_and_orders_rows(spark, scratch_dir):
    # made-up crawl folder: two chains, one checkpoint copy, one unreadable file
    os.makedirs(os.path.join(scratch_dir, "raw", "s1"))
    os.makedirs(os.path.join(scratch_dir, "raw", "s2"))
    with open(os.path.join(scratch_dir, "raw", "s1", "s1_c_20260201T020000.csv"), "w", encoding="utf-8") as fh:
        fh.write("store,city,name,price,_helper\ns1,c,a,NA,x\ns1,c,b,2,y\n")
    with open(os.path.join(scratch_dir, "raw", "s1", "s1_c_20260201T020000_ckpt.csv"), "w", encoding="utf-8") as fh:
        fh.write("store,city,name,price\ns1,c,a,1\n")
    with open(os.path.join(scratch_dir, "raw", "s2", "s2_c_20260201T020000.csv"), "w", encoding="utf-8") as fh:
        fh.write("price,name,store,city\n3,z,s2,c\n")
    df = crawl_files.read_raw_dir(spark, os.path.join(scratch_dir, "raw"))
    rows = [(r.row_ord, r.store, r.name, r.price) for r in df.orderBy("row_ord").collect()]
    assert rows == [(1, "s1", "a", None), (2, "s1", "b", "2"), (3, "s2", "z", "3")]
    assert "_helper" not in df.columns
    assert crawl_files.read_raw_dir(spark, os.path.join(scratch_dir, "missing")).count() == 0


def test_layer_report_counts_files(spark):
    df = spark.createDataFrame(
        [(1, "s", "c", "f1.csv"), (2, "s", "c", "f1.csv"), (3, "s", "c", "f1_ckpt.csv"), (4, "t", "c", "g.csv")],
        "row_ord long, store string, city string, _source_file string",
    )
    rep = {(r.store, r.city): (r.files, r.checkpoint, r.rows, r.share) for r in crawl_files.layer_report(df).collect()}
    assert rep == {("s", "c"): (2, 1, 3, 0.75), ("t", "c"): (1, 0, 1, 0.25)}


def test_merge_crawl_by_id_policies(spark):
    df = spark.createDataFrame(
        [(1, "f", "s", "c", "p1", "a", "1"), (2, "f", "s", "c", "p1", "b", "2"), (3, "f", "s", "c", None, "x", "3"),
         (4, "f", "s", "c", "", "y", "4"), (5, "g", "s", "c", "p1", "z", "5")],
        "row_ord long, _source_file string, store string, city string, product_id string, name string, price string",
    )
    kept = lambda policy: sorted(r.row_ord for r in crawl_files.merge_crawl_by_id(df, policy).collect())
    assert kept("all") == [1, 3, 4, 5] and kept("none") == [1, 5] and kept("first") == [1, 3, 5]
    with pytest.raises(ValueError):
        crawl_files.merge_crawl_by_id(df, "some")


def test_scale_settings_size_partitions():
    from pricelens.session import scale_settings

    big = scale_settings(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert scale_settings(10**6, 8)["spark.sql.shuffle.partitions"] == "24"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_release_stages_removes_only_stage_tables(spark, scratch_dir):
    import glob as _glob

    from pricelens.jobs import release_layers
    from pricelens.session import materialize, release_stages, shared_dir

    keep = os.path.join(scratch_dir, "keep")
    spark.range(3).write.parquet(keep)
    release_layers(spark)
    staged = materialize(spark.range(5))
    assert staged.count() == 5
    folder = shared_dir(spark).removeprefix("file:")
    assert _glob.glob(os.path.join(folder, "pricelens-stage-*"))
    assert release_stages(spark) == 1
    assert not _glob.glob(os.path.join(folder, "pricelens-stage-*"))
    assert os.path.isdir(keep)
