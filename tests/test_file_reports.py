"""File inventory and layout report against a walk of the table's folder.

Sizes come from the file system, row counts and column ranges from each file read
on its own with pyarrow; a filter must read a file exactly when its stored range
overlaps the filter's range.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tributary.operators import layout
from tributary.session import work_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _data_files(root: str) -> dict[tuple[str, str], str]:
    """(folder below ``root``, file name) -> local path of every Parquet data file."""
    base = _local(root)
    out = {}
    for d, _, names in os.walk(base):
        for n in names:
            if n.endswith(".parquet"):
                out[(os.path.relpath(d, base), n)] = os.path.join(d, n)
    return out


def _part_value(folder: str):
    value = folder.split("=", 1)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def _odd_table(spark):
    """Small rows with a NULL partition value, NULL columns and a repeated row."""
    rows = [
        ("a", 1, 10.0),
        ("a", 1, 10.0),
        ("a", None, 5.5),
        ("b", 7, None),
        ("b", 9, -2.0),
        ("c", None, None),
        (None, 3, 1.0),
    ]
    return spark.createDataFrame(rows, "part STRING, k INT, v DOUBLE")


def test_inventory_lists_every_file_with_size_and_rows(spark):
    path = work_dir(spark, "inventory")
    _odd_table(spark).repartition(3).write.mode("overwrite").partitionBy("part").parquet(path)
    inv = layout.file_inventory(spark, path).collect()
    files = _data_files(path)
    by_key = {(_part_value(folder), name): local for (folder, name), local in files.items()}
    assert sorted(((r["part"] or ""), r["file_name"]) for r in inv) == sorted(((p or ""), n) for p, n in by_key)
    for r in inv:
        local = by_key[(r["part"], r["file_name"])]
        assert r["size_bytes"] == os.path.getsize(local)
        assert r["rows"] == pq.ParquetFile(local).metadata.num_rows
    per_part = {}
    for r in inv:
        per_part[r["part"]] = per_part.get(r["part"], 0) + r["rows"]
    assert per_part == {"a": 3, "b": 2, "c": 1, None: 1}


def test_inventory_counts_an_empty_file(spark):
    path = work_dir(spark, "inventory-empty")
    spark.createDataFrame([], "k INT").write.mode("overwrite").parquet(path)
    inv = layout.file_inventory(spark, path).collect()
    assert [r["rows"] for r in inv] == [0] * len(_data_files(path))


def test_layout_report_matches_per_file_scan(spark, sf):
    trips = spark.read.parquet(os.path.join(sf, "taxi_trips.parquet"))
    odd = spark.createDataFrame(
        [(None, None), (None, None)], "pickup_zip INT, fare_amount DOUBLE"
    )
    path = work_dir(spark, "layout")
    data = trips.select("pickup_zip", "fare_amount").unionByName(odd)
    layout.cluster_by(data, ["pickup_zip"], 5).write.mode("overwrite").parquet(path)
    ranges = {"zip": ("pickup_zip", 10020, 10040), "fare": ("fare_amount", 30.0, 60.0)}
    report = layout.layout_report(spark, path, ["pickup_zip", "fare_amount"], ranges).collect()
    files = _data_files(path)
    assert len(report) == len(files)
    must = {name: 0 for name in ranges}
    for r in report:
        t = pq.read_table(files[(".", os.path.basename(_local(r["file"])))])
        assert r["rows"] == t.num_rows
        for c in ("pickup_zip", "fare_amount"):
            col = t.column(c)
            mm = pc.min_max(col).as_py()
            assert (r[f"{c}_min"], r[f"{c}_max"]) == (mm["min"], mm["max"])
            assert r[f"{c}_nulls"] == col.null_count
        for name, (c, lo, hi) in ranges.items():
            values = [v for v in t.column(c).to_pylist() if v is not None]
            holds = any(lo <= v <= hi for v in values)
            # The stored range decides; a file holding a match must always be read.
            assert r[f"read_{name}"] == (bool(values) and max(values) >= lo and min(values) <= hi)
            assert r[f"read_{name}"] or not holds
            must[name] += r[f"read_{name}"]
    for name in ranges:
        assert {r[f"files_read_{name}"] for r in report} == {must[name]}
    assert {r["files_total"] for r in report} == {len(files)}


def test_layout_report_on_timestamps(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(hours=h),) for h in range(48)] + [(None,)]
    path = work_dir(spark, "layout-ts")
    df = spark.createDataFrame(rows, "ts TIMESTAMP")
    layout.cluster_by(df, ["ts"], 4).write.mode("overwrite").parquet(path)
    ranges = {"day2": ("ts", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 23, 59))}
    report = layout.layout_report(spark, path, ["ts"], ranges)
    got = report.agg(F.sum("rows"), F.sum("ts_nulls"), F.max("files_read_day2")).first()
    assert tuple(got) == (49, 1, report.where("read_day2").count())
