"""Streams over several files, in several micro-batches, stopped and started again."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.plans.activity import event_time, to_events, upsert_device_totals, windowed_counts
from tributary.streaming.files import drain_foreach_batch, drain_to_files, file_stream, follow_json, followed
from tributary.streaming.keyed import KeyedTable


@pytest.fixture
def arrivals(spark, data_root, tmp_path):
    """All events, the folder that a stream follows, and a function that lets so many more of their six files arrive there."""
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "activity_stream.parquet"))
    events.repartition(6).write.parquet(f"{tmp_path}/all")
    files = sorted(glob.glob(f"{tmp_path}/all/*.parquet"))
    folder = tmp_path / "incoming"
    folder.mkdir()

    def arrive(count):
        for _ in range(count):
            shutil.copy(files.pop(), folder)

    return events, str(folder), arrive


def test_ingest_loads_every_row_once(spark, arrivals, tmp_path):
    events, folder, arrive = arrivals
    for count in (2, 0, 4):
        arrive(count)
        stream = file_stream(spark, folder, events.schema, max_files=1)
        drain_to_files(to_events(stream), f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    loaded, want = spark.read.parquet(f"{tmp_path}/table"), to_events(events)
    assert loaded.count() == want.count()
    assert loaded.exceptAll(want).count() == 0


def test_device_totals_add_up_over_batches_and_replays(spark, arrivals, tmp_path):
    events, folder, arrive = arrivals
    target, seen = KeyedTable(spark, f"{tmp_path}/totals", ["device"], buckets=4), []

    def apply(batch, batch_id):
        for _ in range(2):  # the second time is a replay
            upsert_device_totals(target, batch, batch_id)
        seen.append(batch_id)

    for count in (3, 3):
        arrive(count)
        drain_foreach_batch(file_stream(spark, folder, events.schema, max_files=1), apply, f"{tmp_path}/checkpoint")
    assert seen == list(range(6))
    got = target.read()
    want = events.groupBy("device").agg(F.count("*").alias("events"), F.max(event_time()).alias("last_event_time"))
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_window_counts_survive_a_restart(spark, arrivals, tmp_path):
    events, folder, arrive = arrivals
    last = {}

    def keep(batch, batch_id):
        last["rows"] = sorted(map(str, batch.collect()))

    for count in (2, 4):
        arrive(count)
        stream = file_stream(spark, folder, events.schema, max_files=2).withColumn("event_time", event_time())
        drain_foreach_batch(windowed_counts(stream, "1 hour"), keep, f"{tmp_path}/checkpoint", output_mode="complete")
    want = windowed_counts(events.withColumn("event_time", event_time()), "1 hour")
    assert last["rows"] == sorted(map(str, want.collect()))


def test_progress_of_json_files_is_counted_without_reading_the_table(spark, tmp_path, monkeypatch):
    hints, read = {"id": T.LongType(), "city": T.StringType()}, []
    plain = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **options: read.append(paths) or plain(self, *paths, **options))
    (tmp_path / "files").mkdir()
    # Made up for the test: repeated, empty and blank lines, and a later file with a new field.
    for name, text in (("a", '{"id": 1}\n{"id": 1}\n\n  \n{"id": null}\n{}\n'), ("b", "\n"), ("c", '{"id": 2, "at": {"city": "x"}}\n')):
        (tmp_path / "files" / f"{name}.json").write_text(text)
        for _ in range(2):
            follow_json(spark, f"{tmp_path}/files", str(tmp_path), f"{tmp_path}/checkpoint", hints)
    assert not read
    progress = spark.read.parquet(f"{tmp_path}/progress")
    assert progress.dtypes == [("rows", "bigint"), ("_batch", "int")]
    assert sorted(map(tuple, progress.collect())) == [(1, 2), (4, 0)]
    rows = followed(spark, str(tmp_path), hints).select("id", "city").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, None), (1, None), (2, "x"), (None, None), (None, None)]
