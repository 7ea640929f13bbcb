"""Compaction keeps every row (repeats included) and writes fewer files."""

from __future__ import annotations

from oracle import assert_same
from tributary.operators import layout
from tributary.plans.activity import compact_table
from tributary.session import work_dir
from tributary.sources.tables import table


def test_compaction_keeps_rows_and_cuts_files(spark, sf):
    small = work_dir(spark, "small-files")
    table(spark, sf, "activity_stream").repartition(40).write.mode("overwrite").parquet(small)
    out = compact_table(spark, small, target_bytes=layout.TARGET_FILE_BYTES)
    compacted = spark.read.parquet(out)
    assert len(compacted.inputFiles()) < len(spark.read.parquet(small).inputFiles())
    assert_same(compacted, sf, "SELECT * FROM activity_stream", ["activity_stream"])
