"""Tests for keyed tables and streaming job cost as the tables grow. All input is synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows
from tidewatch.functions.time import DAY
from tidewatch.jobs import shop
from tidewatch.sources.keyed_table import KeyedTable, RangeSet, open_table
from tidewatch.streaming.batches import MicroBatch
from tidewatch.streaming.run import Run, Until

SCHEMA = "key int, ts_ms bigint, value string, withdrawn boolean"


def test_upserts_deletes_and_compaction_match_reference_dict(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "ts_ms")
    expected = {}
    rng = random.Random(0)
    for batch_id in range(20):
        keys, previous_snapshot = rng.sample(range(-2, 6), rng.randint(0, 4)), dict(
            expected
        )
        rows = [
            (key, key, rng.choice(["x", "y", None]), rng.random() < 0.3) for key in keys
        ]
        for key, *values, is_deleted in rows:
            (
                expected.pop(key, None)
                if is_deleted
                else expected.update({key: (key, *values)})
            )
        for partition_dir in table.write(
            spark.createDataFrame(rows, SCHEMA).coalesce(1), "job", batch_id
        ):
            table.compact(partition_dir, before=batch_id)
    assert_rows(open_table(spark, str(tmp_path)).read(), expected.values())
    assert_rows(table.read(before=19), previous_snapshot.values())
    assert_rows(
        table.read(RangeSet([(-1, 2)])),
        [expected[k] for k in range(-1, 3) if k in expected],
    )
    assert [*tmp_path.glob("range=0/batches=*-*")] and len(
        [*tmp_path.glob("range=0/b*")]
    ) <= 9


def test_table_rejects_other_jobs_and_preserves_files_from_other_runs(spark, tmp_path):
    df = spark.range(0, 1, 1, 1).toDF("ts_ms")
    first_writer, second_writer = (
        KeyedTable(spark, str(tmp_path), place="ts_ms") for _ in range(2)
    )
    for batch_id in [0, 1, 1, *range(2, 9)]:
        [partition_dir] = (first_writer if batch_id < 2 else second_writer).write(
            df, "job", batch_id
        )
    second_writer.compact(partition_dir, before=8)
    assert [Path(path).name for path in second_writer.superseded()] == [
        "batches=0",
        "batches=1",
    ]
    assert second_writer.read().count() == 9
    with pytest.raises(ValueError, match="another checkpoint"):
        second_writer.write(df, "other job", 0)


def test_filter_over_many_ranges_has_no_false_negatives(spark):
    ranges = RangeSet.joined((n * n, n * n + 1) for n in range(100))
    value = col("id")
    result_df = spark.range(10_000).select(
        value, ranges.may_hold(value), ranges.start_of(value)
    )
    covered_values = {n * n + offset for n in range(100) for offset in (0, 1)}
    for value, passes_filter, start in result_df.collect():
        assert (start is not None) == (value in covered_values) and passes_filter >= (
            value in covered_values
        )


def test_bytes_read_and_file_counts_stay_bounded_across_batches_and_restarts(
    spark, site, monkeypatch
):
    bytes_read = {}
    original_earlier = MicroBatch.earlier

    def track_bytes_read(batch, *args):
        df = original_earlier(batch, *args)
        file_sizes = (
            Path(path.removeprefix("file:")).stat().st_size for path in df.inputFiles()
        )
        bytes_read[batch.name] = bytes_read.get(batch.name, 0) + sum(file_sizes)
        return df

    monkeypatch.setattr(MicroBatch, "earlier", track_bytes_read)
    for batch_id in range(40):
        seconds = [i * DAY // 4000 for i in (batch_id, batch_id + 1)]
        source = site.land_lines(*(f"{batch_id},1,1,pv,{second}" for second in seconds))
        if batch_id % 10 == 9:
            run = Run(site.end.checkpoint, Until.CAUGHT_UP, max_files=1)
            shop.track_bitmap_visitors(spark, source, site.output, run)

    assert_rows(site.table("visitors").select("visitors"), [(1,)] * 2 + [(2,)] * 39)
    bytes_per_batch = [bytes_read[name] for name in sorted(bytes_read)]
    assert max(bytes_per_batch[-8:]) <= 1.1 * max(bytes_per_batch[:8])
    assert not [
        *site.root.glob("checkpoint/queries/*/state"),
        *site.root.glob("**/_draft*"),
    ]
    assert len([*site.root.glob("output/quarantine/batch=*")]) == 1
    assert (
        max(
            len([*day_dir.glob("batches=*")])
            for day_dir in site.root.glob("**/range=*")
        )
        <= 5
    )
