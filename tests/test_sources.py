"""Tests for tables, log sources and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.sizing import is_broadcastable
from gaugeflow.settings import BROADCAST_BYTE_LIMIT_CONF
from gaugeflow.sources.lake import CatalogLake, lake_table
from gaugeflow.sources.logs import FolderLog, KafkaLog, from_kafka, open_log
from gaugeflow.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    new_work_folder,
    get_checkpoint_dir,
)
from gaugeflow.sources.tables import (
    TIMESTAMP_TYPE_CONF,
    ConcurrentModificationError,
    ParquetTable,
)
from tests.support import (
    assert_rows_equal,
    at,
    dies_swapping,
    make_df,
    simulate_previous_run,
    lake_rows,
    reading,
    collect_sorted_rows,
)

SCHEMA = "n int, part string"


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "a table"), SCHEMA, ["part"])
    with simulate_previous_run():
        table.append(make_df(spark, [(1, "a/b=c %"), (2, "plain"), (3, None)], SCHEMA))
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = ParquetTable(spark, str(tmp_path), SCHEMA).read()
    assert (df.columns, df.count()) == (["n", "part"], 0)


def test_staged_rows_and_marks_are_visible_only_after_publish(spark, table):
    staged = table.stage(make_df(spark, [(4, "plain")], SCHEMA))
    assert (table.read().count(), table.mark("done")) == (3, None)
    table.publish(staged, marks={"done": 7})
    assert (table.read().count(), table.mark("done")) == (4, 7)


def test_rewrite_is_visible_to_parquet_readers_and_backs_up_replaced_files(
    spark, table
):
    affected = table.contents().partitions_of(table.read().filter("n <> 2"))
    unaffected = table.contents([["plain"]])
    table.rewrite(affected, affected.read().withColumn("n", F.col("n") * 10))
    assert_rows_equal(
        spark.read.parquet(table.path), [(10, "a/b=c %"), (2, "plain"), (30, None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{table.path}.replaced"), [(1, "a/b=c %"), (3, None)]
    )
    assert table.contents([["plain"]]) == unaffected
    files = list(Path(table.path).rglob("*.parquet"))
    assert len(files) == 3
    assert all(
        pq.read_metadata(f).row_group(0).column(0).compression == "ZSTD" for f in files
    )


def test_rewrite_preserves_concurrent_appends_and_rejects_concurrent_rewrites(
    spark, table
):
    snapshot = table.contents()
    conflicting_write = table.stage(snapshot.read())
    table.append(make_df(spark, [(4, "plain")], SCHEMA))
    table.rewrite(snapshot, snapshot.read().filter("n = 2"))
    with pytest.raises(ConcurrentModificationError):
        table.publish(conflicting_write, removed=snapshot)
    assert_rows_equal(table.read(), [(2, "plain"), (4, "plain")])


@pytest.mark.parametrize("moves", range(7))
def test_next_job_completes_interrupted_file_swap(spark, table, moves):
    with simulate_previous_run(), dies_swapping(after_moves=moves):
        table.overwrite(table.read().withColumn("n", -F.col("n")), {"done": True})
    assert table.mark("done")
    assert_rows_equal(spark.read.parquet(table.path).select("n"), [[-1], [-2], [-3]])


def test_writer_cleans_up_its_superseded_files(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    table.publish(marks={"another writer": 1})
    for batch_id in range(5):
        table.overwrite(
            make_df(spark, [(batch_id, "plain")], SCHEMA), {"batch": batch_id}
        )
    assert (table.mark("batch"), table.mark("another writer")) == (4, 1)
    assert [
        len(list(tmp_path.rglob(pattern))) for pattern in ("*.parquet", "*.json")
    ] == [1, 2]


def test_delete_own_rejects_files_from_other_processes(table):
    with pytest.raises(ValueError, match="not made by this process"):
        table.root.delete_own(table.contents().files[0])


def test_timestamps_are_stored_as_int64_for_row_group_pruning(spark, tmp_path):
    spark.conf.unset(TIMESTAMP_TYPE_CONF)
    lake_table(spark, str(tmp_path)).append(
        lake_rows(spark, [reading("a", at(), "v", 1)])
    )
    (file,) = tmp_path.rglob("*.parquet")
    column_metadata = pq.read_metadata(file).row_group(0).column(1)
    assert (column_metadata.physical_type, column_metadata.statistics.min) == (
        "INT64",
        at(),
    )


def test_broadcast_byte_limit_accounts_for_string_length(spark, configure):
    configure(BROADCAST_BYTE_LIMIT_CONF, 100)
    broadcastable = [
        is_broadcastable(make_df(spark, [(1, "x" * length)] * 2, SCHEMA))
        for length in (50, 51)
    ]
    assert broadcastable == [True, False]


def test_ensure_preserves_existing_catalog_table(spark, tmp_path):
    lake = CatalogLake("existing.readings", warehouse=str(tmp_path))
    lake.ensure(spark)
    lake_rows(spark, [reading("a", at(), "v", 1)]).write.insertInto(lake.name)
    lake.ensure(spark)
    assert lake.read(spark).count() == 1
    partition_columns = [
        c.name for c in spark.catalog.listColumns(lake.name) if c.isPartition
    ]
    assert partition_columns == ["year", "month", "day"]


def test_folder_log_appends_batches_in_offset_order(spark, tmp_path):
    log = FolderLog(str(tmp_path / "log"))
    for value in (b"first", b"second"):
        log.append(make_df(spark, [(None, value)] * 2, "key binary, value binary"))
    values_by_offset = dict(
        sorted(collect_sorted_rows(log.read(spark).select("log_offset", "value")))
    )
    assert list(values_by_offset.values()) == [b"first", b"first", b"second", b"second"]


def test_log_uris_are_parsed_into_connector_options():
    log = open_log("kafka://one:9092,two:9092/readings?maxOffsetsPerTrigger=100")
    assert log == KafkaLog(
        "one:9092,two:9092", "readings", {"maxOffsetsPerTrigger": "100"}
    )
    assert log.source_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "100",
        "subscribe": "readings",
        "startingOffsets": "latest",
    }
    assert log.sink_options()["topic"] == "readings"
    assert open_log("s3a://bucket/log") == FolderLog("s3a://bucket/log")
    assert open_log("/logs/raw?maxFilesPerTrigger=5") == FolderLog("/logs/raw", 5)


def test_kafka_log_offsets_are_unique_and_ordered_within_partitions(spark):
    rows = [
        (None, bytes([p, offset]), p, offset, at()) for p in (0, 1) for offset in (0, 1)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    offsets = dict(
        collect_sorted_rows(
            from_kafka(make_df(spark, rows, schema)).select("value", "log_offset")
        )
    )
    assert len(set(offsets.values())) == 4
    assert all(offsets[bytes([p, 0])] < offsets[bytes([p, 1])] for p in (0, 1))


def test_scratch_space_uses_session_checkpoint_dir(spark):
    assert new_work_folder(spark, "job").startswith(get_checkpoint_dir(spark))
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        sparkContext=stub_context, conf={CHECKPOINT_DIR_CONF: "hdfs:///shared"}
    )
    assert get_checkpoint_dir(stub_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
