"""Helpers for building test data, simulating crashes and comparing results."""

import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.plain_sql import load_plain_sql
from gaugeflow.schemas import LAKE_SCHEMA, LOG_RECORD_SCHEMA
from gaugeflow.sources.files import Folder
from gaugeflow.sources.logs import FolderLog
from gaugeflow.sources.tables import ParquetTable

START = datetime(2026, 1, 1, tzinfo=UTC)
NAN, INF = math.nan, math.inf


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from the start of 2026 (UTC)."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def arrow_table(rows: Iterable[Sequence], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def reading(device, event_time, variable, value, filed_under=None) -> tuple:
    """Build a lake row. Strings get a null numeric value; the partition defaults to the event date."""
    numeric_value = None if value is None or isinstance(value, str) else float(value)
    day = filed_under or event_time
    partition = (day.year, day.month, day.day) if day else (None, None, None)
    return (
        device,
        event_time,
        variable,
        None if value is None else str(value),
        numeric_value,
        *partition,
    )


def lake_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, LAKE_SCHEMA)


def payload(content: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(content) if isinstance(content, dict) else content
    return text.encode() if isinstance(text, str) else text


def reading_payload(device, event_time, variable, value) -> dict:
    """Build a payload for the readings log, omitting null fields."""
    _, _, _, text_value, numeric_value, *_ = reading(
        device, event_time, variable, value
    )
    if numeric_value is not None and not math.isfinite(numeric_value):
        numeric_value = json.dumps(numeric_value)
    fields = (
        device,
        event_time and event_time.isoformat(),
        variable,
        text_value,
        numeric_value,
    )
    return {
        name: field
        for name, field in zip(LAKE_SCHEMA.names, fields)
        if field is not None
    }


def log_records(
    arrivals: Iterable[tuple[datetime, object]], first_offset: int = 1
) -> list[tuple]:
    """Build log records from (arrival time, payload) pairs."""
    with_offsets = enumerate(arrivals, first_offset)
    return [
        (offset, time, None, payload(content))
        for offset, (time, content) in with_offsets
    ]


def records(
    spark: SparkSession, payloads: Iterable[object], first_offset: int = 1
) -> DataFrame:
    """Build a DataFrame of log records that all arrive at the start of 2026."""
    return make_df(
        spark,
        log_records(((START, p) for p in payloads), first_offset),
        LOG_RECORD_SCHEMA,
    )


def append_to_log(log: FolderLog, batch: pa.Table | Sequence[tuple]) -> None:
    """Append a Parquet file to the log with the latest modification time, so it is read last."""
    log_dir = Path(log.path)
    log_dir.mkdir(exist_ok=True)
    existing_mtimes = [path.stat().st_mtime for path in log_dir.glob("*.parquet")]
    staging_path = log_dir / "_draft"
    table = (
        batch if isinstance(batch, pa.Table) else arrow_table(batch, LOG_RECORD_SCHEMA)
    )
    pq.write_table(table, staging_path)
    if existing_mtimes:
        os.utime(staging_path, (max(existing_mtimes) + 1,) * 2)
    staging_path.rename(log_dir / f"{len(existing_mtimes)}.parquet")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def dies_publishing(table: ParquetTable, after: bool = False) -> Iterator[None]:
    """Inject and expect a crash just before publishing to the table, or just after if `after` is set."""
    original_publish = ParquetTable.publish

    def failing_publish(target: ParquetTable, *args, **kwargs) -> None:
        if after or target.path != table.path:
            original_publish(target, *args, **kwargs)
        if target.path == table.path:
            raise SimulatedCrash("interrupted on purpose")

    with patch.object(ParquetTable, "publish", failing_publish):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="interrupted on purpose"
        ):
            yield


@contextmanager
def dies_swapping(after_moves: int) -> Iterator[None]:
    """Inject and expect a crash during a swap, once `after_moves` files have been moved."""
    original_move = Folder.move
    remaining_moves = iter(range(after_moves))

    def failing_move(*args) -> None:
        if next(remaining_moves, None) is None:
            raise SimulatedCrash("interrupted on purpose")
        original_move(*args)

    with patch.object(Folder, "move", failing_move), pytest.raises(SimulatedCrash):
        yield


def simulate_previous_run() -> AbstractContextManager:
    """Patch the run ID so that writes in this context appear to come from another process."""
    return patch("gaugeflow.sources.files._THIS_RUN", uuid.uuid4().hex)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC regardless of the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    found = collect_sorted_rows(result)
    wanted = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(found, wanted):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(found)} for {len(wanted)})"
    assert len(found) == len(wanted), f"found {len(found)} rows, expected {len(wanted)}"


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against a snapshot's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_reference_points(data_dir: str) -> pd.DataFrame:
    """Compute a snapshot's points in DuckDB, independently of Spark."""
    return run_sql(load_plain_sql("points"), data_dir).to_pandas()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str | Path) -> None:
    found = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _column_types(found) == _column_types(
        expected
    ), f"{_column_types(found)} for {_column_types(expected)}"
    assert_rows_equal(found, collect_sorted_rows(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error rarely changes the order."""
    exact = [
        str(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded = [
        f"{value + 0.0:.7g}" if isinstance(value, float) else str(value)
        for value in row
    ]
    return exact, rounded


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
