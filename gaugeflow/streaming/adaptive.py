"""Anomaly scoring with per-series online models.

Each model has a level, an hour-of-day seasonal effect and an error scale, all exponentially
smoothed. Arrival time is bucketed into fixed intervals called ticks. Readings are scored against
the model as of the start of their tick, and the model is updated from the tick's quartiles once it
closes. A model thus updates once per tick regardless of data rate, and scoring is an ordinary join.
Models are kept in Spark's state store along with the value counts of their open tick. Counts are
additive, so the quartiles are exact over all readings regardless of batch boundaries.

Errors are clipped before each update, which limits the effect of spikes while still tracking slow
drift. Several consecutive outlier ticks in the same direction are treated as a level shift.
"""

import json
import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import accumulate, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from gaugeflow.functions.numbers import MAD_PER_SIGMA
from gaugeflow.functions.times import (
    HOUR,
    MINUTE,
    block_of_day,
    bucket_number,
    utc_date,
)
from gaugeflow.messages.wire import decode_readings
from gaugeflow.operators.sizing import join_salted
from gaugeflow.readings import is_timely, measurements
from gaugeflow.schemas import READING_KEY, SERIES_KEY
from gaugeflow.sources.logs import Log
from gaugeflow.sources.tables import ParquetTable
from gaugeflow.streaming.control import (
    MicroBatch,
    StreamOptions,
    cached,
    start_foreach_batch,
)

TICK_DURATION = 15 * MINUTE
HOURS_PER_DAY = 24
CHUNKS_PER_AGGREGATION = 50

LEVEL_LEARNING_RATE = 0.5
HOURLY_LEARNING_RATE = 0.1
SCALE_LEARNING_RATE = 0.05
CLIP_AT_SCALES = 3.0
LEVEL_SHIFT_TICKS = 3
WARM_UP_TICKS = 12

# Floor the scale at this fraction of the expected value. Otherwise, the smallest change in a
# constant series would be flagged as an anomaly.
MIN_RELATIVE_SCALE = 0.002
MIN_SCALE = 1e-6

MODEL_SCHEMA = (
    "level double, hours array<double>, scale double, ticks bigint, surprises int"
)
UNTRAINED_MODEL = {
    "level": 0.0,
    "hours": (0.0,) * HOURS_PER_DAY,
    "scale": 0.0,
    "ticks": 0,
    "surprises": 0,
}
MODEL_STATE_SCHEMA = (
    f"{MODEL_SCHEMA}, open_tick bigint, values array<double>, counts array<bigint>"
)
VALUE_COUNT_SCHEMA = "device_id string, variable_id string, tick bigint, double_val double, copies bigint"
SEED_SCHEMA = "device_id string, variable_id string, model string"
FORECAST_SCHEMA = (
    "device_id string, variable_id string, tick bigint, expected double, scale double"
)
SCORED_READING_SCHEMA = (
    "log_offset bigint, device_id string, variable_id string, event_time timestamp, "
    "double_val double, expected double, score double, verdict string, log_date date"
)


def seed_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table that stores each series' initial model as JSON."""
    return ParquetTable(spark, path, SEED_SCHEMA)


def score_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, SCORED_READING_SCHEMA, ["log_date"])


def seed_models(history: DataFrame, seeds: ParquetTable) -> None:
    """Initialize each series' model from its hour-of-day medians so that it can skip warm-up."""
    hourly_stats = (
        measurements(history)
        .groupBy(*SERIES_KEY, block_of_day("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("size"), *_centre_and_spread_columns())
    )
    median_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "centre")))
    series_stats = (
        hourly_stats.where(F.col("size") >= 3)
        .groupBy(*SERIES_KEY)
        .agg(
            F.median("centre").alias("level"),
            F.median("spread").alias("scale"),
            F.count("*").alias("ticks"),
            median_by_hour.alias("usual"),
        )
    )
    hourly_effects = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(
            F.try_element_at("usual", hour) - F.col("level"), F.lit(0.0)
        ),
    )
    model = F.struct("level", hourly_effects.alias("hours"), "scale", "ticks")
    seeds.overwrite(series_stats.withColumn("model", F.to_json(model)))


def start_adaptive_scoring(
    spark: SparkSession,
    readings: Log,
    seeds: ParquetTable,
    scores: ParquetTable,
    options: StreamOptions,
    threshold: float = 6.0,
    max_clock_skew: timedelta = HOUR,
) -> StreamingQuery:
    """Append every measurement with its ``expected`` value, ``score`` and ``verdict``.

    The verdict is 'normal' or 'anomalous'; 'warming_up' if a series has too little history; or
    'untimely' if event time is too far from arrival time, which also excludes it from training.
    Seeds are read once and apply only to series that have no model yet.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            new_readings = batch_df.dropna(subset="double_val").select(
                *bucketed_df.columns
            )
            forecasts = batch_df.dropna(subset="scale").select(
                *SERIES_KEY, "tick", "expected", "scale"
            )
            batch.append_to(scores, _score_readings(new_readings, forecasts, threshold))

    tick = F.when(
        is_timely(max_clock_skew, max_clock_skew),
        bucket_number("log_time", TICK_DURATION),
    )
    bucketed_df = measurements(
        decode_readings(options.subscribe(spark, readings))
    ).select(
        "log_offset",
        *READING_KEY,
        "double_val",
        tick.alias("tick"),
        utc_date("log_time").alias("log_date"),
    )
    with_forecasts = bucketed_df.unionByName(
        _compute_forecasts(bucketed_df, seeds), allowMissingColumns=True
    )
    return start_foreach_batch(with_forecasts, options, scores, process_batch)


def _centre_and_spread_columns() -> list[Column]:
    quartiles = F.percentile_approx("double_val", [0.25, 0.5, 0.75])
    spread = (quartiles[2] - quartiles[0]) / (2 * MAD_PER_SIGMA)
    return [quartiles[1].alias("centre"), spread.alias("spread")]


def _score_readings(
    readings: DataFrame, forecasts: DataFrame, threshold: float
) -> DataFrame:
    verdict = (
        F.when(F.col("tick").isNull(), "untimely")
        .when(F.col("score").isNull(), "warming_up")
        .when(F.abs("score") > threshold, "anomalous")
        .otherwise("normal")
    )
    return (
        join_salted(readings, forecasts, [*SERIES_KEY, "tick"], "log_offset", "left")
        .withColumn("score", (F.col("double_val") - F.col("expected")) / F.col("scale"))
        .withColumn("verdict", verdict)
    )


def _compute_forecasts(bucketed_df: DataFrame, seeds: ParquetTable) -> DataFrame:
    """Forecast each series and tick in a batch, using the model as of the start of that tick."""
    seeds.root.create()
    seed_stream = bucketed_df.sparkSession.readStream.schema(seeds.schema).parquet(
        seeds.path
    )
    value_counts = (
        bucketed_df.select(*SERIES_KEY, "tick", "double_val")
        .dropna()
        .mapInArrow(_preaggregate_value_counts, VALUE_COUNT_SCHEMA)
    )
    by_series = value_counts.unionByName(seed_stream, allowMissingColumns=True).groupBy(
        *SERIES_KEY
    )
    return by_series.applyInPandasWithState(
        _forecast_series, FORECAST_SCHEMA, MODEL_STATE_SCHEMA, "append", "NoTimeout"
    )


def _preaggregate_value_counts(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each value per series and tick before the shuffle."""
    keys = [*SERIES_KEY, "tick", "double_val"]
    while record_batches := list(islice(chunks, CHUNKS_PER_AGGREGATION)):
        groups = pa.Table.from_batches(record_batches).group_by(keys, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).select([*keys, "count_all"])
        yield from counts.rename_columns([*keys, "copies"]).to_batches()


def _compute_quartiles(value_counts: Counter[float]) -> list[float]:
    """Compute Q1, the median and Q3 from value counts using the nearest-rank method."""
    values = sorted(value_counts)
    cumulative_counts = list(accumulate(value_counts[value] for value in values))
    return [
        values[bisect_left(cumulative_counts, cumulative_counts[-1] * n / 4)]
        for n in (1, 2, 3)
    ]


def _forecast_series(
    series: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Forecast a series' new ticks and train on all but the latest, which remains open."""
    *model_fields, open_tick, values, counts = state.getOption or (
        *UNTRAINED_MODEL.values(),
        None,
        [],
        [],
    )
    model = dict(zip(UNTRAINED_MODEL, model_fields))
    counts_by_tick = defaultdict(Counter)
    if values:
        counts_by_tick[open_tick].update(dict(zip(values, counts)))
    for pdf in parts:
        for tick, value, count, seed in zip(
            pdf.tick, pdf.double_val, pdf.copies, pdf.model
        ):
            if not isinstance(seed, str):
                counts_by_tick[int(tick)][value] += int(count)
            elif not state.exists:
                model |= json.loads(seed)
    model |= {name: float(model[name]) for name in ("level", "scale")}
    model["hours"] = list(map(float, model["hours"]))

    forecasts = []
    latest_tick = max(counts_by_tick, default=None)
    for tick in sorted(counts_by_tick):
        hour = tick // (HOUR // TICK_DURATION) % HOURS_PER_DAY
        expected = model["level"] + model["hours"][hour]
        scale = max(model["scale"], MIN_RELATIVE_SCALE * abs(expected), MIN_SCALE)
        if model["ticks"] >= WARM_UP_TICKS:
            forecasts.append((*series, tick, expected, scale))
        if tick < latest_tick:
            q1, median, q3 = _compute_quartiles(counts_by_tick[tick])
            _update_model(
                model, hour, median - expected, (q3 - q1) / (2 * MAD_PER_SIGMA), scale
            )

    open_counts = counts_by_tick.get(latest_tick, {})
    state.update(
        (*model.values(), latest_tick, list(open_counts), list(open_counts.values()))
    )
    if forecasts:
        yield pd.DataFrame(
            forecasts, columns=[*SERIES_KEY, "tick", "expected", "scale"]
        )


def _update_model(
    model: dict, hour: int, error: float, spread: float, scale: float
) -> None:
    """Update the model in place from one tick's forecast ``error``."""
    model["ticks"] += 1
    clip_limit = (
        CLIP_AT_SCALES * scale if model["ticks"] > WARM_UP_TICKS else float("inf")
    )
    direction = int(error > clip_limit) - int(error < -clip_limit)
    model["surprises"] = (
        model["surprises"] + direction
        if direction * model["surprises"] > 0
        else direction
    )
    if model["ticks"] == 1 or abs(model["surprises"]) >= LEVEL_SHIFT_TICKS:
        model["level"] += error
        model["surprises"] = 0
        return
    clipped_error = max(-clip_limit, min(clip_limit, error))
    model["level"] += LEVEL_LEARNING_RATE * clipped_error
    model["hours"][hour] += HOURLY_LEARNING_RATE * clipped_error
    rate = max(SCALE_LEARNING_RATE, 1 / (model["ticks"] - 1))
    rms_error = min(clip_limit, math.hypot(error, spread))
    model["scale"] = math.hypot(
        math.sqrt(1 - rate) * model["scale"], math.sqrt(rate) * rms_error
    )
