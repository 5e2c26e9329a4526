"""Generate a small synthetic snapshot with many edge cases.

Timestamps use coarse steps and values come from short lists, so gaps of exactly three hours,
timestamps on bucket boundaries, ties, duplicates and values exactly on range bounds all occur
frequently. Malformed payloads are intentional.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from gaugeflow.functions.times import EPOCH, HOUR, MICROSECOND, MILLISECOND
from gaugeflow.schemas import LAKE_SCHEMA, LOG_RECORD_SCHEMA
from gaugeflow.sources.snapshot import (
    DEVICE_SETTING_SCHEMA,
    INDEX_DOC_SCHEMA,
    VARIABLE_RANGE_SCHEMA,
)
from tests.support import (
    INF,
    NAN,
    arrow_table,
    at,
    log_records,
    reading,
    reading_payload,
)

DEVICES = ["a", "b", "c", "d", "Ä", "ä ", ""]
FIRST = at(days=-8, hours=-3)
LAST = at(days=2, hours=3)

VALUES = {
    "temperature": [19.5, 20, 21, 22.5, 23, 24, 25, 30, 31],
    "humidity": [0, 30, 44, 45, 46.5, 47, 70, 100],
    "pressure": [950, 1000, 1001, 1003, 1050],
    "power": [0, 100, 250, 251, 600, 1000],
    "co2": [400, 800, 1500, 2499, 2500],
    "energy": [0, 1, 5, 9],
    "battery": [10, 15, 30, 35, 50, 50.5],
    "status": ["running", "idle", " Error", "error", "maintenance", ""],
    "firmware": ["2.1", "2.10"],
    "log": ["Fan STALLED, fan ok", "Lüfter überlastet", "fanfare", "", 'say "hi"\n'],
}
SPARSE_VALUES = {
    "door_open": ["true", " TRUE", "false", "false", "ajar", None],
    "vibration": [
        "[3,-4.5]",
        "[0]",
        "[]",
        '[null,"2","x",[1],1e400]',
        "[1,",
        '{"a":1}',
        7,
        None,
    ],
    "rssi": [-95, -90.5, -90, -70, 0, NAN],
    "RSSI ": [-70],
}
EXTRA_FIELDS = [
    {"origin": "replay"},
    {"origin": 7, "Device_ID": None},
    {"tags": ["a"], "": {}},
]
INVALID_VALUES = [None, NAN, INF, -INF, -999, "n/a", "null"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"42",
    b'[{"device_id": "a"}]',
    b'{"device_id": "a", "ev',
    b"\x1f\x8b\xff",
]
RANGES = [
    ("temperature", "°C", 20.0, 30.0),
    ("humidity", None, 30.0, 70.0),
    ("power", "W", 1000.0, 100.0),
    ("co2", "ppm", 400.0, INF),
    ("battery", "%", 15.0, NAN),
    ("unsent", "m", 0.0, 1.0),
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    lake_rows = _generate_lake_rows(rng)
    tables = {
        "telemetry": (
            lake_rows + _generate_sparse_readings(random.Random(seed), lake_rows),
            LAKE_SCHEMA,
        ),
        "index_docs": (_generate_documents(rng, lake_rows), INDEX_DOC_SCHEMA),
        "reading_messages": (_generate_readings_log(rng, lake_rows), LOG_RECORD_SCHEMA),
        "raw_messages": (_generate_raw_log(rng), LOG_RECORD_SCHEMA),
        "device_settings": (_generate_settings(rng), DEVICE_SETTING_SCHEMA),
        "variable_ranges": (RANGES, VARIABLE_RANGE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(arrow_table(shuffled, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _weighted_choice(rng: random.Random, options: list, weights: list[float]):
    return rng.choices(options, weights)[0]


def _generate_timestamps(rng: random.Random, start: datetime, end: datetime):
    time = start
    while time < end:
        yield time + _weighted_choice(rng, [0, 1, -1], [10, 1, 1]) * MICROSECOND
        time += (
            _weighted_choice(
                rng, [0.25, 0.5, 1, 3, 3.25, 6, 24], [6, 20, 12, 4, 2, 2, 0.3]
            )
            * HOUR
        )


def _generate_messages(rng: random.Random, start: datetime, end: datetime):
    for device in [*DEVICES, None]:
        state = {variable: rng.choice(values) for variable, values in VALUES.items()}
        for time in _generate_timestamps(rng, start, end):
            for variable in rng.sample(list(VALUES), 4):
                state[variable] = rng.choice(VALUES[variable])
            readings = {
                name: value for name, value in state.items() if rng.random() < 0.8
            }
            if rng.random() < 0.2:
                readings[rng.choice(list(VALUES))] = rng.choice(INVALID_VALUES)
            yield device, time, readings


def _generate_lake_rows(rng: random.Random) -> list[tuple]:
    rows = [reading(None, None, None, None), reading("a", None, "power", 5)]
    rows.append(reading("a", at(1), None, 5))
    for time in _generate_timestamps(rng, EPOCH - 4 * HOUR, EPOCH + 4 * HOUR):
        rows += [reading("a", time, name, rng.choice(VALUES[name])) for name in VALUES]
    for device, time, readings in _generate_messages(rng, FIRST, LAST):
        for variable, value in readings.items():
            partition_time = (
                time + _weighted_choice(rng, [0, 24, 72], [60, 2, 1]) * HOUR
            )
            copies = rng.choice([1, 1, 1, 2])
            rows += [reading(device, time, variable, value, partition_time)] * copies
            if rng.random() < 0.05:
                conflicting_value = rng.choice(VALUES[variable] + INVALID_VALUES)
                rows.append(reading(device, time, variable, conflicting_value))
    return [*rows, (*reading("b", at(2), "co2", 800)[:5], 2026, 13, None)]


def _generate_sparse_readings(
    rng: random.Random, lake_rows: list[tuple]
) -> list[tuple]:
    """Generate sparse-variable readings for a sample of lake messages, some of them twice."""
    return [
        reading(device, time, variable, rng.choice(values))
        for variable, values in SPARSE_VALUES.items()
        for device, time, *_ in rng.sample(lake_rows, 200 * len(values))
    ]


def _generate_documents(rng: random.Random, lake_rows: list[tuple]) -> list[tuple]:
    documents = []
    for device, time, variable, string_val, double_val, *_ in lake_rows:
        if time is None or time < at(days=-1, hours=-7):
            continue
        local_iso = time.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat()
        epoch_millis = (time - EPOCH) // MILLISECOND
        fields = reading_payload(device, time, variable, double_val)
        fields.update(
            event_time=rng.choice([time.isoformat(), local_iso, epoch_millis]),
            string_val=string_val,
        )
        if rng.random() < 0.02:
            fields.pop("string_val")
        copies = _weighted_choice(rng, [1, 0, 3], [20, 1, 1])
        documents += [(f"iot-data-{time:%Y_%m_%d}", json.dumps(fields))] * copies
    for extra in EXTRA_FIELDS * 2:
        documents.append(
            (
                "iot-data-2026_01_01",
                json.dumps(reading_payload("a", at(), "co2", 800) | extra),
            )
        )
    return [(doc_id, *document) for doc_id, document in enumerate(documents)]


def _generate_readings_log(rng: random.Random, lake_rows: list[tuple]) -> list[tuple]:
    arrivals = [
        (at(days=2), payload)
        for payload in [*MALFORMED_PAYLOADS, {}, {"event_time": "soon"}]
    ]
    for device, time, variable, string_val, double_val, *_ in rng.sample(
        lake_rows, 150
    ):
        value = rng.choice(
            [string_val if double_val is None else double_val, 7.5, None]
        )
        arrival_time = at(days=2, hours=rng.choice([-1, 0, 1]))
        arrivals.append((arrival_time, reading_payload(device, time, variable, value)))
    for device, time, readings in _generate_messages(
        rng, at(days=2), at(days=3, hours=12)
    ):
        for variable, value in readings.items():
            for _ in range(rng.choice([1, 1, 2])):
                lag = _weighted_choice(
                    rng, [0, 1, 2, 2.25, 24, 25, -1, -1.25], [20, 2, 2, 1, 1, 1, 2, 1]
                )
                arrivals.append(
                    (time + lag * HOUR, reading_payload(device, time, variable, value))
                )
                value = rng.choice([value, value, rng.choice(VALUES[variable])])
    return log_records(sorted(arrivals, key=lambda arrival: arrival[0]))


def _generate_raw_log(rng: random.Random) -> list[tuple]:
    arrivals = [
        (at(days=4), payload)
        for payload in [*MALFORMED_PAYLOADS, {}, {"device_id": "a"}]
    ]
    arrivals.append((at(days=7, hours=3), None))
    for device, time, readings in _generate_messages(rng, at(days=4), at(days=7)):
        readings = {
            name: str(v) if v in (NAN, INF, -INF) else v for name, v in readings.items()
        }
        timestamps = [time.isoformat(), int(time.timestamp()), "boot", None]
        extras = [{}, {"diag": {"a": [1, {}], "b": "[2]"}}, {"diag": "{}"}]
        timestamp = _weighted_choice(rng, timestamps, [30, 1, 1, 1])
        extra = _weighted_choice(rng, extras, [30, 1, 1])
        lag = _weighted_choice(rng, [0, 1, 9, -1], [20, 1, 2, 1])
        message = {"device_id": device, "timestamp": timestamp, **readings, **extra}
        arrivals += [(time + lag * HOUR, message)] * rng.choice([1, 1, 1, 2])
    return log_records(sorted(arrivals, key=lambda arrival: arrival[0]))


def _generate_settings(rng: random.Random) -> list[tuple]:
    variable_lists = [
        None,
        [],
        ["temperature", " Humidity ", "humidity", None, ""],
        ["power", "status"],
    ]
    rows = []
    for device in ["a", "b", "c", "d", "ä", "never", "nor this"]:
        start_times = [
            at(days=rng.randrange(-8, 3), hours=rng.choice([0, 5])) for _ in range(3)
        ]
        for valid_from in [FIRST, *start_times, start_times[-1]]:
            site = _weighted_choice(rng, [1, 2, None], [8, 1, 1])
            interval = rng.choice(
                [1800.0, 3600.0, 7000.0, 0.0015, 86400.0, 0.0, None, NAN]
            )
            variables = rng.choice(variable_lists)
            enabled = rng.random() < 0.8
            rows.append((device, valid_from, site, interval, variables, enabled))
    rows += [(device, at(days=9), 1, 60.0, None, False) for device in ("d", "never")]
    return [(setting_id, *row) for setting_id, row in enumerate(rows)]
