"""Small hand-built inputs for the unit tests.

All vehicles, trips, amounts and log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.columns import CITY_CENTRE
from fleetpulse.schemas import MESSAGES

UTC = dt.timezone.utc
# A vehicle just north-east of the centre, in the first minutes of the morning peak.
BASE_EVENT = {
    "trip_id": "ride-1",
    "driver_id": "driver-1",
    "vehicle_id": "van-1",
    "lat": CITY_CENTRE[0] + 0.25,
    "lon": CITY_CENTRE[1] + 0.25,
    "speed": 12.5,
    "status": "on_trip",
    "fare": 1.25,
    "timestamp": "2026-10-01T06:02:00+00:00",
}


def event(**overrides) -> dict:
    e = dict(BASE_EVENT)
    e.update(overrides)
    return e


def at(hh: int, mm: int, ss: int = 0, day: int = 1, month: int = 10) -> str:
    return dt.datetime(2026, month, day, hh, mm, ss, tzinfo=UTC).isoformat()


def messages(spark: SparkSession, bodies: list, start_offset: int = 0, partition: int = 0, arrivals=None) -> DataFrame:
    """A landed topic from message bodies: dicts become JSON, strings stay as given."""
    rows = []
    for i, b in enumerate(bodies):
        if isinstance(b, dict):
            value = json.dumps(b).encode()
        elif isinstance(b, str):
            value = b.encode()
        else:
            value = None
        key = (b.get("vehicle_id") or "").strip().encode() if isinstance(b, dict) and b.get("vehicle_id") else None
        arrival = arrivals[i] if arrivals else dt.datetime(2026, 10, 1, 12, 0, tzinfo=UTC) + dt.timedelta(seconds=i)
        rows.append((partition, start_offset + i, key, value, arrival))
    return spark.createDataFrame(rows, MESSAGES)


def expense(**overrides) -> dict:
    e = {
        "expense_id": "EXP-2026-09-28-VH-001",
        "vehicle_id": "VH-001",
        "fuel_cost": 20.0,
        "maintenance_cost": 0.0,
        "distance_covered": 150.0,
        "service_flag": "OK",
        "expense_date": "2026-09-28",
        "generated_at": "2026-09-28T23:59:59+00:00",
    }
    e.update(overrides)
    return e


def write_topic_file(folder: str, name: str, bodies: list, start_offset: int = 0, arrivals=None, partition: int = 0) -> None:
    """Land message bodies as one Parquet file of the topic ``<folder>/<name>.parquet``."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    values, keys, times = [], [], []
    for i, b in enumerate(bodies):
        values.append(json.dumps(b).encode() if isinstance(b, dict) else (b.encode() if isinstance(b, str) else None))
        keys.append((b.get("vehicle_id") or "").strip().encode() if isinstance(b, dict) and b.get("vehicle_id") else None)
        times.append(arrivals[i] if arrivals else dt.datetime(2026, 10, 1, 12, 0, tzinfo=UTC) + dt.timedelta(seconds=start_offset + i))
    table = pa.table(
        {
            "kafka_partition": pa.array([partition] * len(bodies), pa.int32()),
            "msg_offset": pa.array(range(start_offset, start_offset + len(bodies)), pa.int64()),
            "msg_key": pa.array(keys, pa.binary()),
            "msg_value": pa.array(values, pa.binary()),
            "broker_ts": pa.array(times, pa.timestamp("us", tz="UTC")),
        }
    )
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet", f"part-{start_offset:08d}.parquet")
    pq.write_table(table, path)
    # A file stream takes files in modification-time order; files written within the same
    # clock tick would otherwise arrive in any order, so space them out by offset.
    stamp = 1_700_000_000 + start_offset
    os.utime(path, (stamp, stamp))
