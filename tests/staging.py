"""Small topic logs written by the tests, one Parquet file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

ENVELOPE_ARROW = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)

T0 = dt.datetime(2026, 3, 2, 1, 0, 0, tzinfo=dt.timezone.utc)


def record(topic, value, offset, partition=0, key=None, seconds=0.0):
    """One envelope row; ``value`` and ``key`` may be str, bytes or None."""
    enc = (lambda v: v.encode() if isinstance(v, str) else v)
    return {
        "key": enc(key),
        "value": enc(value),
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": T0 + dt.timedelta(seconds=seconds),
        "timestampType": 1,
    }


def write_batch(folder: str, index: int, rows: list[dict]) -> str:
    """Write rows as the next file of a landed log; later files get later times."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=ENVELOPE_ARROW), path)
    stamp = time.time() - 1000 + index
    os.utime(path, (stamp, stamp))
    return path
