"""Batch keys from record time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_start(ts, seconds: int = 5) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``.

    Floors towards minus infinity, so a record at 1969-12-31 23:59:59.999 falls in the
    interval starting 23:59:55.  Equal to ``window(ts, "5 seconds").start`` but usable as a
    plain grouping column in batch and streaming plans alike.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
