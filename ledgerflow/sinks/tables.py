"""Stored report tables, one folder per period.

A period's rows live in ``<table>/period=<start>_<end>``.  Writing a period
replaces that folder, also when there are no rows, and leaves the other periods
alone.  A job stopped halfway and run again, or run twice, leaves the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.config import Period
from ledgerflow.functions.expressions import SHORT_DATE


def _moment(text: str) -> dt.datetime:
    short = SHORT_DATE.fullmatch(text)
    if short:
        year, month, day = map(int, short.groups())
        return dt.datetime(year + (2000 if year < 50 else 1900), month, day)
    return dt.datetime.fromisoformat(text)


def period_key(period: Period) -> str:
    """A path-safe name, the same for every way to write the bounds:
    ``20231001T000000000000_20231015T000000000000`` (with microseconds)."""
    bounds = (_moment(text.strip()) for text in (period.start, period.end))
    return "_".join(f"{b:%Y%m%dT%H%M%S%f}" for b in bounds)


def write_period(df: DataFrame, path: str, period: Period) -> None:
    """Replace the period's rows in the stored table at ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/period={period_key(period)}")


def read_period(spark: SparkSession, path: str, period: Period, schema: StructType) -> DataFrame:
    """The stored rows of one period."""
    return spark.read.schema(schema).parquet(f"{path}/period={period_key(period)}")
