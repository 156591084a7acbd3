"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import run_id, shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then read files that outlive any executor instead of
    computing ``df`` again.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/ledgerflow/llm/{name}-{run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: splits rows into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def with_fields(schema: StructType, ddl: str) -> StructType:
    """A new schema with the fields of ``ddl`` after those of ``schema``."""
    return StructType([*schema.fields, *StructType.fromDDL(ddl).fields])
