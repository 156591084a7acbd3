"""Tab-separated UTF-8 text for the finance office.

One header line with the column names, one line per row, fields separated by a
tab, NULL as an empty field.  Money keeps two decimals with '.' as separator,
since decimals are written by their plain text form.  The write is split over
the DataFrame's partitions (one file each); a reader takes the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts come back as they were: outer spaces stay, and a text with a tab, a quote or
# a line break is quoted, with its own quotes doubled.
_OPTIONS = {
    "sep": "\t", "header": "true", "encoding": "UTF-8", "nullValue": "", "emptyValue": "", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def export_tsv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as tab-separated text into the folder ``path``.

    Decimal columns are written as plain text so that no exponent form can
    appear.  The folder must not exist yet, unless ``replace`` says that it holds
    an earlier state of the same export.
    """
    cols = [
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode("overwrite" if replace else "errorifexists").options(**_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_tsv`` back with the given schema."""
    return spark.read.schema(schema).options(**_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
