"""Person extracts as delivered: semicolon-delimited text files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from ..operators.missing import add_all

#: An empty field is null; a field with separators, quotes or line breaks is quoted.
FORMAT = {"sep": ";", "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
          "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_persons_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a person extract into typed columns, found by their names in the header.

    Text stays as it is, white space, quotes and line breaks included; empty text
    and NaN become null. A column that the file lacks, or a value that doesn't fit
    its type, raises an error.
    """
    raw = spark.read.options(**FORMAT).option("multiLine", True).csv(path)
    columns = []
    for field in schema.fields:
        value = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
        if not isinstance(field.dataType, StringType):
            value = value.cast(field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = F.when(~F.isnan(value), value)
        columns.append(value.alias(field.name))
    return raw.select(*columns)


def with_filled(df: DataFrame, features: list[str]) -> DataFrame:
    """Add ``filled``, the number of ``features`` that have a value in the row."""
    return df.withColumn("filled", add_all([F.col(f).isNotNull().cast("int") for f in features]))
