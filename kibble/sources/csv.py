"""CSV readers and writer for the shop's file exchange.

Quotes are escaped by doubling them (``escape='"'``) on read and on write, so fields with
commas, quotes and line breaks survive a round trip. A declared schema skips the extra
inference pass over the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QUOTING = {"quote": '"', "escape": '"'}
# On read, an unquoted empty field is NULL and a quoted empty field is the empty string:
# the NULL marker is a character that never occurs alone in the shop's text.
_READ_NULLS = {"nullValue": "\u0000"}
# On write, spaces at either end of a field are kept.
_WRITE_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV whose quoted fields may span lines; every column is text unless a
    schema says otherwise. No type inference."""
    reader = spark.read.options(header=True, multiLine=True, inferSchema=False, **_QUOTING, **_READ_NULLS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV read with a declared schema, or with inferred types when none is given.
    Quoted values may hold line breaks, and whole numbers may be written with decimals (``4721.0``)."""
    reader = spark.read.options(header=True, multiLine=True, **_QUOTING, **_READ_NULLS)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    whole = {f.name for f in schema if isinstance(f.dataType, T.LongType)}
    text = T.StructType([T.StructField(f.name, T.StringType() if f.name in whole else f.dataType, True) for f in schema])
    return reader.schema(text).csv(path).select(*[
        F.col(c).try_cast("decimal(38,6)").cast("long").alias(c) if c in whole else F.col(c) for c in schema.fieldNames()])


def read_csv_headerless(
    spark: SparkSession, path: str, columns: Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    """A CSV without header; its columns are named ``columns`` in order."""
    if schema is None:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = spark.read.options(header=False, **_QUOTING, **_READ_NULLS).schema(schema).csv(path)
    return df.toDF(*columns)


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = True) -> None:
    """Write ``df`` as a CSV folder, replacing what is there. Timestamps carry no zone;
    NULL is written as an empty field and the empty string as ``""``.

    ``single_file`` funnels the data through one task; leave it off for large tables.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .options(header=header, timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]", **_QUOTING,
                 **_WRITE_SPACES)
        .csv(path))
