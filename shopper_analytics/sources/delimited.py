"""Readers for delivered CSV files on disk.

Four ways of reading the same kind of file, for the jobs that need them:
by position with an explicit schema, header-named with every column as
text, with inferred types, and by file-name pattern from a mixed folder.
Malformed fields read as null (``PERMISSIVE``); pass ``mode='FAILFAST'``
to stop at the first bad row instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_positional(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    sep: str = ",",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Comma-separated fields by position into ``schema``; no quoting, short rows padded with null."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", "")
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; every column is a string named by the header."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """UTF-8 CSV with a header and types inferred from the data (an extra pass over the files)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def scan_by_file_name(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    header: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """One table out of a mixed delivery folder, taken from the files and folders in it whose name contains ``name``.

    A folder's files all count, whatever their own names are. Blank lines are
    skipped by the CSV reader; unrelated files are never opened.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("quote", "")
        .option("mode", mode)
        .option("recursiveFileLookup", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(f"{folder.rstrip('/')}/*{name}*")
    )


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", column: str = "value") -> DataFrame:
    """Split a text column on ``sep`` and read the fields by position into ``schema``.

    Integer fields that are not an optional sign and ASCII digits read as
    null; other types use a null-on-failure cast.
    """
    from ..functions import text

    fields = F.split(F.col(column), sep, -1)
    cols = []
    for i, f in enumerate(schema.fields, start=1):
        raw = text.trim_field(text.field(fields, i))
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            cols.append(text.parse_integer(raw, f.dataType.simpleString()).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.when(raw != "", raw).alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return lines.select(*cols)
