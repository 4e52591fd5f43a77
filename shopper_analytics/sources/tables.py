"""Read the project's tables with explicit schemas.

Explicit schemas skip inference passes, and reading parquet lets Spark push
filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import parse_integer, trim_field
from .delimited import scan_by_file_name, scan_csv_inferred, scan_csv_strings, scan_positional


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of ``user_log``, ``user_info``, ``train_pairs``, ``test_pairs``, ``raw_lines``."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_log")


def user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_pairs")


def test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_pairs")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


#: What the names of a table's delivered CSV files or folders contain.
DELIVERED_AS = {"user_log": "user_log", "user_info": "user_info", "train_pairs": "train", "test_pairs": "test"}


def read_delivered_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` from a folder of delivered CSV files with headers."""
    return scan_by_file_name(spark, folder, DELIVERED_AS[name], schemas.TABLES[name])


def read_delivered_ids(spark: SparkSession, folder: str, name: str, columns: str) -> DataFrame:
    """The integer columns of the table ``name`` from delivered CSV files with headers.

    ``columns`` says how the files are read: ``text`` (all columns as text),
    ``inferred`` (types from the data) or ``positional`` (by place, whatever the
    header says). Well-formed files give the same rows each way.
    """
    path, schema = f"{folder.rstrip('/')}/*{DELIVERED_AS[name]}*", schemas.TABLES[name]
    integers = [field for field in schema.fields if field.dataType.typeName() in ("long", "integer")]
    if columns == "positional":
        return scan_positional(spark, path, schema).select(*(field.name for field in integers))
    rows = {"text": scan_csv_strings, "inferred": scan_csv_inferred}[columns](spark, path)
    return rows.select(*(parse_integer(trim_field(F.col(field.name).cast("string")), field.dataType.simpleString()).alias(field.name) for field in integers))
