"""Query DataFrames in SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each DataFrame as a temporary view under its keyword.

    The views last until the SQL has been analysed. A temporary view of the
    session's own that has such a name is back afterwards.
    """
    hidden = {name: spark.table(name) for name in tables if any(t.isTemporary for t in spark.catalog.listTables(pattern=name))}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)
