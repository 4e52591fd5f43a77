"""Raw text deliveries: parse, validate, quarantine and load CSV lines by position.

A delivery is a folder of CSV files (log extracts and profile extracts)
plus prose files, available as lines ``(file_name, line_no, value)``. Lines
are split on commas only; each field is trimmed of spaces, tabs and carriage
returns; header lines (first field ``user_id`` after an optional byte-order
mark) and blank lines are skipped. Malformed numbers read as null rather
than failing the job, and validation names the first rule a line breaks.

Everything is column expressions over the lines, so parsing runs in
whole-stage generated code with no Python in the row path, and each file's
lines spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import codes
from ..functions import text as T
from . import popularity

LOG_SOURCE = "user_log"
PROFILE_SOURCE = "user_info"

INTEGER_LOG_FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "cat_id": "bigint",
    "seller_id": "bigint",
    "brand_id": "bigint",
    "action_type": "int",
}


def lines_of(raw: DataFrame, source: str) -> DataFrame:
    """Lines of files whose name contains ``source`` (e.g. 'user_log')."""
    return raw.where(F.col("file_name").contains(source))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with their trimmed fields."""
    with_fields = lines.withColumn("fields", T.split_fields("value"))
    return with_fields.where(~T.is_blank_line("value") & ~T.is_header(F.col("fields")))


def _parse_log_fields(fields) -> list:
    cols = []
    for position, name in enumerate(schemas.LOG_COLUMNS, start=1):
        f = T.field(fields, position)
        if name == "time_stamp":
            cols.append(F.when(f != "", f).alias(name))
        else:
            cols.append(T.parse_integer(f, INTEGER_LOG_FIELDS[name]).alias(name))
    return cols


def parse_log_lines(raw: DataFrame) -> DataFrame:
    """file_name, line_no and the seven typed log columns for every data line of a log file."""
    data = _data_lines(lines_of(raw, LOG_SOURCE))
    return data.select("file_name", "line_no", *_parse_log_fields(F.col("fields")))


def parse_profile_lines(raw: DataFrame) -> DataFrame:
    """file_name, line_no, user_id, age_range, gender of profile lines with a readable user_id."""
    data = _data_lines(lines_of(raw, PROFILE_SOURCE))
    fields = F.col("fields")
    parsed = data.select(
        "file_name",
        "line_no",
        T.parse_integer(T.field(fields, 1), "bigint").alias("user_id"),
        T.parse_integer(T.field(fields, 2), "int").alias("age_range"),
        T.parse_integer(T.field(fields, 3), "int").alias("gender"),
    )
    return parsed.where(F.col("user_id").isNotNull())


def _is_count(field) -> F.Column:
    """A non-negative ASCII integer within 64 bits."""
    return field.rlike(T.UNSIGNED_INTEGER) & field.try_cast("bigint").isNotNull()


def _reason(fields) -> F.Column:
    """The first validation rule a log line breaks, or null for a good line."""
    f = {name: T.field(fields, i) for i, name in enumerate(schemas.LOG_COLUMNS, start=1)}
    empty = {name: (c == "") for name, c in f.items()}
    missing_key = empty["user_id"] | empty["item_id"] | empty["seller_id"]
    bad_id = None
    for name in ["user_id", "item_id", "cat_id", "seller_id", "brand_id"]:
        term = ~empty[name] & ~_is_count(f[name])
        bad_id = term if bad_id is None else (bad_id | term)
    action = f["action_type"]
    bad_action = ~empty["action_type"] & ~(
        action.rlike(T.UNSIGNED_INTEGER) & F.coalesce(action.try_cast("int").isin(*codes.ACTION_CODES), F.lit(False))
    )
    bad_day = ~empty["time_stamp"] & ~codes.is_calendar_mmdd(f["time_stamp"])
    return (
        F.when(F.size(fields) != len(schemas.LOG_COLUMNS), F.lit("field_count"))
        .when(missing_key, F.lit("missing_key"))
        .when(bad_id | bad_action, F.lit("bad_number"))
        .when(bad_day, F.lit("bad_day"))
    )


def classify_log_lines(raw: DataFrame) -> DataFrame:
    """Every log data line with its parsed columns, its original text and its reason (null if good)."""
    data = _data_lines(lines_of(raw, LOG_SOURCE))
    fields = F.col("fields")
    return data.select(
        "file_name",
        "line_no",
        "value",
        *_parse_log_fields(fields),
        _reason(fields).alias("reason"),
    )


def quarantine_log_lines(raw: DataFrame) -> DataFrame:
    """file_name, line_no, value, reason for every log data line that fails validation."""
    return (
        classify_log_lines(raw)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "value", "reason")
    )


def good_log_rows(raw: DataFrame) -> DataFrame:
    """Parsed rows of the lines that pass validation, with their origin."""
    return (
        classify_log_lines(raw)
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", *schemas.LOG_COLUMNS)
    )


def top_items_from_text(raw: DataFrame, k: int = 100) -> DataFrame:
    """rank, item_id, popularity straight from the delivered log lines."""
    return popularity.top_items(parse_log_lines(raw).select(*schemas.LOG_COLUMNS), k)


def top_sellers_young_from_delivery(raw: DataFrame, k: int = 100, ages=codes.YOUNG_AGE_CODES) -> DataFrame:
    """rank, seller_id, popularity among young shoppers, both inputs taken from one delivery.

    Log files and profile files are told apart by file name; prose files
    are ignored.
    """
    log = parse_log_lines(raw).select(*schemas.LOG_COLUMNS)
    info = parse_profile_lines(raw).select(*schemas.PROFILE_COLUMNS)
    return popularity.top_sellers_young(log, info, ages=ages, k=k)


def infer_delivery_schema(raw: DataFrame) -> DataFrame:
    """source, position, column_name, inferred_type for each header column of both sources.

    A column is 'int' when every non-empty field is an integer within 32
    bits, else 'bigint' within 64 bits, else 'double' when every field is a
    decimal number, else 'string' (also when it has no non-empty field). One
    distributed aggregate per (source, position) decides it.
    """
    source = F.when(F.col("file_name").contains(LOG_SOURCE), F.lit(LOG_SOURCE)).when(
        F.col("file_name").contains(PROFILE_SOURCE), F.lit(PROFILE_SOURCE)
    )
    lines = (
        raw.withColumn("source", source)
        .where(F.col("source").isNotNull() & ~T.is_blank_line("value"))
        .withColumn("fields", T.split_fields("value"))
        .withColumn("header", T.is_header(F.col("fields")))
    )
    headers = (
        lines.where("header")
        .groupBy("source")
        .agg(F.min_by(T.split_fields(T.strip_bom("value")), F.struct("file_name", "line_no")).alias("names"))
        .select("source", F.posexplode("names").alias("pos", "column_name"))
        .select("source", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
    )
    fields = (
        lines.where(~F.col("header"))
        .select("source", F.posexplode("fields").alias("pos", "text"))
        .where(F.col("text") != "")
        .select("source", (F.col("pos") + 1).cast("int").alias("position"), "text")
    )
    is_integer = F.col("text").rlike(T.SIGNED_INTEGER)
    stats = fields.groupBy("source", "position").agg(
        F.bool_and(is_integer & F.col("text").try_cast("int").isNotNull()).alias("all_int"),
        F.bool_and(is_integer & F.col("text").try_cast("bigint").isNotNull()).alias("all_bigint"),
        F.bool_and(F.col("text").rlike(T.DECIMAL_NUMBER)).alias("all_double"),
    )
    inferred = (
        F.when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return headers.join(stats, ["source", "position"], "left").select(
        "source", "position", "column_name", inferred.alias("inferred_type")
    )


# Reference SQL (DuckDB dialect) over a table raw_lines(file_name, line_no, value).
# Fields are split on commas and trimmed of space, tab (chr 9) and carriage return (chr 13);
# chr(65279) is the byte-order mark.

_TRIM = "' ' || chr(9) || chr(13)"


def _int_sql(f: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {sql_type}) END"


def _day_ok_sql(t: str) -> str:
    return f"""(regexp_full_match({t}, '[0-9]{{4}}')
      AND TRY_CAST(substr({t}, 1, 2) AS INTEGER) BETWEEN 1 AND 12
      AND TRY_CAST(substr({t}, 3, 2) AS INTEGER) BETWEEN 1 AND
          [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][TRY_CAST(substr({t}, 1, 2) AS INTEGER)])"""


def _data_lines_sql(source: str) -> str:
    return f"""
SELECT file_name, line_no, value, fields FROM (
  SELECT file_name, line_no, value,
         list_transform(string_split(value, ','), lambda f: trim(f, {_TRIM})) AS fields
  FROM raw_lines WHERE contains(file_name, '{source}')) l
WHERE trim(value, {_TRIM}) <> ''
  AND trim(regexp_replace(fields[1], '^' || chr(65279), ''), {_TRIM}) <> 'user_id'
"""


PARSE_LOG_LINES_SQL = f"""
SELECT file_name, line_no,
       {_int_sql("fields[1]", "BIGINT")} AS user_id,
       {_int_sql("fields[2]", "BIGINT")} AS item_id,
       {_int_sql("fields[3]", "BIGINT")} AS cat_id,
       {_int_sql("fields[4]", "BIGINT")} AS seller_id,
       {_int_sql("fields[5]", "BIGINT")} AS brand_id,
       CASE WHEN fields[6] <> '' THEN fields[6] END AS time_stamp,
       {_int_sql("fields[7]", "INTEGER")} AS action_type
FROM ({_data_lines_sql("user_log")}) d
"""

PARSE_PROFILE_LINES_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no,
         {_int_sql("fields[1]", "BIGINT")} AS user_id,
         {_int_sql("fields[2]", "INTEGER")} AS age_range,
         {_int_sql("fields[3]", "INTEGER")} AS gender
  FROM ({_data_lines_sql("user_info")}) d) p
WHERE user_id IS NOT NULL
"""


def _bad_id_sql(i: int) -> str:
    f = f"fields[{i}]"
    return f"({f} <> '' AND NOT coalesce(regexp_full_match({f}, '[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL, false))"


QUARANTINE_LOG_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM (
  SELECT file_name, line_no, value,
         CASE WHEN len(fields) <> 7 THEN 'field_count'
              WHEN fields[1] = '' OR fields[2] = '' OR fields[4] = '' THEN 'missing_key'
              WHEN {" OR ".join(_bad_id_sql(i) for i in range(1, 6))}
                OR (fields[7] <> '' AND NOT coalesce(regexp_full_match(fields[7], '[0-9]+')
                                                    AND TRY_CAST(fields[7] AS INTEGER) IN (0, 1, 2, 3), false))
                THEN 'bad_number'
              WHEN fields[6] <> '' AND NOT coalesce({_day_ok_sql("fields[6]")}, false) THEN 'bad_day'
         END AS reason
  FROM ({_data_lines_sql("user_log")}) d) q
WHERE reason IS NOT NULL
"""

INGEST_LOG_DELIVERY_SQL = f"""
SELECT p.* FROM ({PARSE_LOG_LINES_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({QUARANTINE_LOG_LINES_SQL}) q
                  WHERE q.file_name = p.file_name AND q.line_no = p.line_no)
"""

TOP_ITEMS_FROM_TEXT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, item_id) AS BIGINT) AS rank, item_id, popularity
FROM (SELECT item_id, CAST(count(*) AS BIGINT) AS popularity
      FROM ({PARSE_LOG_LINES_SQL}) p
      WHERE action_type IS NOT NULL AND action_type <> 0 AND item_id IS NOT NULL
      GROUP BY item_id) c
ORDER BY popularity DESC, item_id
LIMIT 100
"""

TOP_SELLERS_YOUNG_FROM_DELIVERY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, seller_id) AS BIGINT) AS rank, seller_id, popularity
FROM (SELECT l.seller_id, CAST(count(*) AS BIGINT) AS popularity
      FROM ({PARSE_LOG_LINES_SQL}) l JOIN ({PARSE_PROFILE_LINES_SQL}) i ON l.user_id = i.user_id
      WHERE i.age_range IN (1, 2, 3) AND (l.action_type IS NULL OR l.action_type <> 0)
        AND l.seller_id IS NOT NULL
      GROUP BY l.seller_id) c
ORDER BY popularity DESC, seller_id
LIMIT 100
"""

INFER_DELIVERY_SCHEMA_SQL = f"""
WITH src AS (
  SELECT CASE WHEN contains(file_name, 'user_log') THEN 'user_log'
              WHEN contains(file_name, 'user_info') THEN 'user_info' END AS source,
         file_name, line_no, value,
         list_transform(string_split(value, ','), lambda f: trim(f, {_TRIM})) AS fields,
         list_transform(string_split(regexp_replace(value, '^' || chr(65279), ''), ','),
                        lambda f: trim(f, {_TRIM})) AS unmarked
  FROM raw_lines),
lines AS (SELECT *, unmarked[1] = 'user_id' AS header FROM src
          WHERE source IS NOT NULL AND trim(value, {_TRIM}) <> ''),
heads AS (SELECT source, arg_min(unmarked, (file_name, line_no)) AS names FROM lines WHERE header GROUP BY source),
cols AS (SELECT source, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM heads),
vals AS (SELECT source, generate_subscripts(fields, 1) AS position, unnest(fields) AS text
         FROM lines WHERE NOT header),
stats AS (
  SELECT source, position,
         bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL) AS all_int,
         bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL) AS all_bigint,
         bool_and(regexp_full_match(text, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS all_double
  FROM vals WHERE text <> '' GROUP BY source, position)
SELECT c.source, CAST(c.position AS INTEGER) AS position, c.column_name,
       CASE WHEN s.all_int THEN 'int' WHEN s.all_bigint THEN 'bigint' WHEN s.all_double THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cols c LEFT JOIN stats s ON c.source = s.source AND c.position = s.position
"""

BUYER_SHARES_FROM_CSV_SQL = f"""
WITH buyers AS (SELECT DISTINCT user_id FROM ({PARSE_LOG_LINES_SQL}) l WHERE action_type = 2 AND user_id IS NOT NULL),
profiles AS (SELECT * FROM ({PARSE_PROFILE_LINES_SQL}) p WHERE user_id IN (SELECT user_id FROM buyers)),
pairs AS (SELECT DISTINCT 'gender' AS attribute, user_id, gender AS code FROM profiles WHERE gender IN (0, 1)
          UNION ALL SELECT DISTINCT 'age_range', user_id, age_range FROM profiles WHERE age_range BETWEEN 1 AND 8),
counts AS (SELECT attribute, code, count(*) AS buyers FROM pairs GROUP BY ALL),
totals AS (SELECT *, sum(buyers) OVER (PARTITION BY attribute) AS total FROM counts)
SELECT attribute, code, buyers, CAST(floor((20000 * buyers + total) / (2 * total)) AS DOUBLE) / 10000 AS proportion
FROM totals
"""
