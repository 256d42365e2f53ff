"""Jobs over landed CSV files, held as line records in `click_lines.parquet`.

Next to each job sits the same question in DuckDB SQL over a view named
`click_lines`; it splits a line by matching each field after a leading comma,
which agrees with the Spark field pattern on well-quoted lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.plans.reports import CLEAN_EVENTS_SQL
from clicktrail.session import fresh_path
from clicktrail.sources import files, landed
from clicktrail.sources.tables import click_lines

# Data lines parsed into the nine raw columns plus a malformed flag.
PARSED_LINES_SQL = r"""
WITH d AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM click_lines WHERE line_no > 1 AND line <> ''
), t AS (
  SELECT *, list_transform(f, lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"')
            AND ends_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
            ELSE x END, '')) AS v
  FROM d
), p AS (
  SELECT file_name, line_no, line, len(f) AS n_fields,
         v[1] AS user_id, v[2] AS session_id, v[3] AS action, v[4] AS "timestamp",
         v[5] AS region, v[6] AS device, v[7] AS dur_txt, v[8] AS product_id, v[9] AS price_txt
  FROM t
), q AS (
  SELECT *,
    CASE WHEN regexp_full_match(dur_txt, '[+-]?[0-9]+') THEN TRY_CAST(dur_txt AS INTEGER) END
      AS duration_sec,
    CASE WHEN regexp_full_match(price_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(price_txt AS DOUBLE) END AS price
  FROM p
)
SELECT file_name, line_no, line, user_id, session_id, action, "timestamp", region, device,
       duration_sec, product_id, price,
       (n_fields <> 9 OR (dur_txt IS NOT NULL AND duration_sec IS NULL)
        OR (price_txt IS NOT NULL AND price IS NULL)) AS malformed
FROM q
"""

_WITH_PARSED = f"WITH parsed AS ({PARSED_LINES_SQL})\n"

CSV_SCAN_SQL = _WITH_PARSED + """
SELECT user_id, session_id, action, "timestamp", region, device, duration_sec, product_id, price
FROM parsed
"""


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files read into the nine typed raw columns, every data line kept."""
    return landed.csv_scan(click_lines(spark, base_dir))


MALFORMED_SPLIT_SQL = _WITH_PARSED + """
SELECT file_name, count(malformed) AS data_lines, count(*) FILTER (WHERE NOT malformed) AS good_lines,
       count(*) FILTER (WHERE malformed) AS malformed_lines
FROM (SELECT DISTINCT file_name FROM click_lines) LEFT JOIN parsed USING (file_name) GROUP BY file_name
"""


def malformed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: data lines, well-formed and malformed."""
    return landed.malformed_split(click_lines(spark, base_dir))


QUARANTINE_MALFORMED_SQL = _WITH_PARSED + "SELECT file_name, line FROM parsed WHERE malformed"


def quarantine_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write malformed lines to a quarantine folder and return its content.

    The folder is written only when some line is malformed; otherwise the
    result is empty.
    """
    _good, bad = landed.split_malformed(click_lines(spark, base_dir))
    path = fresh_path(spark, "quarantine")
    if bad.isEmpty():
        return bad
    files.write_quarantine(bad, path)
    return files.read_quarantine(spark, path)


LANDED_FILE_VALIDATION_SQL = _WITH_PARSED + """
, f AS (
  SELECT file_name,
    coalesce(bool_or(CASE WHEN line_no = 1 THEN
      (CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END)
      = 'user_id,session_id,action,timestamp,region,device,duration_sec,product_id,price' END),
      false) AS header_ok,
    count(*) AS total_lines, count(*) FILTER (WHERE line = '') AS blank_lines,
    count(*) FILTER (WHERE line_no > 1 AND line =
      'user_id,session_id,action,timestamp,region,device,duration_sec,product_id,price')
      AS repeated_headers
  FROM click_lines GROUP BY file_name
), m AS (
  SELECT file_name, count(*) FILTER (WHERE malformed) AS malformed_lines,
         count(*) FILTER (WHERE NOT malformed) AS good_lines
  FROM parsed GROUP BY file_name
)
SELECT f.file_name, header_ok, total_lines, blank_lines, repeated_headers,
       coalesce(malformed_lines, 0) AS malformed_lines, coalesce(good_lines, 0) AS good_lines
FROM f LEFT JOIN m USING (file_name)
"""


def landed_file_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: header check and line counts, before loading."""
    return landed.landed_file_validation(click_lines(spark, base_dir))


LATE_ROWS_BY_FILE_SQL = _WITH_PARSED + """
, e AS (
  SELECT file_name,
    TRY_CAST(regexp_extract(file_name, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)
      AS landing_date,
    CASE WHEN regexp_full_match("timestamp",
      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts, malformed
  FROM (SELECT DISTINCT file_name FROM click_lines) LEFT JOIN parsed USING (file_name)
)
SELECT file_name, landing_date, count(malformed) AS rows, count(ts) AS timed,
       count(*) FILTER (WHERE ts IS NOT NULL AND landing_date - CAST(ts AS DATE) > 2) AS late,
       min(ts) AS oldest_event
FROM e GROUP BY file_name, landing_date
"""


def late_rows_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows describing events from more than two days before landing."""
    return landed.late_rows_by_file(click_lines(spark, base_dir))


# Cleaning applied to every scanned data line, and to well-formed lines only.
CLEAN_SCANNED_SQL = CLEAN_EVENTS_SQL.replace("FROM click_events", f"FROM ({CSV_SCAN_SQL})")
CLEAN_WELL_FORMED_SQL = CLEAN_EVENTS_SQL.replace(
    "FROM click_events", f"FROM ({CSV_SCAN_SQL} WHERE NOT malformed)"
)
