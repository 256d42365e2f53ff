"""Landed CSV files, consumed as line records (file_name, line_no, line).

Line 1 of every file is its header; blank lines carry nothing. Every other
line is a data line and yields one raw row, parsed on its own with Spark
expressions, so a file's lines are spread over many tasks and no file has to
fit in one. Per-file reports are grouped aggregates keyed by file_name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.csvline import BOM, parse_csv_fields, split_csv_line
from clicktrail.functions.time import parse_event_time
from clicktrail.schema import CSV_HEADER, RAW_COLUMNS


def is_data_line(line_no: Column | None = None, line: Column | None = None) -> Column:
    """Everything but line 1 and empty lines.

    Lines read without their header have no line number.
    """
    n = F.col("line_no") if line_no is None else line_no
    t = F.col("line") if line is None else line
    return (n.isNull() | (n > 1)) & (t != "")


def landing_date(file_name: Column | str = "file_name") -> Column:
    """The yyyy-MM-dd folder in a landed file's path, as a date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    folder = F.regexp_extract(c, r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.try_to_date(folder, "yyyy-MM-dd")


def with_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Every line, header and blank lines included, with its nine typed raw columns and a `_malformed` flag.

    Columns named in `keep` stay beside them.

    The fields come from generators, through which no filter is moved: each line is split
    once, however many columns and conditions are built on its fields.
    """
    own = ("file_name", "line_no", "line", *keep)
    split = lines.select(*own, F.explode(F.array(split_csv_line("line"))).alias("_split"))
    fields = parse_csv_fields("_split")
    return split.select(*own, F.inline(F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))))


def parse_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Data lines with their nine typed raw columns and a `_malformed` flag.

    Keeps file_name, line_no, line and the columns named in `keep` so that callers
    can route or report lines; drops line 1 and blank lines.
    """
    return with_fields(lines.filter(is_data_line()), *keep)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Raw rows from landed lines, as a permissive fixed-schema CSV reader yields them.

    Every data line gives one row, malformed or not: missing fields and
    unparsable numbers become NULL, surplus fields are dropped, and a header
    repeated inside a file becomes a row of its own words.
    """
    return parse_lines(lines).select(*RAW_COLUMNS)


def malformed_split(lines: DataFrame) -> DataFrame:
    """Per file: data lines, well-formed lines and malformed lines; 0 for a file without data lines."""
    data, malformed = is_data_line(), F.col("_malformed")
    return with_fields(lines).groupBy("file_name").agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(data & ~malformed).alias("good_lines"),
        F.count_if(data & malformed).alias("malformed_lines"),
    )


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed raw rows, malformed lines as file_name and exact text)."""
    parsed = parse_lines(lines)
    good = parsed.filter(~F.col("_malformed")).select(*RAW_COLUMNS)
    bad = parsed.filter(F.col("_malformed")).select("file_name", "line")
    return good, bad


def landed_file_validation(lines: DataFrame) -> DataFrame:
    """Per file: header check, line counts, blank lines, repeated headers, malformed lines.

    header_ok compares line 1, after one leading byte-order mark is dropped,
    with the expected header exactly. A file without a line 1 fails it.
    """
    first = F.when(F.col("line_no") == 1, F.col("line"))
    unmarked = F.when(first.startswith(BOM), F.substring(first, 2, 1 << 30)).otherwise(first)
    data, malformed = is_data_line(), F.col("_malformed")
    return with_fields(lines).groupBy("file_name").agg(
        F.coalesce(F.max(unmarked == CSV_HEADER), F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("line") == "").alias("blank_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") == CSV_HEADER)).alias("repeated_headers"),
        F.count_if(data & malformed).alias("malformed_lines"),
        F.count_if(data & ~malformed).alias("good_lines"),
    )


def late_rows_by_file(lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per file: scanned rows, rows with a valid time, and rows from well before landing.

    A row is late when its event date lies more than `late_after_days` days
    before the landing date named in the file's path. A file without data lines
    has 0 of each.
    """
    data = is_data_line()
    parsed = with_fields(lines).select(
        "file_name",
        landing_date("file_name").alias("landing_date"),
        data.alias("data"),
        F.when(data, parse_event_time("timestamp")).alias("ts"),
    )
    late = F.col("ts").isNotNull() & (
        F.date_diff(F.col("landing_date"), F.to_date("ts")) > late_after_days
    )
    return parsed.groupBy("file_name", "landing_date").agg(
        F.count_if("data").alias("rows"),
        F.count("ts").alias("timed"),
        F.count_if(late).alias("late"),
        F.min("ts").alias("oldest_event"),
    )


def is_first_line(block_start: Column, file: Column) -> Column:
    """Whether a row read from text files is its file's first line.

    A task reads lines in order, so that is the row at which a file's first block begins.
    The function sees only two numbers per line; not being deterministic, it sees all
    lines, before any filter.
    """

    @F.arrow_udf("boolean")
    def begins(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        before = None
        for starts, files in batches:
            start, number = starts.to_numpy(), files.to_numpy()
            changed = np.ones(len(start), bool)
            changed[1:] = (start[1:] != start[:-1]) | (number[1:] != number[:-1])
            if len(start):
                changed[0] = before != (start[0], number[0])
                before = start[-1], number[-1]
            yield pa.array(changed & (start == 0))

    return begins.asNondeterministic()(block_start, F.xxhash64(file))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every text file below a folder as line records; each file's first line is its header and left out.

    The first line goes even if it is empty, and every other line keeps its exact text.
    Line numbers are not known. A missing folder raises.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    path, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    numbered = lines.select(path.alias("file_name"), "value", is_first_line(start, path).alias("first"))
    return numbered.filter(~F.col("first")).select(
        "file_name", F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line")
    )
