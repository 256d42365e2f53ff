"""Helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.plans.etl import remove_own_output
from clicktrail.session import fresh_path

#: Groups with more than one row in so many are joined without a shuffle; there are always fewer than this.
LARGE_GROUPS = 1_000
#: Where this process has written the tables that `stored` returned.
WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: The same paths, of tables written by this thread, as long as the tables are there.
OWN = threading.local()
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared folder and read back: it is computed once, and its lineage ends there."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    WRITTEN[table] = path
    OWN.paths = [*getattr(OWN, "paths", []), path]
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that `stored` returned, once nothing reads it any more."""
    path = WRITTEN.pop(table)
    remove_own_output(table.sparkSession, path)
    OWN.paths = [other for other in OWN.paths if other != path]


def keep_only(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """A function that takes a stored table and removes all others this thread has stored from now on."""
    before = set(getattr(OWN, "paths", []))

    def keep(table: DataFrame) -> DataFrame:
        for path in OWN.paths:
            if path not in before and path != WRITTEN[table]:
                remove_own_output(spark, path)
        OWN.paths = [path for path in OWN.paths if path in before or path == WRITTEN[table]]
        return table

    return keep


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Each of `rows` with the one row of `groups` that has its key; `size` counts the rows of a group.

    Rows of a large group stay in the tasks that read them, so none of them gathers a
    group. Both tables are read twice and should be stored.
    """
    is_large = F.col(size) * LARGE_GROUPS > rows.count()
    large = F.broadcast(groups.filter(is_large))
    others = rows.join(large, key, "left_anti").join(groups.filter(~is_large), key)
    return rows.join(large, key).unionByName(others)


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty for NULL, for tasks that work on bytes."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    `lower` does just that to a text without other letters, and much faster.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
