"""Region names that are one name in several spellings."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def caseless(text: str) -> str:
    """Equal for two texts exactly if they match in all but case and composed or decomposed form."""
    folded = unicodedata.normalize("NFD", text.strip(" ")).casefold()
    return unicodedata.normalize("NFD", folded)


def region_spellings(events: DataFrame) -> DataFrame:
    """One row per region text as stored, with the most frequent spelling of its name.

    Texts are one name if they differ only in outer spaces, case or Unicode form; accents
    and inner spaces count. Of equally frequent spellings the least by code point is the
    main one. Events are counted per text first, so names are compared once per text.
    """

    def with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [None if text is None else caseless(text) for text in batch["region"].to_pylist()]
            yield pa.record_batch([batch["region"], batch["events"], pa.array(names, pa.string())], ["region", "events", "name"])

    counted = events.groupBy("region").agg(F.count(F.lit(1)).alias("events"))
    spelt = counted.mapInArrow(with_names, "region string, events bigint, name string")
    names = spelt.groupBy("name").agg(
        F.min(F.struct(-F.col("events"), "region")).getField("region").alias("main_region"),
        F.sum("events").alias("name_events"),
    )
    same = spelt["name"].eqNullSafe(names["name"])
    return spelt.join(names, same).select("region", "events", "main_region", "name_events")
