"""The corpus pipeline from documents to packed sequences, on documents made up for the test."""

from __future__ import annotations

import glob
import random

import corpus_pipeline
from clicktrail.llm.common import stored
from clicktrail.session import shared_dir

COLUMNS = "doc_id bigint, text string, source string, score double"  # the last one clashes with a name inside


def prose(seed: int, n: int = 120) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeiounrstl") for _ in range(rnd.randrange(2, 9))) for _ in range(n)) + "."


def tables(spark, folder: str, documents: list[tuple], labels: list[tuple], benchmark: list[tuple]) -> str:
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_its_documents(spark, tmp_path):
    good = [(i, prose(i), "s", 1.0) for i in range(60)]
    junk = [(100 + i, "@@ ## $$ %% " * (30 + i), "s", 1.0) for i in range(40)]
    leak = prose(7_000, 15)
    odd = [(200, good[0][1].upper().lower(), None, None), (201, good[1][1] + " " + prose(1, 1), None, None), (202, prose(8_000) + " " + leak, "s", None), (None, prose(9_000), None, None)]
    labels = [(i, int(i < 100), 0) for i, *_ in good[:50] + junk[:30]]
    folder = tables(spark, str(tmp_path / "in"), good + junk + odd, labels, [("q", leak)])
    mine = stored(spark.range(3), "another-job")
    packed = corpus_pipeline.run(spark, folder)
    kept = {row.doc_id for row in packed.collect()}
    assert kept & set(range(100, 140)) == set() and 202 not in kept and None in kept
    assert len(kept & {0, 200}) == 1 and set(range(2, 60)) <= kept
    left = {path.split("/")[-2] for path in glob.glob(f"{shared_dir(spark).removeprefix('file:')}/clicktrail/corpus-*/*")}
    assert left == {"corpus-packing"} and mine.count() == 3  # nothing but the result is left behind


def test_empty_tables(spark, tmp_path):
    folder = tables(spark, str(tmp_path / "empty"), [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
