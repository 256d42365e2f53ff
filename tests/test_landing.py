"""Landed-file jobs, sinks and the batch run, against SQL twins and hand-built files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import clean
from clicktrail.plans import etl, landing, outputs
from clicktrail.sources import files, landed
from clicktrail.schema import RAW_COLUMNS
from clicktrail.sources.tables import LINES_SCHEMA, click_lines
from tests.compare import duck, rows_equal

PAIRS = {
    "csv_scan": (landing.csv_scan, landing.CSV_SCAN_SQL),
    "malformed_split": (landing.malformed_split, landing.MALFORMED_SPLIT_SQL),
    "quarantine_malformed": (landing.quarantine_malformed, landing.QUARANTINE_MALFORMED_SQL),
    "landed_file_validation": (landing.landed_file_validation, landing.LANDED_FILE_VALIDATION_SQL),
    "late_rows_by_file": (landing.late_rows_by_file, landing.LATE_ROWS_BY_FILE_SQL),
    "partitioned_parquet_roundtrip": (
        outputs.partitioned_parquet_roundtrip, outputs.PARTITIONED_PARQUET_ROUNDTRIP_SQL),
    "parquet_roundtrip": (outputs.parquet_roundtrip, outputs.PARQUET_ROUNDTRIP_SQL),
    "raw_csv_export": (outputs.raw_csv_export, outputs.RAW_CSV_EXPORT_SQL),
    "cleaned_date_range_read": (outputs.cleaned_date_range_read, outputs.CLEANED_DATE_RANGE_READ_SQL),
    "clickstream_etl_run": (etl.clickstream_etl_run, etl.CLICKSTREAM_ETL_RUN_SQL),
    "clickstream_etl_run_quarantine": (
        etl.clickstream_etl_run_quarantine, etl.CLICKSTREAM_ETL_RUN_QUARANTINE_SQL),
    "output_audit": (etl.output_audit, etl.OUTPUT_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    job, sql = PAIRS[name]
    ok, why = rows_equal(job(spark, base), duck(base), sql)
    assert ok, f"{name} on {folder}: {why}"


HEADER = "user_id,session_id,action,timestamp,region,device,duration_sec,product_id,price"

# A made-up landed file covering band edges, duplicates, NULL keys and
# malformed lines; the last two lines have too few and too many fields.
EDGE_LINES = [
    "﻿" + HEADER,
    "a,s1,view,2024-01-07 00:00:00,Казань,mobile,59,p01,99.99",
    "a,s1,click,2024-01-07 00:30:00,Казань,mobile,60,p02,100.0",
    "a,s2,purchase,2024-01-07 23:59:59,Самара,desktop,300,p03,500.0",
    "b,s3,view,2024-01-08 10:00:00,Самара,tablet,301,p04,500.01",
    "b,s3,view,2024-01-08 10:00:00,Самара,tablet,301,p04,500.01",
    ",s4,view,2024-01-08 10:05:00,Самара,mobile,1,p05,0.0",
    "",
    "c,,unknown_action,2024-01-08 11:00:00,,smart_watch,10,p06,10.0",
    "c,,view,2024-01-08 11:00:00,Казань,mobile,20,p07,20.0",
    "d,s5,view,2024-01-13 12:00:00,Казань,,600,p08,1000.0",
    "e,s6,view,2024-13-45 25:61:61,Казань,mobile,10,p09,10.0",
    "f,s7,view,2024-01-08 12:00:00,Казань,mobile,0,p10,10.0",
    "g,s8,view,2024-01-08 12:00:00,Казань,mobile,10,p11,-0.01",
    "h,s9,view,2024-01-08 13:00:00,Казань,mobile,-5,p12,10.0",
    "h,s9,view,2024-01-08 13:00:00,Казань,mobile,5,p13,10.0",
    "i,s10,view,2024-01-08 14:00:00,Казань,mobile,oops,p14,10.0",
    "j,s11,view,2024-01-08 14:00:00,Казань,mobile,10",
    'k,s12,view,2024-01-13 15:00:00,"Казань, пос.",mobile,10,"p16?q=""x""",10.0,extra',
    HEADER,
]


@pytest.fixture()
def edge_lines(spark):
    rows = [("inbox/2024-01-14/batch_000_00000.csv", i + 1, t) for i, t in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_edge_file_scan_and_clean(edge_lines):
    scanned = landed.csv_scan(edge_lines)
    assert scanned.count() == 18
    k = scanned.filter(F.col("user_id") == "k").first()
    assert k.region == "Казань, пос." and k.product_id == 'p16?q="x"' and k.price == 10.0
    i = scanned.filter(F.col("user_id") == "i").first()
    assert i.duration_sec is None and i.price == 10.0
    repeated = scanned.filter(F.col("user_id") == "user_id").first()
    assert repeated.duration_sec is None and repeated.price is None and repeated.region == "region"
    cleaned = clean.clean_events(scanned)
    got = sorted(r.product_id for r in cleaned.collect())
    assert got == ["p01", "p02", "p03", "p04", "p05", "p06", "p08", 'p16?q="x"']
    by_id = {r.product_id: r for r in cleaned.collect()}
    assert by_id["p05"].user_id == "unknown_user"
    assert by_id["p06"].region == "Неизвестно" and by_id["p08"].device == "unknown"
    assert (by_id["p01"].session_category, by_id["p02"].session_category) == ("short", "medium")
    assert (by_id["p03"].price_category, by_id["p04"].price_category) == ("medium", "high")
    assert by_id["p01"].event_dayofweek == 1 and by_id["p08"].event_dayofweek == 7


def test_edge_file_validation_and_split(edge_lines):
    v = landed.landed_file_validation(edge_lines).first()
    assert v.header_ok is True
    assert (v.total_lines, v.blank_lines, v.repeated_headers) == (20, 1, 1)
    # i (bad number), j (too few), k (too many), the repeated header
    assert (v.malformed_lines, v.good_lines) == (4, 14)
    good, bad = landed.split_malformed(edge_lines)
    assert bad.count() == 4 and good.count() == 14
    assert clean.clean_events(good).count() == 7


def test_header_with_other_words_fails(spark):
    rows = [("inbox/2024-01-14/b.csv", 1, HEADER.replace("price", "cost")),
            ("inbox/2024-01-14/b.csv", 2, "a,s,view,2024-01-08 10:00:00,r,mobile,5,p,1.5")]
    v = landed.landed_file_validation(spark.createDataFrame(rows, LINES_SCHEMA)).first()
    assert v.header_ok is False and v.good_lines == 1


def test_run_layout_and_reports(spark, edge_lines, scratch):
    manifest = etl.run_clickstream_etl(spark, edge_lines, scratch, run_id="t1")
    counts = {(r.dataset, r.format): r.row_count for r in manifest.collect()}
    assert counts[("cleaned_events", "parquet")] == 8
    assert counts[("daily_activity", "csv")] == 3
    root = etl.run_folder(scratch, "t1")
    days = sorted(os.path.basename(p) for p in glob.glob(root.cleaned.replace("file:", "") + "/event_date=*"))
    assert days == ["event_date=2024-01-07", "event_date=2024-01-08", "event_date=2024-01-13"]
    for name in ("activity_by_region_hour", "device_statistics", "top_users", "daily_activity"):
        parts = glob.glob(root.report(name) + "/part-*.csv")
        assert len(parts) == 1, name
    with open(glob.glob(root.report("daily_activity") + "/part-*.csv")[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "event_date;daily_events;daily_users;daily_revenue"
    assert [ln.split(";")[0] for ln in lines[1:]] == ["2024-01-07", "2024-01-08", "2024-01-13"]
    top = files.read_csv_report(spark, root.report("top_users")).collect()
    assert top[0].user_id == "a" and top[0].rank == "1"
    assert [r.rank for r in top] == [str(i) for i in range(1, len(top) + 1)]
    assert os.path.exists(root.summary)
    assert not os.path.exists(root.quarantine)


def test_quarantine_run_and_audit_of_missing_output(spark, edge_lines, scratch):
    manifest = etl.run_clickstream_etl(spark, edge_lines, scratch, run_id="q1", quarantine=True)
    counts = {(r.dataset, r.format): r.row_count for r in manifest.collect()}
    assert counts[("quarantine", "csv")] == 4 and counts[("cleaned_events", "parquet")] == 7
    root = etl.run_folder(scratch, "q1")
    quarantined = files.read_quarantine(spark, root.quarantine).collect()
    assert HEADER in {r.line for r in quarantined}
    import shutil

    shutil.rmtree(root.report("device_statistics"))
    audit = {(r.dataset, r.format): r for r in etl.audit_run(spark, root.root).collect()}
    assert len(audit) == 10
    missing = audit[("device_statistics", "csv")]
    assert missing.present is False and missing.row_count is None
    assert audit[("cleaned_events", "parquet")].column_count == 15
    assert audit[("summary", "summary")].present is True


def test_no_quarantine_when_nothing_malformed(spark, scratch):
    rows = [("inbox/2024-01-14/b.csv", 1, HEADER),
            ("inbox/2024-01-14/b.csv", 2, "a,s,view,2024-01-08 10:00:00,r,mobile,5,p,1.5")]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    etl.run_clickstream_etl(spark, lines, scratch, run_id="n1", quarantine=True)
    assert not os.path.exists(etl.run_folder(scratch, "n1").quarantine)


def test_empty_and_all_invalid_inputs_keep_schemas(spark, scratch):
    header_only = spark.createDataFrame([("inbox/2024-01-14/h.csv", 1, HEADER)], LINES_SCHEMA)
    manifest = etl.run_clickstream_etl(spark, header_only, scratch, run_id="e1")
    assert {r.row_count for r in manifest.collect()} == {0}
    back = files.read_partitioned_events(spark, etl.run_folder(scratch, "e1").cleaned)
    assert back.count() == 0 and len(back.columns) == 15
    bad = spark.createDataFrame(
        [("inbox/2024-01-14/x.csv", 1, HEADER),
         ("inbox/2024-01-14/x.csv", 2, "a,s,view,2024-13-45 25:61:61,r,mobile,5,p,1.5")],
        LINES_SCHEMA,
    )
    assert clean.clean_events(landed.csv_scan(bad)).count() == 0


def test_real_files_give_the_rows_of_their_lines(spark, tmp_path):
    line = "{},s,view,2024-01-08 10:00:00,r,mobile,5,p,1.5"
    inbox = {  # made-up files: an empty first line, a line of blanks, one line only, no line end, an empty file
        "2024-01-09/a.csv": ["", HEADER, line.format("a1"), "   ", "", line.format("a2")],
        "2024-01-09/b.csv": ["\ufeff" + HEADER, line.format("b1"), HEADER, '"x', line.format(" b2")],
        "2024-01-10/c.csv": [HEADER],
        "2024-01-10/d.csv": [HEADER, *[line.format(f"d{i}") for i in range(3_000)]],
        "2024-01-10/e.csv": [],
    }
    rows = []
    for name, lines in inbox.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        rows += [(name, i, text) for i, text in enumerate(lines, 1)]
    recorded = landed.csv_scan(spark.createDataFrame(rows, LINES_SCHEMA))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (before, "20000"):  # files in one task, and a file in several
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        read = landed.csv_scan(landed.read_landed_files(spark, str(tmp_path)))
        assert sorted(map(repr, read.collect())) == sorted(map(repr, recorded.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landed.read_landed_files(spark, str(tmp_path / "missing")).count()


def test_csv_report_roundtrip_casts_back(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    back = outputs.csv_report_roundtrip(spark, base)
    assert all(t == "string" for _, t in back.dtypes)
    from clicktrail.plans import reports

    want = reports.top_users(spark, base).collect()
    got = back.collect()
    assert [r.rank for r in got] == [str(r.rank) for r in want]
    for g, w in zip(got, want):
        assert g.user_id == (w.user_id.strip() or None) and int(g.total_sessions) == w.total_sessions
        assert abs(float(g.total_spent) - w.total_spent) <= 1e-9 * max(1.0, abs(w.total_spent))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_file_reader_agrees_with_line_parser(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    lines = click_lines(spark, base)
    # One folder per landed file, its lines in order in a single part file.
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("line", "file_name")
        .write.partitionBy("file_name")
        .text(scratch + "/inbox")
    )
    from_files = files.read_raw_csv(spark, scratch + "/inbox").select(*RAW_COLUMNS)
    from_lines = landed.csv_scan(lines)
    assert from_files.exceptAll(from_lines).count() == 0
    assert from_lines.exceptAll(from_files).count() == 0
