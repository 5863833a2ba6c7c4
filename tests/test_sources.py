"""Ingestion of zipped logs and panel exports, and the header-bound CSV reader."""

import csv
import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from tracksight.operators.panel import PANEL_COLUMNS
from tracksight.session import fresh_workspace
from tracksight.sources.archives import ingest_request_archives, quarantined_archive_lines
from tracksight.sources.exports import ingest_snapshot_exports, quarantined_export_lines
from tracksight.sources.inferred_csv import scan_csv_inferred
from tracksight.sources.request_csv import read_request_csv
from tests.conftest import data_dir


def zipped(name, text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, text)
    return buf.getvalue()


# Made-up log lines for the test: quoting, CRLF, blanks, bad rows.
LOG_A = ("Timestamp,User,Route\r\n"
         "1769904000,u-1,/a\r\n"
         "1769904001.999,,\" /b, with comma \"\r\n"
         "17699x4002,u-2,/c\r\n"
         "1769904003,u-3\r\n"
         "1769904004,u-4,\"/q\"\"uoted\"\r\n")
LOG_B = "Timestamp,User,Route\n1769905000.5,u-9,/z/\n"


def archives_df(spark, items):
    return spark.createDataFrame(
        [(p, bytearray(c), dt.datetime(2026, 3, 1)) for p, c in items],
        "archive_path string, content binary, uploaded_at timestamp")


def test_archives_parse_quarantine_and_rerun(spark):
    root = fresh_workspace(spark, "test_archives")
    a = zipped("a.csv", LOG_A)
    first = archives_df(spark, [("arch/a.csv.zip", a), ("arch/a.csv.zip", a)])
    out = {(r.archive_path, r.line_no): r for r in ingest_request_archives(spark, first, root).collect()}
    assert sorted(out) == [("arch/a.csv.zip", 1), ("arch/a.csv.zip", 2), ("arch/a.csv.zip", 5)]
    assert out[("arch/a.csv.zip", 2)].ts_sec == 1769904001
    assert out[("arch/a.csv.zip", 2)].user_id is None
    assert out[("arch/a.csv.zip", 2)].route == " /b, with comma "
    assert out[("arch/a.csv.zip", 5)].route == '/q"uoted'
    bad = sorted((r.line_no, r.error) for r in quarantined_archive_lines(spark, root).collect())
    assert [b[0] for b in bad] == [3, 4]
    assert len(out) + len(bad) == 5
    second = archives_df(spark, [("arch/a.csv.zip", a), ("arch/b.csv.zip", zipped("b.csv", LOG_B))])
    again = ingest_request_archives(spark, second, root)
    assert again.count() == 4
    assert quarantined_archive_lines(spark, root).count() == 2


def brute_force_archive_rows(path):
    seen, rows, bad = set(), [], 0
    for rec in pq.read_table(path).to_pylist():
        key = (rec["archive_path"], bytes(rec["content"]))
        if key in seen:
            continue
        seen.add(key)
        with zipfile.ZipFile(io.BytesIO(key[1])) as zf:
            text = zf.read(zf.namelist()[0]).decode()
        lines = text.split("\n")
        if lines[-1] == "":
            lines.pop()
        for no, line in enumerate(lines[1:], start=1):
            fields = next(csv.reader([line.rstrip("\r")]), [])
            try:
                assert len(fields) == 3
                ts = int(float(fields[0])) if "." in fields[0] else int(fields[0])
            except (AssertionError, ValueError):
                bad += 1
                continue
            rows.append((rec["archive_path"], no, ts, fields[1] or None, fields[2] or None))
    return sorted(rows, key=str), bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archives_match_a_direct_reading(spark, folder):
    path = os.path.join(data_dir(folder), "request_archives.parquet")
    root = fresh_workspace(spark, "test_archives_tables")
    got = ingest_request_archives(spark, spark.read.parquet(path), root)
    want, bad = brute_force_archive_rows(path)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert quarantined_archive_lines(spark, root).count() == bad


HEADER = ",".join(["ID", "ActiveDate", "FTDdate", "LastPosOpenDate", "LastLoggedIn", "Country",
                   "Channel", "FirstInstrument"] + [f"N{i}" for i in range(28)])


def export_line(acct, date, country="Germany", value="1.5", last="2024-01-30 10:00:00"):
    return ",".join([acct, date, "2023-05-01", last, last, country, "Organic", "X"]
                    + [value] * 28)


def test_exports_tokens_quotes_blank_and_bad_lines(spark):
    root = fresh_workspace(spark, "test_exports")
    # Made-up export text for the test: BOM, null tokens, quoting, blank and broken lines.
    text = "﻿" + "\n".join([
        HEADER,
        export_line("A", "2024-01-31"),
        export_line("B", "2024-01-31", country='"Korea, Republic of"', value="NA"),
        "," * 35,
        export_line("C", "2024-13-45"),
        export_line("D", "2024-01-31", value="N/A", last="null"),
        "E,2024-01-31,2023",
    ]) + "\n"
    df = spark.createDataFrame([("exports/x.csv", bytearray(text.encode()))], "file_path string, content binary")
    out = {r.account_id: r for r in ingest_snapshot_exports(spark, df, root).collect()}
    assert sorted(out) == ["A", "B", "D"]
    assert out["A"].line_no == 1 and out["A"].eom_equity_copy == 1.5
    assert out["B"].country == "Korea, Republic of" and out["B"].revenue_total is None
    assert out["D"].last_logged_in is None and out["D"].active_date == dt.datetime(2024, 1, 31)
    bad = {r.line_no: r.error for r in quarantined_export_lines(spark, root).collect()}
    assert sorted(bad) == [4, 6] and "date" in bad[4] and "fields" in bad[6]
    assert list(ingest_snapshot_exports(spark, df, root).columns)[2:] == list(PANEL_COLUMNS)


def test_csv_columns_bind_by_each_files_header(spark, tmp_path):
    root = fresh_workspace(spark, "test_csv")
    # Made-up request lines for the test, with blanks and quoting kept as text.
    files = {
        "a.csv": "Timestamp,User,Route\n100,u1,/a\n101,,\" /b \"\n",
        "b.csv": "Route,Timestamp,User\n/c,102,u2\n /d/,103,\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    got = sorted(tuple(r) for r in read_request_csv(spark, str(tmp_path)).collect())
    assert got == [(100, "u1", "/a"), (101, None, " /b "), (102, "u2", "/c"), (103, None, " /d/")]


# Made-up exports: other column order, quotes with line breaks, short and empty lines.
EXPORT_A = b"\xef\xbb\xbfID,Count,Share,Note,Gone\n1,3,3,\"a,\nb\",NA\n2,NA,4.50,x\n,,,,\nN/A,nan,,null,\n"
EXPORT_B = b"Note,ID,Wide\r\n2024-01-31,-7,99999999999999999999\r\n"


def files_df(spark, *contents):
    return spark.createDataFrame([(f"f{i}.csv", bytearray(c)) for i, c in enumerate(contents)], "file_path string, content binary")


@pytest.mark.parametrize("contents", [(EXPORT_A, EXPORT_B, b""), (EXPORT_B, EXPORT_A)])
def test_inferred_types_and_table(spark, contents):
    table, report = scan_csv_inferred(files_df(spark, *contents), fresh_workspace(spark, "test_inferred"))
    assert sorted(map(tuple, report.collect())) == [
        ("Count", "bigint", 1, 2), ("Gone", "double", 0, 3), ("ID", "bigint", 3, 0), ("Note", "string", 3, 0),
        ("Share", "double", 2, 1), ("Wide", "double", 1, 2)]
    rows = {r.ID: r for r in table.collect()}
    assert rows[1].Note == "a,\nb" and rows[1].Share == 3.0 and rows[2].Gone is None and rows[-7].Wide == 1e20
    assert dict(table.dtypes)["Count"] == "bigint"


def test_line_with_too_many_fields_fails(spark):
    with pytest.raises(Exception, match="f0.csv: data line 1 has 3 fields"):
        scan_csv_inferred(files_df(spark, b"a,b\n1,2,3\n"), fresh_workspace(spark, "test_inferred"))


def test_no_files(spark):
    table, report = scan_csv_inferred(files_df(spark, b""), fresh_workspace(spark, "test_inferred"))
    assert table.count() == 0 and report.count() == 0
