"""Delimiter detection and CSV parsing against a character-by-character reader."""

import collections

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from orderlake.contract import LARGE_FILE_SAMPLE, SMALL_FILE_SAMPLE
from orderlake.sources import csv_text, landing

# Made-up file bodies for the test, with the awkward shapes deliveries have.
HEADER = ",".join(brute.REQUIRED)
ROW = "C1,Alba,O1,P1,Water,10.50,6,500,web,delivered"
BODIES = {
    "plain.csv": HEADER + "\n" + ROW + "\n",
    "bom_crlf.csv": "\ufeff" + HEADER + "\r\n" + ROW + "\r\n" + ROW + "\r\n",
    "quoted.csv": HEADER + "\n" + 'C1,"Alba, ""the"" first",O1,P1,"multi\nline, text",10.50,6,500,web,delivered\n',
    "ragged.csv": HEADER + "\nC1,Alba,O1\n" + ROW + ",extra,more\n\n\n" + ROW,
    "semicolon.csv": HEADER.replace(",", ";") + "\n" + ROW.replace(",", ";").replace("10.50", "10,50") + "\n",
    "pipe.csv": HEADER.replace(",", "|") + "\n" + ROW.replace(",", "|") + "\n",
    "tab.csv": HEADER.replace(",", "\t") + "\n" + ROW.replace(",", "\t") + "\n",
    "colon.csv": HEADER.replace(",", ":") + "\n" + ROW.replace(",", ":") + "\n",
    "one_column.csv": "order_id\nO1\nO2\n",
    "empty.csv": "",
    "reversed.csv": ",".join(list(reversed(brute.REQUIRED)) + ["note"]) + "\n"
                    + ",".join(list(reversed(ROW.split(","))) + ["hello"]) + "\n",
    "quoted_empty.csv": HEADER + '\n"",Alba,O1,P1,"",10.50,6,500,"",delivered\n',
    "spaces.csv": HEADER + "\n C1 ,NA,O1,P1,N/A, 10.50,6,500,web,delivered \n",
    "stray_quotes.csv": HEADER + "\n" + ROW.replace("Water", '5" pipe') + "\n" + ROW.replace("500", 'a"b"') + "\r\n"
                        + ROW.replace("Alba", '"Al,""ba"') + "\n\n" + ROW.replace("web", ' "web') + "\n" + ROW + "\n",
    "unclosed.csv": HEADER + "\n" + ROW + "\n" + ROW.replace("web", '"web') + "\n" + ROW + "\n",
    "long.csv": HEADER + "\n" + "\n".join(ROW.replace("Water", "Wáter ñ" * (i % 7 + 1)) for i in range(400)),
}


def made_up_files(spark):
    rows = [(p, None, len(b.encode()), b) for p, b in BODIES.items()]
    return spark.createDataFrame(rows, landing.FILE_VERSION_DDL)


@pytest.mark.parametrize("sample,unit,size", [(SMALL_FILE_SAMPLE, "chars", 2048),
                                              (LARGE_FILE_SAMPLE, "bytes", 1024)])
def test_detection_matches_reader(spark, sample, unit, size):
    got = {r.file_path: (r.delimiter, r.header)
           for r in csv_text.detect_delimiter(made_up_files(spark), sample).collect()}
    for path, body in BODIES.items():
        d, h = brute.detect(body, unit, size)
        assert got[path][0] == d, path
        assert (list(got[path][1]) if got[path][1] is not None else None) == (h if d else None), path


def test_expected_delimiters(spark):
    got = {r.file_path: r.delimiter for r in csv_text.detect_delimiter(made_up_files(spark)).collect()}
    assert got["plain.csv"] == "," and got["semicolon.csv"] == ";" and got["pipe.csv"] == "|"
    assert got["tab.csv"] == "\t" and got["colon.csv"] == ":"
    assert got["one_column.csv"] is None and got["empty.csv"] is None


def _parsed(spark, files):
    det = csv_text.detect_delimiter(files).where(F.col("delimiter").isin(",", ";", "|"))
    got = collections.Counter(tuple(r) for r in csv_text.parse_records(det).collect())
    exp = collections.Counter()
    for r in det.collect():
        for row in brute.parse(r.body, r.delimiter, list(r.header)):
            exp[(r.file_path,) + tuple(row[c] for c in brute.STAGING)] += 1
    return got, exp


def test_parse_made_up_bodies(spark):
    got, exp = _parsed(spark, made_up_files(spark))
    assert got == exp
    rows = [r for r in got if r[0] == "quoted.csv"]
    assert rows[0][2] == 'Alba, "the" first' and rows[0][5] == "multi\nline, text"
    spaces = [r for r in got if r[0] == "spaces.csv"][0]
    assert spaces[1] == " C1 " and spaces[2] == "NA" and spaces[6] == " 10.50"
    empty = [r for r in got if r[0] == "quoted_empty.csv"][0]
    assert empty[1] is None and empty[5] is None
    reversed_row = [r for r in got if r[0] == "reversed.csv"][0]
    assert reversed_row[1] == "C1" and reversed_row[-1] == "hello"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_test_tables(spark, scale):
    files = landing.read_file_versions(spark, data_dir(scale) + "/landed_files.parquet")
    got, exp = _parsed(spark, files)
    assert sum(got.values()) > 0
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_detection_test_tables(spark, scale):
    files = landing.read_file_versions(spark, data_dir(scale) + "/landed_files.parquet")
    got = {(r.file_path, r.modified_at): (r.delimiter, r.header)
           for r in csv_text.detect_delimiter(files).collect()}
    for r in files.collect():
        d, h = brute.detect(r.body)
        assert got[(r.file_path, r.modified_at)][0] == d


def test_manifest_latest_versions(spark):
    files = landing.read_file_versions(spark, data_dir("sf0.001") + "/landed_files.parquet")
    manifest = {r.path: r for r in landing.csv_file_manifest(files).collect()}
    versions = [r.asDict() for r in files.collect() if r.file_path.endswith(".csv")]
    latest = {v["file_path"]: v for v in brute.latest(versions)}
    assert set(manifest) == set(latest)
    for p, v in latest.items():
        assert manifest[p].length == v["size_bytes"]
        assert manifest[p].modification_time == v["modified_at"]


def test_read_landing_folder(spark, tmp_path):
    # Made-up deliveries written as real files, one a folder deeper.
    (tmp_path / "land" / "2026" / "deep").mkdir(parents=True)
    (tmp_path / "land" / "2026" / "a.csv").write_text(BODIES["plain.csv"], encoding="utf-8")
    (tmp_path / "land" / "2026" / "deep" / "b.csv").write_text(BODIES["quoted.csv"], encoding="utf-8")
    (tmp_path / "land" / "2026" / "c.txt").write_text("x", encoding="utf-8")
    files = landing.read_landing_folder(spark, str(tmp_path / "land"))
    got = {r.file_path: r for r in files.collect()}
    assert set(got) == {"2026/a.csv", "2026/deep/b.csv", "2026/c.txt"}
    assert got["2026/deep/b.csv"].body == BODIES["quoted.csv"]
    assert got["2026/a.csv"].size_bytes == len(BODIES["plain.csv"].encode())
    parsed, exp = _parsed(spark, landing.csv_files(files))
    assert parsed == exp and sum(parsed.values()) == 2
