"""File readers: CSV with a header, JSON arrays, and URL lists."""

from __future__ import annotations

import os
import tempfile
from recordgate.sources import files

# Small files made up for the test: a quoted comma, doubled quotes, an
# apostrophe, the text NA, a whole-number rating and a header-only file.
CSV_TEXT = (
    "Actor,ActorID,Film,Year,Votes,Rating,FilmID\n"
    'Ann Lee,nm0000001,"Road, Part 2",1990,1200,6.5,tt0000001\n'
    'Bo Diaz,nm0000002,"Say ""hi""",1991,NA,7,tt0000002\n'
    "Cy O'Neil,nm0000003,Director's Cut,1992,15,NA,tt0000003\n"
)
HEADER_ONLY = "Actor,ActorID,Film,Year,Votes,Rating,FilmID\n"
JSON_ONE = '[{"Date": "1960-01-01T00:00:00Z", "pet": "cat", "long": 5, "label": "KA1"}]'
JSON_TWO = '[\n {"pet": "dog", "long": 7.5, "colour": "black"},\n {"pet": "rat"}\n]'


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-files-")
    _write(folder, "a.csv", CSV_TEXT)
    _write(folder, "b.csv", HEADER_ONLY)
    df = files.read_csv_files(spark, folder, null_value="NA")
    rows = sorted(df.collect(), key=lambda r: r.ActorID)
    assert [r.Film for r in rows] == ["Road, Part 2", 'Say "hi"', "Director's Cut"]
    assert dict(df.dtypes)["Year"] == "bigint" and dict(df.dtypes)["Rating"] == "double"
    assert rows[1].Votes is None and rows[2].Rating is None and rows[1].Rating == 7.0


def test_csv_files_with_headers_of_their_own(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Make,Year,Notes\nVelora,1999,"two\nlines"\nOmbra,2000,x,extra\n')
    (tmp_path / "b c.csv").write_text("Price,Make\r\n12.5,Karsten\r\n7,\r\n")
    (tmp_path / "d.csv").write_text("Year,Price\n")
    good, bad = files.split_csv_files(spark, str(tmp_path))
    assert dict(good.dtypes) == {"Make": "string", "Year": "bigint", "Notes": "string", "Price": "double"}
    got = {(r.Make, r.Year, r.Notes, r.Price) for r in good.collect()}
    assert got == {("Velora", 1999, "two\nlines", None), ("Karsten", None, None, 12.5), (None, None, None, 7.0)}
    assert [(r.file.rsplit("/", 1)[1], r.record.strip()) for r in bad.collect()] == [("a.csv", "Ombra,2000,x,extra")]


def test_json_array_files(spark):
    folder = tempfile.mkdtemp(prefix="json-files-")
    _write(folder, "one.json", JSON_ONE)
    _write(folder, "two.json", JSON_TWO)
    df = files.read_json_arrays(spark, folder)
    assert df.count() == 3
    assert set(df.columns) == {"Date", "pet", "long", "label", "colour"}
    assert dict(df.dtypes)["long"] == "double"


def test_url_data_source_reports_unreadable_urls(spark):
    from recordgate.sources.files import UrlBodies

    spark.dataSource.register(UrlBodies)
    folder = tempfile.mkdtemp(prefix="url-source-")
    good = "file://" + _write(folder, "a.csv", CSV_TEXT)
    missing = "file://" + os.path.join(folder, "absent.csv")
    rows = {r.url: r for r in spark.read.format("url_bodies").option("urls", f"{good}\n{missing}").load().collect()}
    assert rows[good].body == CSV_TEXT and rows[good].error is None
    assert rows[missing].body is None and rows[missing].error


def test_file_urls_keep_the_callers_spelling(spark, tmp_path):
    (tmp_path / "two words.csv").write_text("a,b\n1,2\n")
    urls = [f"file://{tmp_path}/two words.csv", f"file://{tmp_path}/missing.csv"]
    got = {r.url: (r.body, r.error) for r in files.read_url_bodies(spark, urls).collect()}
    assert got == {urls[0]: ("a,b\n1,2\n", None), urls[1]: (None, "no such file")}


def test_numbers_written_with_a_fraction_are_double(spark):
    from pyspark.sql import functions as F

    from recordgate.operators.changes import value_type

    texts = ["7", "7.0", "12.5", "12345678901234567890"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", value_type(F.try_parse_json("t")).alias("kind"))
    assert {r.t: r.kind for r in rows.collect()} == dict(zip(texts, ["bigint", "double", "double", "double"]))
