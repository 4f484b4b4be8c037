"""Sinks: Parquet round trips are lossless and the CSV preview is one file
that reads back as the preview rows."""

import csv
import glob
import io
import math

from films import film, frame
from pyspark.sql import functions as F

from cinestat.operators import cleaning, export
from cinestat.schema import CLEAN_COLUMNS
from cinestat.sources import sinks


def test_csv_preview_file(spark, tmp_path):
    rows = [
        film(3, 'Quotes "inside", and a comma', tagline="  padded  "),
        film(1, "Line\nbreak", tagline=None),
        film(2, "", tagline="x"),
    ] + [film(100 + i, f"Film {i}") for i in range(120)]
    clean = cleaning.clean_catalog(frame(spark, rows))
    preview = export.preview_rows(clean)
    path = str(tmp_path / "preview")
    sinks.write_csv_file(preview, path)
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(CLEAN_COLUMNS)
    assert '"Quotes ""inside"", and a comma"' in text
    assert '"Line\nbreak"' in text
    assert "  padded  " in text
    parsed = list(csv.reader(io.StringIO(text)))
    assert len(parsed) == 101
    expected = preview.select([F.col(c).cast("string").alias(c) for c in CLEAN_COLUMNS]).collect()
    by_id = {row[0]: row for row in parsed[1:]}
    for row in expected:
        got = by_id[row["id"]]
        for value, field in zip(got, row):
            assert value == (field if field is not None else "")
    ids = [int(r[0]) for r in parsed[1:]]
    assert ids == sorted(ids)[:100] and ids[0] == 1
    empty_title = next(line for line in text.splitlines() if line.startswith("2,"))
    assert empty_title.startswith('2,"",')
    null_tagline = next(line for line in text.splitlines() if line.startswith("1,"))
    assert null_tagline.startswith('1,"Line')


def test_parquet_round_trip_is_lossless(spark, tmp_path):
    rows = [film(1, "A", vote_average=float("nan"), genres=()), film(2, None, people=None, staff=None),
            film(1, "A", vote_average=float("nan"), genres=())]
    raw = frame(spark, rows)
    path = str(tmp_path / "raw")
    sinks.write_table(raw, path)
    back = sinks.read_back(spark, path)
    assert back.schema == raw.schema
    got = sorted(back.collect(), key=lambda r: (r["id"], r["title"] or ""))
    want = sorted(raw.collect(), key=lambda r: (r["id"], r["title"] or ""))
    assert len(got) == 3
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and math.isnan(a):
                assert math.isnan(b)
            else:
                assert a == b
