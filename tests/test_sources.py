"""Readers: JSON Lines records and the command line."""

import json

from pyspark.sql import functions as F

from cinestat.__main__ import find_query, main
from cinestat.sources.json_records import parse_records
from cinestat.sources.tables import read_feed, read_json_records


def test_json_lines_match_parsed_bodies(spark, sf001, tmp_path):
    feed = read_feed(spark, sf001)
    bodies = [r["body"] for r in feed.orderBy("feed_offset").collect()]
    good = []
    for body in bodies:
        try:
            value = json.loads(body) if body else None
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("id"), int):
            good.append(body)
    path = tmp_path / "records.jsonl"
    path.write_text("\n".join(good) + "\n", encoding="utf-8")
    from_file = read_json_records(spark, str(path))
    from_bodies = parse_records(
        spark.createDataFrame([(i, None, b) for i, b in enumerate(good)], "feed_offset bigint, fetched_at timestamp, body string")
    ).drop("feed_offset", "fetched_at")
    assert from_file.schema == from_bodies.schema
    key = ["id", "title", "budget", "vote_count"]
    got = sorted(repr(tuple(r)) for r in from_file.select(*key).collect())
    want = sorted(repr(tuple(r)) for r in from_bodies.select(*key).collect())
    assert got == want
    assert from_file.where(F.col("id").isNull()).count() == 0


def test_command_line_runs_a_query(spark, sf001, capsys):
    assert find_query("top_franchises").__name__ == "top_franchises"
    main(["top_franchises", sf001, "--show", "3"])
    out = capsys.readouterr().out
    assert "belongs_to_collection" in out and "total_revenue" in out


def test_command_line_writes_only_to_a_new_folder(spark, sf001, tmp_path):
    import pytest

    out = tmp_path / "result"
    main(["top_franchises", sf001, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() <= 5
    with pytest.raises(Exception):
        main(["top_franchises", sf001, "--out", str(out)])
