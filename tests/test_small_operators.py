"""Table helpers: conditions, column mapping, limits, unions, defaults,
incremental file scans and the JSON landing round trip."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.operators import tables as TB
from postpulse.schemas import RAW_RECORD
from postpulse.sources.files import land_hourly, scan_new_files, with_crawl_hour
from postpulse.sources.landing import scan_runs


def test_filter_conditions_null_matches_nothing(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, t string")
    assert [r.id for r in TB.filter_conditions(df, {"t": "a"}).collect()] == [1]
    assert TB.filter_conditions(df, {"t": None}).count() == 0
    assert [r.id for r in TB.filter_conditions(df, {}, "id > 1 OR t = 'a'").collect()] == [1, 2, 3]


def test_map_columns_renames_and_requires_fields(spark):
    df = spark.createDataFrame([("x", "2024-01-01", "extra")], "text string, date_created string, other string")
    out = TB.map_columns(df, {"text": "content", "date_created": "created_at"})
    assert out.columns == ["content", "created_at"]
    with pytest.raises(KeyError):
        TB.map_columns(df, {"topic": "topic"})


def test_limit_and_append(spark):
    a = spark.createDataFrame([(3,), (1,)], "id int")
    b = spark.createDataFrame([(1,)], "id int")
    assert [r.id for r in TB.limit_rows(TB.append_batches(a, b), 2, "id").collect()] == [1, 1]
    assert TB.limit_rows(a, 0, "id").count() == 2


def test_scan_new_files_after_cursor(spark, scratch):
    # Made-up landing files, one JSON array each.
    for hour in ("07", "08", "09"):
        with open(os.path.join(scratch, f"raw_20240301_{hour}.json"), "w", encoding="utf-8") as fh:
            json.dump([{"text": f"post {hour}", "date_created": "2024-03-01 00:00:00",
                        "date_scrape": "2024-03-01 00:00:00", "topic": "T"}], fh, indent=2)
    got = sorted(r.file_name for r in scan_new_files(spark, scratch, "raw_20240301_07.json").collect())
    assert got == ["raw_20240301_08.json", "raw_20240301_09.json"]
    assert scan_new_files(spark, scratch, None).count() == 3
    assert scan_runs(spark, scratch).where("text = 'post 09'").count() == 1


def test_land_hourly_round_trip_keeps_text(spark, scratch):
    # Made-up post text with quotes, a newline and an emoji.
    text = 'say "hi"\nthen 😀 leave'
    df = spark.createDataFrame([(text, "2024-03-01 00:10:00", "2024-03-01 00:44:33", "T",
                                 dt.datetime(2024, 3, 1, 0, 44, 33))],
                               "text string, date_created string, date_scrape string, topic string, crawl_at timestamp_ntz")
    land_hourly(with_crawl_hour(df).drop("crawl_at"), f"{scratch}/land")
    schema = StructType([*RAW_RECORD.fields, StructField("crawl_hour", StringType())])
    back = spark.read.schema(schema).json(f"{scratch}/land").first()
    assert back.text == text and back.crawl_hour == "20240301_07"


def test_shape_raw_record_writes_strings(spark):
    from postpulse.operators.ingest import shape_raw_record
    df = spark.createDataFrame([(" hi \n", dt.datetime(2024, 3, 1, 9, 5, 7), "T")],
                               "text string, created_at timestamp_ntz, topic string")
    row = shape_raw_record(df, dt.datetime(2024, 3, 1, 10, 0, 0)).first()
    assert tuple(row) == ("hi", "2024-03-01 09:05:07", "2024-03-01 10:00:00", "T")


def test_command_line_lists_every_query():
    from postpulse.__main__ import available
    names = available()
    assert {"daily_topic_sentiment", "ingest_posts", "clean_standard", "scoring_backlog"} <= set(names)
    assert len(names) >= 60
