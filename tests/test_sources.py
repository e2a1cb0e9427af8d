"""File readers: typed CSV, word lists, views and previews."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from furrow.plans.crops import raw_crops
from furrow.sources import CROP_RECORD_SCHEMA, preview, read_csv, read_word_list, register_views
from furrow.sources.tables import read_table
from tests.compare import normalise
from tests.conftest import data_root

DIRTY = "id,t,b,v\n1,ok,True,1.5\n2,\"two\nlines\",False,2\n3,\"say \"\"hi\"\", bye\",TRUE,3\n4,bad,yes,Free\n5,,false,\n6,x,true,1,extra\n7,\"\",true,NaN\n"


def write_text(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_dirty_csv_with_default_options(spark):
    # made-up dirty records for the test
    path = write_text(DIRTY, "dirty.csv")
    rows = [tuple(r) for r in read_csv(spark, path, "id int, t string, b boolean, v float").collect()]
    assert rows[0] == (1, "ok", True, 1.5)
    assert (4, "bad", None, None) in rows
    assert (5, None, False, None) in rows
    assert (6, "x", True, 1.0) in rows
    seven = [r for r in rows if r[0] == 7][0]
    assert seven[1] is None and seven[2] is True and seven[3] != seven[3]


def test_dirty_csv_with_multiline(spark):
    path = write_text(DIRTY, "dirty.csv")
    df = read_csv(spark, path, "id int, t string, b boolean, v float", multiLine=True, escape='"')
    rows = {r.id: r for r in df.collect()}
    assert rows[2].t == "two\nlines" and rows[2].b is False
    assert rows[3].t == 'say "hi", bye' and rows[3].b is True


def test_crop_records_round_trip_through_csv(spark):
    raw = raw_crops(spark, f"{data_root()}/odd")
    folder = tempfile.mkdtemp(prefix="crop-csv-", dir="/tmp")
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).mode("append").csv(folder)
    back = read_csv(spark, folder, CROP_RECORD_SCHEMA)
    assert sorted(normalise([tuple(r) for r in back.collect()])) == sorted(normalise([tuple(r) for r in raw.collect()]))


def test_word_list_round_trip(spark):
    words = read_table(spark, f"{data_root()}/odd", "stop_words")
    path = write_text("\r\n".join(r.word for r in words.collect()), "words.csv")
    got = {r.stopword for r in read_word_list(spark, path).collect()}
    assert got == {r.word.lower() for r in words.collect()}


def test_views_are_case_insensitive(spark):
    register_views(spark, Produce=raw_crops(spark, f"{data_root()}/sf0.001"))
    n = spark.sql("SELECT count(*) AS n FROM produce WHERE CROP_YEAR = 2010").first().n
    assert n == raw_crops(spark, f"{data_root()}/sf0.001").where(F.col("crop_year") == 2010).count()


def test_preview_orders_ties_by_remaining_columns(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (1, "a"), (3, "c")], "k int, v string")
    assert [tuple(r) for r in preview(df, 3, ["k"]).collect()] == [(1, None), (1, "a"), (2, "b")]
    assert preview(df, 2).count() == 2
