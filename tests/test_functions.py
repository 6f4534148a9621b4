"""Column functions: rating bands, cuisine classes, validity, strict casts and stamps."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions import (
    cuisine_class,
    cuisine_items,
    is_valid_cuisines,
    parse_stamp,
    rating_colour,
    stamp_from_filename,
    to_float,
    to_int,
)


def _col_values(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", kind)]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rating_sweep_counts(spark):
    ratings = [round(i / 10, 1) for i in range(51)]
    for widen, expected in [
        (False, {"Red": 6, "Amber": 10, "Light Green": 5, "Green": 5, "Gold": 6, "NA": 19}),
        (True, {"Red": 4, "Amber": 9, "Light Green": 4, "Green": 4, "Gold": 6, "NA": 24}),
    ]:
        colours = _col_values(spark, ratings, T.FloatType(), lambda c: rating_colour(c, widen=widen))
        counts = {k: colours.count(k) for k in expected}
        assert counts == expected


def test_rating_edges_and_junk(spark):
    values = [2.4, 2.45, 4.45, 5.1, -1.0, float("nan"), None, 4.4, 1.9, 5.0, 0.0]
    got = _col_values(spark, values, T.FloatType(), rating_colour)
    assert got == ["Red", "NA", "NA", "NA", "NA", "NA", "NA", "Green", "Red", "Gold", "NA"]
    widened = _col_values(spark, values, T.FloatType(), lambda c: rating_colour(c, widen=True))
    assert widened[0] == "NA" and widened[7] == "NA" and widened[8] == "NA" and widened[9] == "Gold"


def test_cuisine_class(spark):
    values = ["North Indian, Chinese", "NORTH INDIAN", "North Indian,Chinese", "Indian", "Modern Indian",
              "KERALA", "", None, "Mithai", "Pizza", "Bengali Sweets"]
    got = _col_values(spark, values, T.StringType(), cuisine_class)
    assert got == ["Indian", "Indian", "Indian", "World Cuisines", "World Cuisines", "Indian",
                   "World Cuisines", "World Cuisines", "Indian", "World Cuisines", "Indian"]


def test_valid_cuisines(spark):
    values = [None, "", " ", "NaN", "nan", " nan ", "Naan", "Infinity", "42", "Cafe"]
    got = _col_values(spark, values, T.StringType(), is_valid_cuisines)
    assert got == [False, False, True, False, False, False, True, True, True, True]


def test_cuisine_items(spark):
    got = _col_values(spark, ["Cafe, CAFÉ ,café,, Tea,cafe", None, " "], T.StringType(), cuisine_items)
    assert got == [["cafe", "café", "tea"], [], []]


def test_to_int(spark):
    values = ["12", " 7 ", "+3", "-4", "4.5", "4,2", "many", "n/a", "", None, "2147483648", "1e3"]
    got = _col_values(spark, values, T.StringType(), to_int)
    assert got == [12, 7, 3, -4, None, None, None, None, None, None, None, None]


def test_to_float(spark):
    values = ["4.2", " 4.2", "1e3", "-Inf", "infinity", "NaN", "+nan", "4,2", "many", "", None, "4.2f", "0x1p3", ".5"]
    got = _col_values(spark, values, T.StringType(), to_float)
    assert abs(got[0] - 4.2) < 1e-6 and abs(got[1] - 4.2) < 1e-6 and got[2] == 1000.0
    assert got[3] == float("-inf") and got[4] == float("inf")
    assert math.isnan(got[5]) and math.isnan(got[6])
    assert got[7:13] == [None] * 6 and got[13] == 0.5


def test_parse_stamp(spark):
    values = ["20240101_090000", "20241301_090000", "20240230_250000", "bad", "2024-03-05 09:00:00", None]
    got = _col_values(spark, values, T.StringType(), lambda c: parse_stamp(c).isNotNull())
    assert got == [True, False, False, False, False, False]


def test_stamp_from_filename(spark):
    values = ["listing_fd001_20240305_091500.csv", "listing_fd001_20240305.csv", "manifest.txt"]
    got = _col_values(spark, values, T.StringType(), stamp_from_filename)
    assert got == ["20240305_091500", "_fd001_20240305", None]
