"""Scalar building blocks at their edges."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from tillsight.config import ScoreRules
from tillsight.functions import scores as S
from tillsight.functions.dates import age_years, parse_dob, parse_stamp, whole_days
from tillsight.functions.money import line_value
from tillsight.functions.text import first_token, normalize_branch_text, title_case


def col_values(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_matches_python_str_title(spark):
    names = ["o'neil mary-jane", "x2y 3rd", "McDONALD", "élodie ÅBERG", "  ab  cd ", "", "日本 abc",
             "mr john o'neil", "ALICE smith-jones", "Test User 3", "ivan ПЕТРОВ"]
    got = col_values(spark, names + [None], "string", title_case)
    assert got == [n.title() for n in names] + [None]


def test_first_token_lowercases_and_skips_leading_space(spark):
    got = col_values(spark, ["  Mr. Lee", "MRS lee", "", "   ", None, "Kim　Lee"], "string", first_token)
    assert got == ["mr.", "mrs", None, None, None, "kim"]


def test_branch_text_normalisation(spark):
    got = col_values(spark, [" 12 ", "12.0", "12", "", "  ", None, "HQ", "999", "12.00"], "string",
                     normalize_branch_text)
    assert got == ["12", "12", "12", None, None, None, "HQ", "999", "12.00"]


def test_stamp_layouts_and_junk(spark):
    values = ["2024-01-05 10:11:12", "2024-01-05T10:11:12", "2024-01-05", "2024-01-05 10:11:12.123",
              "0000-00-00 00:00:00", "2023-02-30", "n/a", "", None, "2024-1-5", "2024-01-05T10:11:12.123"]
    got = col_values(spark, values, "string", parse_stamp)
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11, 12),
                   dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12, 123000),
                   None, None, None, None, None, None, None]


def test_birth_dates_and_age(spark):
    values = ["2000-02-29", "1990-12-31 00:00:00", "25/12/1980", "05/12/1980", "n/a", "", "1900-01-01",
              "2030-01-01", "2023-02-29", None]
    dates = col_values(spark, values, "string", parse_dob)
    assert dates == [dt.date(2000, 2, 29), dt.date(1990, 12, 31), dt.date(1980, 12, 25), dt.date(1980, 5, 12),
                     None, None, dt.date(1900, 1, 1), dt.date(2030, 1, 1), None, None]
    ages = col_values(spark, values, "string", lambda c: age_years(parse_dob(c), dt.datetime(2025, 1, 1)))
    assert ages == [24, 34, 44, 44, None, None, 125, -5, None, None]
    leap = spark.createDataFrame([("2000-02-29",)], "v string")
    before = leap.select(age_years(parse_dob(F.col("v")), dt.datetime(2023, 2, 28))).first()[0]
    after = leap.select(age_years(parse_dob(F.col("v")), dt.datetime(2023, 3, 1))).first()[0]
    assert (before, after) == (22, 23)


def test_whole_days_floor(spark):
    df = spark.createDataFrame(
        [("2024-12-01 06:00:00", "2025-01-01 00:00:00"), ("2025-01-01 06:00:00", "2025-01-01 00:00:00"),
         ("2024-12-02 00:00:00", "2025-01-01 00:00:00")], "a string, b string")
    got = [r[0] for r in df.select(whole_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()]
    assert got == [30, -1, 30]


def test_line_value_signs_and_gaps(spark):
    rows = [(10.0, 2, "Sale"), (10.0, 2, "Refund"), (10.0, -2, "Refund"), (None, 2, "Sale"),
            (float("nan"), 2, "Sale"), (10.0, None, "Sale"), (5.0, 3, "Void")]
    df = spark.createDataFrame(rows, "p double, q int, t string")
    got = [r[0] for r in df.select(line_value(F.col("p"), F.col("q"), F.col("t"))).collect()]
    assert got == [20.0, -20.0, 20.0, None, None, None, 15.0]


def test_score_thresholds(spark):
    r = col_values(spark, [-1, 30, 31, 90, 91, 180, 181], "bigint", S.recency_score)
    f = col_values(spark, [0, 1, 2, 3, 4, 5], "bigint", S.frequency_score)
    m = col_values(spark, [-1.0, 49.99, 50.0, 199.99, 200.0, 499.99, 500.0], "double", S.monetary_score)
    l = col_values(spark, [59.5, 60.0, 119.5, 120.0, 199.5, 200.0, None], "double", S.loyalty_score)
    assert r == [4, 4, 3, 3, 2, 2, 1]
    assert f == [1, 1, 2, 3, 4, 4]
    assert m == [1, 1, 2, 2, 3, 3, 4]
    assert l == [1, 2, 2, 3, 3, 4, 1]


def test_all_256_score_combinations(spark):
    combos = list(itertools.product(range(1, 5), repeat=4))
    df = spark.createDataFrame(combos, "r int, f int, m int, l int")
    seg = df.select(S.rule_segment(F.col("r"), F.col("f"), F.col("m"), F.col("l"),
                                   S.total_score(F.col("r"), F.col("f"), F.col("m"), F.col("l"))).alias("s"))
    counts = {r["s"]: r["count"] for r in seg.groupBy("s").count().collect()}
    assert counts == {"High Value": 32, "Active": 112, "Infrequent": 74, "Inactive": 38}
    inactive_recent = seg.where(F.col("s") == "Inactive").count()
    assert inactive_recent == 38


def test_half_even_percent(spark):
    got = col_values(spark, [1 / 32 * 100, 1.015, 2.675], "double", S.round_half_even_2)
    # 2.675 * 100 is exactly 267.5 as a double, so it rounds to the even 268.
    assert got == [3.12, 1.01, 2.68]


def test_age_bands(spark):
    got = col_values(spark, [None, -3, 17, 18, 24, 25, 64, 65, 125], "int", S.age_band)
    assert got == ["unknown", "<18", "<18", "18-24", "18-24", "25-34", "55-64", "65+", "65+"]
