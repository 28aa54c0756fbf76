"""Imports: exact times, differing headers, and no table from a refused export."""

import datetime as dt
import os

import pytest

from tillsight.sources.imports import import_master_exports, import_till_export
from tillsight.sources.schemas import TRX_LINES

TEXT_LINES = ("loyalty_account long, date string, trx_type string, sale_value double, qty int, transaction_id long, "
              "branch int, loaded_at timestamp_ntz, extra string")
LOADED = dt.datetime(2024, 3, 6)


def export(spark, folder, dates):
    rows = [(i, d, "Sale", 1.5, 1, i, None, LOADED, "x") for i, d in enumerate(dates)]
    spark.createDataFrame(rows, TEXT_LINES).write.parquet(f"{folder}/export")
    return f"{folder}/export"


def test_times_are_kept_as_written(spark, scratch):
    # 02:30 on 10 March 2024 does not exist in New York.
    dates = ["2024-03-05 14:07:09.000001", "", None, "2024-03-10 02:30:00.5", "2024-02-29T23:59:59", ""]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = import_till_export(spark, export(spark, scratch, dates), f"{scratch}/lines")
        found = {r.loyalty_account: r.date for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert table.columns == TRX_LINES.names
    assert found == {0: dt.datetime(2024, 3, 5, 14, 7, 9, 1), 1: None, 2: None, 3: dt.datetime(2024, 3, 10, 2, 30, 0, 500000),
                     4: dt.datetime(2024, 2, 29, 23, 59, 59), 5: None}


@pytest.mark.parametrize("bad", ["n/a", "2024-02-30 10:00:00", "2024-03-05", " ", "2024-03-05 24:00:00", "2024-03-05 10:00:00Z", "2024-03-05 10:00:00\n"])
def test_an_unreadable_date_leaves_no_table(spark, scratch, bad):
    with pytest.raises(Exception, match="not a date and time"):
        import_till_export(spark, export(spark, scratch, ["2024-03-05 10:00:00"] * 50 + [bad]), f"{scratch}/lines")
    assert sorted(os.listdir(scratch)) == ["export"]


def test_a_table_is_never_replaced(spark, scratch):
    path = export(spark, scratch, [""])
    import_till_export(spark, path, f"{scratch}/lines")
    with pytest.raises(FileExistsError):
        import_till_export(spark, path, f"{scratch}/lines")


def test_masters_with_differing_headers(spark, scratch):
    base = [(1, "Ann", "2000-01-01", " 12 ", "c", "u"), (1, "Ann", "2000-01-01", " 12 ", "c", "u"), (2, None, "", None, None, "")]
    columns = ["customer_id", "name", "dob", "brand", "createdAt", "updatedAt"]
    types = "customer_id long, name string, dob string, brand string, createdAt string, updatedAt string"
    spark.createDataFrame(base, types).write.parquet(f"{scratch}/a")
    both = spark.createDataFrame([(3, "", "d", "old", "c", "u", "e@x", "1", "7")], types + ", email string, phone string, branch_no string")
    both.select("phone", "branch_no", *columns, "email").write.parquet(f"{scratch}/b")
    out = import_master_exports(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/master")
    assert out.columns == ["customer_id", "name", "dob", "branch_no", "createdAt", "updatedAt", "email", "phone"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(*r, None, None) for r in base] + [(3, "", "d", "7", "c", "u", "e@x", "1")], key=str)


def test_a_master_without_a_required_column_leaves_no_table(spark, scratch):
    good = spark.createDataFrame([(1, "a", "b", "c")], "customer_id long, name string, dob string, createdAt string")
    good.write.parquet(f"{scratch}/a")
    good.drop("dob").write.parquet(f"{scratch}/b")
    with pytest.raises(ValueError, match="dob"):
        import_master_exports(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/master")
    assert sorted(os.listdir(scratch)) == ["a", "b"]
