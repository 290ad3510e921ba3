import datetime as dt

from pyspark.sql import functions as F

from tabwright.functions import parsing


def test_text_to_long_reads_numbers_and_rejects_junk(spark):
    rows = [(" 948522",), ("123.0",), ("-73.9",), ("n/a",), ("",), (None,), ("$120",), ("1,200",),
            ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parsing.text_to_long("v")).collect()]
    assert got == [948522, 123, -73, None, None, None, None, None, None]


def test_text_to_int_out_of_range_is_null(spark):
    df = spark.createDataFrame([("3000000000",), ("7.9",)], "v string")
    assert [r[0] for r in df.select(parsing.text_to_int("v")).collect()] == [None, 7]


def test_yy_dd_mm_dates(spark):
    rows = [("24.13.05",), ("23.01.12",), ("24.31.02",), ("2024-05-13",), (None,), ("24.1.05",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parsing.yy_dd_mm_to_date("v")).collect()]
    assert got == [dt.date(2024, 5, 13), dt.date(2023, 12, 1), None, None, None, None]


def test_iso_z_keeps_wall_clock(spark):
    df = spark.createDataFrame([("2024-05-12T17:13:01.000Z",), ("2024-13-12T17:13:01.000Z",),
                                ("junk",)], "v string")
    got = [r[0] for r in df.select(parsing.iso_z_to_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 5, 12, 17, 13, 1), None, None]


def test_python_column_is_null_safe(spark):
    from tabwright.functions.udf import python_column
    square = python_column(lambda v: int(v) * int(v), "int")
    df = spark.createDataFrame([(3,), (None,), (-4,)], "x int")
    assert [r[0] for r in df.select(square("x")).collect()] == [9, None, 16]
