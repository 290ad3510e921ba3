"""Physical plan properties: no Python in batch jobs, pushed filters, one-pass profiles."""

import contextlib
import io
import os

import pytest

from tabwright.operators.profile import describe_numeric, missing_profile, numeric_columns
from tabwright.plans import courses, customers
from tabwright.sources import read_table
from tabwright.sources.tables import keep_by_key
from tests.conftest import data_root


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_filters_reach_the_scan(spark, base):
    plan = plan_of(courses.instructor_grade_ranking(spark, base))
    assert "PushedFilters: [IsNotNull(section_uuid)" in plan


def test_profiles_plan_the_same_for_any_width(spark, base):
    cards_df = read_table(spark, base, "card_accounts")
    narrow = plan_of(missing_profile(cards_df.select("balance", "tenure", "cust_id")))
    wide = plan_of(missing_profile(cards_df))
    assert narrow.count("Exchange") == wide.count("Exchange")
    assert narrow.count("HashAggregate") == wide.count("HashAggregate")
    cols = numeric_columns(cards_df)
    d_narrow = plan_of(describe_numeric(cards_df, cols[:2]))
    d_wide = plan_of(describe_numeric(cards_df, cols))
    assert d_narrow.count("Exchange") == d_wide.count("Exchange")


def test_stored_lines_are_joined_where_they_are(spark, base):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = keep_by_key(read_table(spark, base, "lineitem"), "l_orderkey", 4, "lines")
        plan = plan_of(customers.lines_with_orders(lines, read_table(spark, base, "orders")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = [l for l in plan.splitlines() if l.startswith("Arguments: hashpartitioning")]
    assert len(shuffled) == 1 and "o_orderkey" in shuffled[0]
