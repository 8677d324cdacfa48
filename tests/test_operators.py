"""Tests for the generic DataFrame operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tests.comparison import assert_same_rows, count_rows
from tests.hostile_tables import generate_adversarial_rows
from tests.records import parse_utc, make_df, values
from tillbook.functions.sql_text import literal
from tillbook.functions.text import sanitize_column_names, isin_optional
from tillbook.functions.times import on_or_after, on_or_before, utc_day
from tillbook.operators.listing import collect_members, join_group_members
from tillbook.operators.ranking import latest_per_key, number_rows
from tillbook.operators.reshape import flatten_nested, sanitize_columns, union_all
from tillbook.sources.schemas import RAW_SCHEMAS


def reference_flatten(value, data_type: DataType) -> list[tuple]:
    if isinstance(data_type, ArrayType):
        return [
            row
            for element in value or [None]
            for row in reference_flatten(element, data_type.elementType)
        ]
    if isinstance(data_type, StructType):
        field_rows = (
            reference_flatten((value or {}).get(field.name), field.dataType)
            for field in data_type
        )
        return [sum(combination, ()) for combination in product(*field_rows)]
    return [(value,)]


def test_flatten_nested_matches_reference_on_transactions(spark):
    schema = RAW_SCHEMAS["raw_transactions"]
    rows = generate_adversarial_rows(seed=2)["raw_transactions"]
    expected = Counter(
        flat_row for row in rows for flat_row in reference_flatten(row, schema)
    )
    assert (
        count_rows(flatten_nested(make_df(spark, schema, rows)).toArrow()) == expected
    )


def test_flatten_nested_handles_nested_arrays_maps_and_name_collisions(spark):
    nested_df = spark.sql("""
        SELECT named_struct('b', 1, 'c.d', array(array(2, 3), array(), NULL)) AS a, 4 AS a_B,
               map('k', array(5)) AS `m``x`, 6 AS _0
    """)
    flat_df = flatten_nested(nested_df)
    assert flat_df.columns == ["a_b", "a_c.d", "a_B_2", "m`x", "_0"]
    assert flat_df.collect() == [
        (1, element, 4, {"k": [5]}, 6) for element in (2, 3, None, None)
    ]
    assert flatten_nested(flat_df).collect() == flat_df.collect()


def test_sanitize_columns_keeps_case_and_repeated_underscores_and_resolves_collisions(
    spark,
):
    raw_names = [
        "Période",
        "Order Ref",
        "order-ref",
        "Order_Ref_2",
        " Net  Total",
        "2nd 💶",
        "",
    ]
    sanitized_df = sanitize_columns(
        spark.range(1).selectExpr(*["id"] * len(raw_names)).toDF(*raw_names)
    )
    assert sanitized_df.columns == [
        "P_riode",
        "Order_Ref",
        "order_ref_3",
        "Order_Ref_2",
        "_Net__Total",
        "2nd__",
        "_",
    ]


@given(st.lists(st.text("aA_ 23é", max_size=4)))
def test_sanitize_column_names_returns_unique_names_and_is_idempotent(columns):
    sanitized = sanitize_column_names(columns)
    assert len({name.lower() for name in sanitized}) == len(columns)
    assert sanitize_column_names(sanitized) == sanitized


def test_union_all_matches_nested_fields_by_name(spark):
    old_schema_df = spark.sql("SELECT named_struct('a', 1, 'b', 2) AS r")
    new_schema_df = spark.sql(
        "SELECT 'x' AS tag, named_struct('c', 5, 'b', 4, 'a', 3) AS r"
    )
    assert values(
        union_all([old_schema_df, new_schema_df]), "r.a", "r.b", "r.c", "tag"
    ) == [
        (1, 2, None, None),
        (3, 4, 5, "x"),
    ]
    with pytest.raises(ValueError, match="no tables"):
        union_all([])


def test_number_rows_matches_window_when_groups_and_duplicates_span_partitions(spark):
    choice = random.Random(3).choice
    rows = [
        (choice(["hot", "hot", None, str(n)]), choice([None, 1, 2, n]))
        for n in range(3000)
    ]
    df = make_df(spark, "account string, position int", rows + [("copies", 7)] * 1500)
    window = Window.partitionBy("account").orderBy("position")
    assert_same_rows(
        number_rows(df, ["account"], ["position"], "n"),
        df.withColumn("n", F.row_number().over(window)),
    )
    assert number_rows(df.filter("false"), ["account"], ["position"], "n").count() == 0


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, None, "only"),
    ]
    df = make_df(spark, "key string, version int, note string", rows)
    assert values(latest_per_key(df, ["key"], ["version"])) == [
        (None, None, "only"),
        ("a", 2, None),
    ]


def test_collect_members_aggregates_over_a_million_rows_into_one_sorted_array(spark):
    df = spark.range(1_000_004).selectExpr("if(id < 3, 'small', NULL) AS key", "id")
    members_df = join_group_members(df.groupBy("key").count(), df, ["key"])
    collected_df = collect_members(members_df, ["key", "count"], "ids", ["id"])
    assert values(
        collected_df,
        "key",
        "size(ids)",
        "ids.id = sequence(ids[0].id, ids[0].id + count - 1)",
    ) == [
        (None, 1_000_001, True),
        ("small", 3, True),
    ]


def test_date_bounds_cover_full_utc_day_and_datetime_bounds_are_exact(spark):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "2024-03-01",
        "2024-03-01 12:00",
        "2024-03-01 23:59:59.999999",
    ]
    df = make_df(
        spark,
        "t timestamp",
        [(parse_utc(timestamp),) for timestamp in (*timestamps, "2024-03-02")],
    )
    noon_utc_as_cet = datetime(2024, 3, 1, 13, tzinfo=timezone(timedelta(hours=1)))
    assert df.filter(on_or_before("t", date(2024, 3, 1))).count() == 4
    assert df.filter(on_or_before("t", noon_utc_as_cet)).count() == 3
    assert df.filter(on_or_after("t", datetime(2024, 3, 1, 12))).count() == 3
    assert min(values(df.select(utc_day("t")))) == (date(1969, 12, 31),)
    with pytest.raises(ValueError, match="default"):
        on_or_after("t", {"WAVE 2": date(2024, 3, 1)})


def test_sql_literal_round_trips_special_characters(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "\\n",
        "%_",
        "' OR '1' = '1",
        "${spark.app.name}",
        "é\n",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings
    with pytest.raises(TypeError, match="single text"):
        isin_optional("region", "EMEA")
