"""Tests that compare column expressions with expected results from plain Python."""

import csv
import datetime
import io
import itertools
import random

import pytest
from pyspark.sql import functions as F

from starload.functions.constants import null_safe_isin, array_literal
from starload.functions.delimited import (
    unescape_field,
    first_record,
    split_fields,
    split_records,
    parse_integer,
)
from starload.functions.sales import (
    model_category,
    month_index,
    month_start,
    revenue_per_unit,
    sale_date,
)
from starload.functions.text import ascii_lower, ascii_upper
from tests.helpers import table


def apply_column_function(spark, function, texts) -> list:
    df = table(spark, {"text": "string"}, [(text,) for text in texts])
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def fields(record):
    return F.transform(split_fields(record), unescape_field)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    rng = random.Random(1)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "\U0001f697"]
    files = [
        [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(rng.randrange(5))
        ]
        for _ in range(300)
    ]

    def serialize_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        return buffer.getvalue()

    parsed = apply_column_function(
        spark,
        lambda text: F.transform(split_records(text), fields),
        map(serialize_csv, files),
    )
    assert parsed == [
        [[field or None for field in record] for record in records] for records in files
    ]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert (
        apply_column_function(
            spark, split_fields, ['"open,b', 'a"b,c', '"a"b,c', '"a" ,b', 'a,"']
        )
        == [None] * 5
    )


def test_unescaped_quote_does_not_affect_other_records(spark):
    assert apply_column_function(spark, split_records, ['a,5" rim\nb,c\nd,6" rim']) == [
        ['a,5" rim', "b,c", 'd,6" rim']
    ]


def test_long_field_is_not_truncated(spark):
    text = 'x", ' * 200_000
    assert apply_column_function(
        spark, fields, ['a,"' + text.replace('"', '""') + '"']
    ) == [["a", text]]


def test_first_record_skips_bom_and_empty_lines(spark):
    texts = ["\ufeff\r\n\na,b\r\nc", '"a\nb",c\nd', "\ufeff", "\n\n"]
    assert apply_column_function(spark, first_record, texts) == [
        "a,b",
        '"a\nb",c',
        None,
        None,
    ]


def test_parse_integer(spark):
    valid_inputs = {
        "7": 7,
        "+007": 7,
        " -12.99 ": -12,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "2147483648",
        "",
        " ",
        "5.",
        ".5",
        "1e3",
        "1,250",
        "true",
        "- 1",
        "1\n",
        "\u0663",
        None,
    ]
    expected = valid_inputs | dict.fromkeys(invalid_inputs)
    assert apply_column_function(
        spark, lambda text: parse_integer(text, "int"), expected
    ) == list(expected.values())


def test_case_conversion_preserves_non_ascii_characters(spark):
    assert apply_column_function(spark, ascii_upper, ["dlr1", "straße é", None]) == [
        "DLR1",
        "STRAßE é",
        None,
    ]
    assert apply_column_function(spark, ascii_lower, ["DLR1", "É \u212a K"]) == [
        "dlr1",
        "É \u212a k",
    ]


def test_model_category(spark):
    expected = {
        "Ax-M1": "Ax",
        "Ax-M1-x": "Ax",
        "AxM1": "AxM1",
        "-M1": "",
        "": "",
        "A\u2013M": "A\u2013M",
        None: None,
    }
    models_df = table(spark, {"model_id": "string"}, [(model,) for model in expected])
    assert dict(models_df.select("model_id", model_category()).collect()) == expected


def test_revenue_per_unit_is_null_without_units(spark):
    df = table(
        spark,
        {"revenue": "bigint", "units_sold": "bigint"},
        [(7, 2), (7, -2), (7, 0), (7, None), (None, 1)],
    )
    assert [row[0] for row in df.select(revenue_per_unit()).collect()] == [
        3.5,
        -3.5,
        None,
        None,
        None,
    ]


def test_sale_date_and_month_start_match_python_datetime(spark):
    years = [None, 24, 1899, 1900, 2000, 2023, 2024, 2100, 2101, 2**31 - 1]
    date_parts = list(
        itertools.product(years, [None, *range(-1, 14)], [None, -(2**31), *range(33)])
    )

    def try_make_date(year, month, day):
        try:
            return datetime.date(year, month, day) if 1900 <= year <= 2100 else None
        except (TypeError, ValueError):
            return None

    df = table(
        spark, dict.fromkeys(["sale_year", "sale_month", "sale_day"], "int"), date_parts
    )
    actual = df.select(sale_date(), month_start(month_index(sale_date()))).collect()
    expected = itertools.starmap(try_make_date, date_parts)
    assert [tuple(row) for row in actual] == [
        (date, date and date.replace(day=1)) for date in expected
    ]


@pytest.mark.parametrize(
    "values", [set(), {None}, {"", "it's"}, {"back\\slash", "${spark.app.name}", None}]
)
def test_null_safe_isin_handles_special_characters_and_never_returns_null(
    spark, values
):
    texts = [None, "", "it's", "back\\slash", "${spark.app.name}", "other"]
    assert apply_column_function(
        spark, lambda _: null_safe_isin("text", values), texts
    ) == [text in values for text in texts]


def test_array_literal_preserves_double_precision(spark):
    numbers = [0.1 + 0.2, None, -1e-300]
    assert spark.range(1).select(array_literal(numbers, "double")).first()[0] == numbers
