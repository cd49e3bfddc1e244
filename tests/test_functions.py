"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, get, lit, split, struct, transform
from pyspark.sql.types import StructType

from tests.support import evaluate_expression, create_df
from vitrine.functions import csv_text, dates, json_values, numbers, sku, text, uris
from vitrine.operators.columns import decode_variant


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, function(col("text")), *cases)))
        == cases
    )


def test_extracts_sku_components(spark):
    cases = {
        "V10": ("V10", None, None),
        "V10-Azul-M": ("V10", "Azul", "m"),
        "V10-Azul-Claro-GG": ("V10", "Azul-Claro", "gg"),
        "V10-38": ("V10", None, "38"),
        "V10-Azul": ("V10", None, None),
        "V10-Azul-48": ("V10", None, None),
        "V10-P-Azul-G": ("V10", None, "p"),
        "V10--M": ("V10", "", "m"),
        "V10-Preto-PP": ("V10", "Preto", "pp"),
        "M-Azul": ("M", None, None),
        "": ("", None, None),
    }
    assert_function_outputs(
        spark,
        lambda code: struct(
            sku.extract_base_code(code), sku.extract_colour(code), sku.size(code)
        ),
        cases,
    )


def test_extracts_ids_from_uris(spark):
    assert_function_outputs(
        spark,
        uris.last_segment,
        {
            "/api/v1/cliente/77/": "77",
            "77": "77",
            "//": "",
            "/a/ b ": " b ",
            None: None,
        },
    )
    cases = {
        "/api/v1/produto/42": 42,
        "/produto/x/produto/7/": 7,
        "/x/1": None,
        "/produto/" + "9" * 19: None,
    }
    assert_function_outputs(spark, uris.product_id, cases)


def test_first_word_handles_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.first_word,
        {
            "Saia Midi": "Saia",
            "  Saia": "Saia",
            "\xa0Saia\xa0Midi": "Saia",
            " \t": None,
        },
    )


def test_word_set_ignores_case_order_and_punctuation(spark):
    assert_function_outputs(
        spark,
        text.word_set,
        {"Saia, MIDI! saia_2": ["2", "midi", "saia"], "ÓCULOS": ["óculos"], "?!": []},
    )


def test_null_if_missing_requires_exact_match(spark):
    assert_function_outputs(
        spark,
        text.null_if_missing,
        {"NA": None, "": None, "#N/A N/A": None, "na": "na", " NA": " NA", None: None},
    )


def test_parses_brl_amounts(spark):
    cases = {
        "R$ 1.234,56": "1234.56",
        "R$59,9": "59.90",
        "-R$5,00": "-5.00",
        "12.50": "1250.00",
        "R$\xa00,005 ": "0.01",
        "R$ 10 - R$ 20": None,
        "1e3": None,
        "9" * 17: None,
        "abc": None,
        None: None,
    }
    assert_function_outputs(
        spark,
        numbers.parse_brl,
        {raw_value: amount and Decimal(amount) for raw_value, amount in cases.items()},
    )


def test_parse_brl_round_trips_formatted_amounts(spark):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 100
        for digits in range(1, 19)
    ]
    formatted = [
        "R$ " + f"{amount:,.2f}".translate(str.maketrans(",.", ".,"))
        for amount in amounts
    ]
    assert_function_outputs(spark, numbers.parse_brl, dict(zip(formatted, amounts)))


def test_strict_parse_brl_raises_only_on_malformed_input(spark):
    strict_expr = numbers.parse_brl(col("text"), strict=True)
    assert evaluate_expression(spark, strict_expr, "R$ 1,00", None) == [
        Decimal(1),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Malformed amount in reais: abc"):
        evaluate_expression(spark, strict_expr, "abc")


def test_maps_month_names_to_numbers(spark):
    assert_function_outputs(
        spark,
        dates.month_number,
        {"JANEIRO": "01", "marco": "03", "MARÇO": "03", "jan": None, "maio ": None},
    )
    assert_function_outputs(
        spark,
        lambda name: dates.month_number(name, fold_accents=False),
        {"marco": "03", "março": None},
    )


def test_builds_dates_from_parts(spark):
    def parse_date(date_col):
        return dates.date_from_parts(
            *[get(split(date_col, "/"), index) for index in range(3)]
        )

    invalid_dates = [
        "2018/02/30",
        "18/02/5",
        "2018/02/005",
        "2018/02/5 ",
        "0000/01/1",
        "2018/02",
    ]
    assert_function_outputs(
        spark,
        parse_date,
        {"2018/02/5": date(2018, 2, 5), **dict.fromkeys(invalid_dates)},
    )


def test_scale_down_and_safe_divide_return_null_on_invalid_input(spark):
    assert_function_outputs(
        spark, lambda value: numbers.scale_down(value, 10), {"25": 2.5, "many": None}
    )
    assert_function_outputs(
        spark, lambda count: numbers.safe_divide(lit(1), count), {"4": 0.25, "0": None}
    )


def test_parse_container_accepts_only_single_json_object_or_array(spark):
    valid_bodies = ["{}", " [1, 2]\n", '{"a": {"b": null}}']
    invalid_bodies = [
        "",
        "7",
        '"x"',
        "null",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[1]],[[2]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
    ]
    cases = {
        **dict.fromkeys(valid_bodies, True),
        **dict.fromkeys([*invalid_bodies, None], False),
    }
    assert_function_outputs(
        spark, lambda body: json_values.parse_container(body).isNotNull(), cases
    )


@pytest.mark.parametrize(
    ("declared", "cases"),
    [
        (
            "bigint",
            {
                "7": 7,
                '"-7"': -7,
                "7.0": None,
                '"7 "': None,
                str(2**63): None,
                "true": None,
                "[7]": None,
            },
        ),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                "1234567890123456.78": Decimal("1234567890123456.78"),
            },
        ),
        ("decimal(18,2)", {'"1e2"': 100, '"x"': None}),
        (
            "timestamp_ntz",
            {
                '"2024-01-31T23:30:00.123456-03:00"': datetime(
                    2024, 1, 31, 23, 30, 0, 123456
                ),
                '"2024-01-31T23:30Z"': datetime(2024, 1, 31, 23, 30),
                '"2024-02-30T00:00:00"': None,
                "2024": None,
            },
        ),
        ("string", {'"S\\u00e3o"': "São", '""': "", "12": "12", "null": None}),
        (
            "array<struct<n: int>>",
            {'[{"n": "1"}, 2, {}]': [(1,), None, (None,)], "{}": None},
        ),
    ],
)
def test_json_field_is_cast_or_null_without_affecting_other_fields(
    spark, declared, cases
):
    bodies_df = create_df(
        spark,
        "body string",
        [(f'{{"value": {value}, "other": "kept"}}',) for value in cases],
    )
    parsed_df = bodies_df.select(json_values.parse_container(col("body")).alias("json"))
    decoded_df = decode_variant(
        parsed_df, "json", StructType.fromDDL(f"value {declared}, other string")
    )
    assert decoded_df.collect() == [(value, "kept") for value in cases.values()]


def test_csv_parsing_round_trips_stdlib_writer_output(spark):
    rng = random.Random(0)

    def random_cell() -> str:
        return "".join(rng.choices('ab ,"\\\n\rç😀', k=rng.randrange(6)))

    tables = [[[random_cell() for _ in range(3)] for _ in range(4)] for _ in range(200)]
    tables.append([["a", '"x",\n' * 200_000], [""] * 5_000])
    csv_contents = []
    for index, table in enumerate(tables):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if index % 3 else csv.QUOTE_MINIMAL
        ).writerows(table)
        csv_contents.append("\ufeff" * (index % 2) + buffer.getvalue())
    assert (
        evaluate_expression(
            spark,
            transform(csv_text.split_records(col("text")), csv_text.cells),
            *csv_contents,
        )
        == tables
    )


def test_normalizes_header_names():
    cases = {
        "Soma de Preço Real": "soma_de_preco_real",
        "Mês": "mes",
        " Price\xa0 (BRL)* ": "price_brl",
        "A - B": "a__b",
        "Nº ﬁnal": "no_final",
        "%": "",
    }
    assert {raw_name: csv_text.normalize_name(raw_name) for raw_name in cases} == cases


@given(st.text())
def test_normalize_name_is_idempotent(raw_name):
    name = csv_text.normalize_name(raw_name)
    assert csv_text.normalize_name(name) == name
