import csv
import io
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ledgerflow.functions.billing import (
    CLIENT_ID_PATTERN,
    name_key,
    normalize_name,
    normalize_status,
)
from ledgerflow.functions.csv_fields import count_fields, has_open_quote, split_fields
from ledgerflow.functions.dates import (
    DATE_FORMATS,
    MONTHS,
    DateFormat,
    date_pattern,
    form_number,
    parse_date,
    to_utc_date,
)
from ledgerflow.functions.money import parse_amount, parse_formatted_amount
from ledgerflow.functions.text import WHITE_SPACE, matches, strip
from ledgerflow.ingest.rules import rule_shape
from tests.helpers import parse_utc_timestamp, table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value")).alias("result")).collect())


def assert_function_results(spark, column_fn, cases, data_type="string"):
    assert apply_to_values(spark, column_fn, cases, data_type) == cases


def test_strip_and_matches_ignore_surrounding_unicode_whitespace(spark):
    padded = f"{WHITE_SPACE}A12345{WHITE_SPACE}"
    assert_function_results(
        spark,
        strip,
        {
            padded: "A12345",
            " a b ": "a b",
            "\u200bx": "\u200bx",
            "\xe0 ": "\xe0",
            None: None,
        },
    )
    cases = {
        padded: True,
        "A123456": False,
        "A12345\nx": False,
        "A١٢٣٤٥": False,
        None: False,
    }
    assert_function_results(spark, lambda text: matches(text, CLIENT_ID_PATTERN), cases)


def test_normalize_name_and_name_key(spark):
    cases = {
        "o'neil smith-jones": "ONeil SmithJones",
        "\tACME LLC\xa0": "Acme Llc",
        "-a--b '": "AB ",
    }
    assert_function_results(spark, normalize_name, cases)
    assert_function_results(
        spark, name_key, {" O'Neil & Söhne 2": "oneilshne", "123": None, None: None}
    )


def test_normalize_status(spark):
    assert_function_results(
        spark,
        normalize_status,
        {" y ": "ACTIVE", "Inactive": "INACTIVE", "pending": None, "yn": None},
    )


def test_parse_amount(spark, any_sql_mode):
    valid = {
        " 12.345\xa0": "12.35",
        "-12.345": "-12.35",
        "0.005": "0.01",
        "0.00499999999999999999999": "0",
        "+.5": "0.5",
        "7.": "7",
        "1.5E3": "1500",
        "0e99": "0",
        "1e-999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = ["9999999999999999.995", "1e999999999", "$5", "1,234.50", "(1)"]
    invalid += ["1d", "NaN", "inf", ".", "", None]
    assert_function_results(
        spark,
        parse_amount,
        {text: Decimal(n) for text, n in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_formatted_amount(spark):
    valid = {"$-3.50": "-3.5", " ($1,234.50)": "-1234.5", "1,234": "1234"}
    valid |= {"1.234,5": "1234.5", "7,17": "7.17"}
    invalid = dict.fromkeys(["12,34,56", "1234,567", "(-1)", "tbc"])
    assert_function_results(
        spark,
        parse_formatted_amount,
        {text: Decimal(n) for text, n in valid.items()} | invalid,
    )


def test_date_parsing_and_format_detection(spark, any_sql_mode):
    valid = {
        "2024-01-01T23:30:00-05:00": (date(2024, 1, 2), 0),
        "2024-03-01 5:29:59.999+05:30": (date(2024, 2, 29), 0),
        "2024-01-01T23:45:00-00:30": (date(2024, 1, 2), 0),
        "\xa02024-1-2T00:00:00Z\n": (date(2024, 1, 2), 0),
        "5/6/2021": (date(2021, 5, 6), 1),
        "05/06/68": (date(2068, 5, 6), 2),
        "05/06/69": (date(1969, 5, 6), 2),
        "2009/07/07 23:59:59": (date(2009, 7, 7), 3),
        "1582/10/10": (date(1582, 10, 10), 4),
        "07-jUL-2009": (date(2009, 7, 7), 5),
        "1-APR-24": (date(2024, 4, 1), 6),
        "Sep 3, 2025": (date(2025, 9, 3), 7),
        "03-04-2021": (date(2021, 4, 3), 8),
    }
    invalid = [
        "31/12/2024",
        "02/30/2024",
        "2024-01-01 24:00:00",
        "2024-01-01 1:1:60",
        "2024-01-01Z",
    ]
    invalid += [
        "0000-01-01",
        "2024",
        "45321",
        "March 3, 2025",
        "2024-01-01 x",
        "a\nb",
        "1,2,3",
        "",
        None,
    ]
    assert_function_results(
        spark,
        parse_date,
        {text: day for text, (day, _) in valid.items()} | dict.fromkeys(invalid),
    )
    assert_function_results(
        spark,
        form_number,
        {text: format_index for text, (_, format_index) in valid.items()},
    )


def test_date_parser_and_pattern_accept_only_valid_calendar_dates(spark):
    expected = {}
    for year, month, day in product(
        (1900, 1996, 2000, 2023, 2024), range(1, 13), (0, 1, *range(28, 33))
    ):
        short_year = f"{year % 100:02}"
        month_name = MONTHS[month - 1]
        formats_by_text = {
            f"{year}-{month:02}-{day}": "%Y-%m-%d",
            f"{month}/{day}/{short_year}": "%m/%d/%y",
            f"{day:02}-{month_name.upper()}-{short_year}": "%d-%b-%y",
            f"{month_name} {day}, {year}": "%b %d, %Y",
        }
        for text, date_format in formats_by_text.items():
            try:
                expected[text] = datetime.strptime(text, date_format).date()
            except ValueError:
                expected[text] = None
    assert_function_results(spark, parse_date, expected)
    is_date = {text: day is not None for text, day in expected.items()}
    assert_function_results(spark, lambda text: matches(text, date_pattern()), is_date)


def test_parse_date_accepts_custom_formats(spark):
    formats = (*DATE_FORMATS, DateFormat(r"<D>\.<M>\.<Y>"))
    assert_function_results(
        spark, lambda text: parse_date(text, formats), {"3.4.2024": date(2024, 4, 3)}
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = ["2024-01-01T23:59:59.999999", "2024-01-02", "1969-12-31T23:59:59.5"]
    df = table(
        spark, "time timestamp", [(parse_utc_timestamp(ts),) for ts in timestamps]
    )
    assert [str(day) for (day,) in df.select(to_utc_date("time")).collect()] == [
        ts[:10] for ts in timestamps
    ]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, expected = Random(1), {}
    for _ in range(400):
        lengths = rng.choices(range(5), k=rng.randint(2, 5))
        fields = ["".join(rng.choices('a ,"\\é', k=length)) for length in lengths]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        expected[buffer.getvalue()] = fields
    expected['12" pipe,3" valve'] = ['12" pipe', '3" valve']
    expected['a,"' + 'x"",' * 50_000 + '"'] = ["a", 'x",' * 50_000]
    assert_function_results(spark, split_fields, expected)
    assert_function_results(
        spark, count_fields, {line: len(fields) for line, fields in expected.items()}
    )
    assert_function_results(
        spark, has_open_quote, dict.fromkeys(expected, False) | {'a,"cut': True}
    )


def test_rule_shape_encodes_matching_rule_per_field(spark):
    invoice_cases = {
        "INV-AB12345,\tC00001 ,2024-01-31,12.50,,GROUND,USD,Ann Lee": "ICD..TUN",
        '"Jan 5, 2024","C00001,C00002"," 2DAY\n","""USD"""': "D.T.",
        "Jan 5, 2024": "..",
        "usd,active,2023-02-29,Ann  Lee,Ann\nLee,": "......",
    }
    assert_function_results(
        spark, lambda line: rule_shape(line, lit("invoices")), invoice_cases
    )
    assert_function_results(
        spark,
        lambda line: rule_shape(line, lit("clients")),
        {"usd,N,GROUND,INV-AB12345": "US.."},
    )
