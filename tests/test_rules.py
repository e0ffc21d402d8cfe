"""Tests for the validation rules and their error messages. All malformed values are synthetic."""

import re
import sys
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import timestamp_at, collect_dicts, make_df, make_record
from vigilake.functions.dates import parse_iso_date
from vigilake.functions.numbers import percentage
from vigilake.functions.rules import (
    Rule,
    is_valid,
    report_not_in_future,
    standard_rules,
)
from vigilake.functions.text import is_blank
from vigilake.operators.validation import validate
from vigilake.schema import FIELDS

CASES = [
    ({}, None),
    ({"report_date": "2024-01-05"}, None),
    ({"onset_date": "2024-02-29", "report_date": "2024-02-29"}, None),
    ({"onset_date": "0001-01-01", "report_date": "9999-12-31"}, None),
    ({"study_id": " x", "adverse_event": "\u200b"}, None),
    ({"subject_id": ""}, "Missing required field: subject_id"),
    ({"study_id": "\u00a0"}, "Missing required field: study_id"),
    ({"adverse_event": None}, "Missing required field: adverse_event"),
    (
        {"subject_id": "   "},
        "Missing required field: subject_id, Invalid subject_id format: '   '",
    ),
    (
        {"severity": "\t"},
        "Missing required field: severity, Invalid severity value: '\t'",
    ),
    (
        {"onset_date": " "},
        "Missing required field: onset_date, Invalid onset_date format: ' '",
    ),
    (
        dict.fromkeys(FIELDS),
        ", ".join(f"Missing required field: {name}" for name in FIELDS),
    ),
    *(
        ({"subject_id": text}, f"Invalid subject_id format: '{text}'")
        for text in (
            "SUB-15",
            "SUB-000001",
            "sub-00001",
            "SUB-00001 ",
            "SUB-00001\n",
            "SUB-0000１",
        )
    ),
    *(
        ({"severity": text}, f"Invalid severity value: '{text}'")
        for text in ("mild", " MILD", "BAD, 'X'", "%s $1")
    ),
    *(
        ({"onset_date": text}, f"Invalid onset_date format: '{text}'")
        for text in (
            "2023-02-29",
            "2024-1-5",
            "0000-01-01",
            "31-12-2024",
            "2024-01-05T00",
            "2024-01-0５",
        )
    ),
    ({"report_date": "2023/01/01"}, "Invalid report_date format: '2023/01/01'"),
    (
        {"report_date": "2024-01-04"},
        "report_date '2024-01-04' is before onset_date '2024-01-05'",
    ),
    (
        {
            "subject_id": "SUB-1",
            "study_id": None,
            "severity": "EXTREME",
            "report_date": "2024-01-04",
        },
        "Missing required field: study_id, Invalid subject_id format: 'SUB-1', Invalid severity value: 'EXTREME', "
        "report_date '2024-01-04' is before onset_date '2024-01-05'",
    ),
]


@pytest.fixture(scope="module")
def verdicts(spark) -> list[dict]:
    records_df = make_df(
        spark, "processed_history", [make_record(**overrides) for overrides, _ in CASES]
    )
    return collect_dicts(validate(records_df).withColumn("valid", is_valid()))


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[ascii(overrides) for overrides, _ in CASES]
)
def test_reports_all_validation_errors_in_order(verdicts, number):
    _, expected_error = CASES[number]
    assert verdicts[number]["validation_error"] == expected_error
    assert verdicts[number]["valid"] == (expected_error is None)


def test_is_blank_matches_python_isspace(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 8)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts_df = make_df(
        spark, "text string", [{"text": character * 2} for character in characters]
    )
    blank_characters = {
        row["text"][0] for row in collect_dicts(texts_df.filter(is_blank(col("text"))))
    }
    assert blank_characters == {
        character for character in characters if character.isspace()
    }


def test_parse_iso_date_accepts_only_valid_gregorian_dates(spark):
    def parse_expected_date(text: str) -> date | None:
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None

    def generate_single_edits(text: str) -> set[str]:
        edits = product(range(len(text) + 1), (0, 1), ["", *"02-+ T\n５"])
        return {
            text[:position] + replacement + text[position + width :]
            for position, width, replacement in edits
        }

    years = (0, 1, 1500, 1582, 1900, 2000, 2023, 2024, 9999)
    rows = [
        {"text": f"{year:04}-{month:02}-{day:02}"}
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    rows += [
        {"text": text}
        for text in {
            edited_twice
            for edited_once in generate_single_edits("2024-01-15")
            for edited_twice in generate_single_edits(edited_once)
        }
    ]
    for row in collect_dicts(
        make_df(spark, "text string", rows).withColumn(
            "day", parse_iso_date(col("text"))
        )
    ):
        assert row["day"] == parse_expected_date(row["text"])


def test_custom_rule_errors_follow_standard_rule_errors(spark):
    placeholder_rule = Rule(
        "placeholder",
        "subject_id",
        col("subject_id") == "SUB-00000",
        lit("Placeholder subject"),
    )
    rules = (*standard_rules(), report_not_in_future(), placeholder_rule)
    records = [
        make_record(
            report_date="2024-06-02", ingestion_timestamp=timestamp_at(hours=12)
        ),
        make_record(
            report_date="2024-06-02",
            ingestion_timestamp=timestamp_at(hours=11.9),
            subject_id="SUB-00000",
            severity="x",
        ),
        make_record(subject_id=None),
    ]
    assert [
        row["validation_error"]
        for row in collect_dicts(
            validate(make_df(spark, "processed_history", records), rules)
        )
    ] == [
        None,
        "Invalid severity value: 'x', report_date '2024-06-02' is in the future, Placeholder subject",
        "Missing required field: subject_id",
    ]


def test_percentage_rounds_half_up_exactly(spark):
    expected = {
        (1, 3): 33.33,
        (2, 3): 66.67,
        (201, 20_000): 1.01,
        (1, 32): 3.13,
        (10**13, 10**13): 100.0,
        (0, 0): None,
    }
    counts_df = spark.createDataFrame(list(expected), "part bigint, whole bigint")
    rows = counts_df.select("*", percentage(col("part"), col("whole"))).collect()
    assert {(part, whole): percent for part, whole, percent in rows} == expected
