from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.rows import to_arrow_table, money
from tillbook.functions.cleaning import folded_name, local_time, standard_phone
from tillbook.functions.dates import (
    file_date,
    hour_start,
    to_month_index,
    month_index_to_date,
)
from tillbook.functions.money import tariff_fee
from tillbook.functions.spelling import national_number, plain_name
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import MONEY


def assert_maps_values(
    spark, transform, cases: dict, data_type: str = "string"
) -> None:
    df = spark.createDataFrame(
        to_arrow_table(({"value": value} for value in cases), f"value {data_type}")
    )
    assert dict(df.select("value", transform(F.col("value"))).collect()) == cases


def test_phone_standardization_uses_first_matching_format(spark):
    national = "01012345678"
    standardized = dict.fromkeys(
        ["+201012345678", "201012345678", "1012345678", "+20101234567899"], national
    )
    unchanged = {
        phone: phone
        for phone in (
            national,
            "00201012345678",
            " 01012345678",
            "20101234567",
            "",
            None,
        )
    }
    ten_char_cases = {"+201234567": "01234567", "2012345678": "02012345678"}
    assert_maps_values(spark, standard_phone, standardized | unchanged | ten_char_cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(
    spark, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    invalid_inputs = [
        "5/1/2024 09:00:00",
        "31/02/2024 09:00:00",
        "2023-02-29 09:00:00",
        "2024-01-05",
        "2024-01-05 09:00:00.5",
        "2024-01-05 09:00:00\n",
        "2024-01-05T09:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "0000-01-05 09:00:00",
        None,
    ]
    valid_cases = {
        "05/01/2024 09:00:00": datetime(2024, 1, 5, 9),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        # Nonexistent local times: New York skipped this hour for DST, and Apia skipped this whole day.
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "30/12/2011 12:10:00": datetime(2011, 12, 30, 12, 10),
    }
    assert_maps_values(
        spark, local_time, {**dict.fromkeys(invalid_inputs), **valid_cases}
    )
    expected_hours = {
        text: timestamp.replace(minute=0, second=0)
        for text, timestamp in valid_cases.items()
    }
    assert_maps_values(spark, lambda text: hour_start(local_time(text)), expected_hours)


def test_file_date_must_directly_precede_extension(spark):
    undated = dict.fromkeys(
        [
            "2024/03/extra.csv",
            "a_2024-02-30.csv",
            "2024-03-01/a.csv",
            "a_2024-03-01.CSV",
        ]
    )
    dated = dict.fromkeys(
        ["2024/03/a_2024-03-01.csv", "2020-01-01_2024-03-01.csv.tmp"], date(2024, 3, 1)
    )
    assert_maps_values(spark, file_date, undated | dated)


def test_month_index_round_trips_to_month_start(spark):
    cases = {"2024-12-31": date(2024, 12, 1), "2025-01-01": date(2025, 1, 1)}
    assert_maps_values(
        spark,
        lambda text: month_index_to_date(to_month_index(text.cast("date"))),
        cases,
    )


@pytest.mark.parametrize(
    ("kind", "policy", "fees"),
    [
        (
            "receive",
            DEFAULT_POLICY,
            {0: 0, "0.01": 5, 500: 5, "500.01": 10, "1000.01": 15, -700: -5, None: 0},
        ),
        (
            "send",
            DEFAULT_POLICY,
            {0: 0, "49.99": 5, 1000: 5, "1000.01": 10, "2000.01": 15},
        ),
        ("external", DEFAULT_POLICY, {1000: 0}),
        ("Send", DEFAULT_POLICY, {1000: 0}),
        ("send", Policy(fee=2, send_fee_step=300), {300: 2, "300.01": 4}),
    ],
)
def test_tariff_fee_rounds_partial_steps_up(spark, kind, policy, fees):
    cases = {money(amount): fee for amount, fee in fees.items()}
    assert_maps_values(
        spark, lambda amount: tariff_fee(F.lit(kind), amount, policy), cases, MONEY
    )


def test_name_folding_normalizes_only_spaces_and_ascii_case(spark):
    assert_maps_values(
        spark,
        folded_name,
        {"  Amal   ZAKI ": "amal zaki", "ÉMILE\tB": "Émile\tb", "  ": None, None: None},
    )


def test_lenient_normalization_handles_phone_and_name_variants(spark):
    phones = [
        "010-1234-5678",
        "00201012345678",
        "+201012345678 home",
        "1012345678",
        "٠١٠١٢٣٤٥٦٧٨",
    ]
    assert_maps_values(
        spark,
        national_number,
        {**dict.fromkeys(phones, "01012345678"), "unknown": None},
    )
    names = ["Émile D'Or", "Émile  dor.", " EMILE-DOR"]
    assert_maps_values(
        spark,
        plain_name,
        {**dict.fromkeys(names, "emile dor"), "أمل": "امل", "?": None},
    )
