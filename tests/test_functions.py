import json
import struct
from datetime import date, datetime
from decimal import Decimal
from math import isfinite
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketmill.functions import times
from ticketmill.functions.digests import text_digest
from ticketmill.functions.text import (
    format_id,
    format_json,
    format_double,
    parse_canonical_id,
    format_timestamp,
)

PRINTED_NUMBERS = """
    5 -0.25 10000000 123456789.5 0.0001 0 -0 999999999999999.9 0.30000000000000004
    1e+15 -1.5e+15 2e+23 1e+100 2.5e-05 9.999e-05 5e-324 1.7976931348623157e+308
    NaN Infinity -Infinity
""".split()


def apply(spark, expression, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_format_double_matches_database_format(spark):
    numbers = [*map(float, PRINTED_NUMBERS), None]
    assert apply(spark, format_double("x"), "DOUBLE", numbers) == [
        *PRINTED_NUMBERS,
        None,
    ]


def test_format_double_uses_shortest_repr(spark):
    rng = Random(1)
    numbers = [n for n in struct.unpack("3000d", rng.randbytes(24000)) if isfinite(n)]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 18) for _ in range(3000)]
    for number, text in zip(
        numbers, apply(spark, format_double("x"), "DOUBLE", numbers)
    ):
        assert Decimal(text) == Decimal(repr(number))
        assert ("e" not in text) == (1e-4 <= abs(number) < 1e15)


def test_format_double_uses_shortest_repr_for_powers_of_two_and_large_integers(spark):
    rng = Random(2)
    numbers = [2.0**power for power in range(-1074, 1024)] + [
        n * 5e-324 for n in range(1, 200)
    ]
    numbers += [rng.uniform(1, 10) * 10 ** rng.randint(13, 38) for _ in range(20_000)]
    numbers += [
        float(f"{digits}e{power}")
        for digits in range(1, 100)
        for power in range(14, 40)
    ]
    for number, text in zip(
        numbers, apply(spark, format_double("x"), "DOUBLE", numbers)
    ):
        assert Decimal(text) == Decimal(repr(number))


def test_format_timestamp_trims_trailing_zeros_and_handles_dst_gap(spark):
    texts = [
        "2024-01-02 00:00:00",
        "2024-03-10 02:30:05.6",
        "1969-12-31 23:59:59.00012",
    ]
    values = map(datetime.fromisoformat, texts)
    assert apply(spark, format_timestamp(col("x")), "TIMESTAMP_NTZ", values) == texts


def test_format_id_omits_decimal_places(spark):
    assert apply(spark, format_id(col("x")), "DECIMAL(38, 18)", [Decimal(10100)]) == [
        "10100"
    ]


def test_parse_canonical_id_accepts_only_canonical_form(spark):
    invalid_ids = ["010", "+10", "10.0", " 10", "10\n", "-0", "", "abc", "9" * 20, None]
    parsed = apply(
        spark, parse_canonical_id(col("x")), "STRING", ["10", "-7", "0", *invalid_ids]
    )
    assert parsed == [10, -7, 0] + [None] * len(invalid_ids)


def test_format_json_preserves_nulls_and_microseconds(spark):
    special_chars = 'q"\\\n\x1f\u00e9\U0001f600'
    elements = [
        (datetime(2024, 3, 10, 2, 30, 0, 120), special_chars),
        (None, None),
        None,
    ]
    df = spark.createDataFrame(
        [(elements,)], "x ARRAY<STRUCT<at TIMESTAMP_NTZ, text STRING>>"
    )
    text = df.select(format_json(col("x"), df.schema["x"].dataType)).first()[0]
    assert "\\u001F\u00e9\U0001f600" in text
    assert json.loads(text) == [
        {"at": "2024-03-10T02:30:00.00012", "text": special_chars},
        {"at": None, "text": None},
        None,
    ]


def test_text_digest_hashes_full_text(spark):
    texts = [None, "", "a", "x" * 5000 + "a", "x" * 5000 + "b"]
    digests = apply(spark, F.hex(text_digest("x")), "STRING", texts)
    assert digests[0] is None and len(set(digests)) == len(texts)


def test_hours_between_ignores_dst(spark):
    hours = times.hours_between(
        times.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30)), col("x")
    )
    end_times = [datetime(2024, 3, 11, 2, 30), datetime(2024, 3, 9, 2, 30), None]
    assert apply(spark, hours, "TIMESTAMP_NTZ", end_times) == [24, -24, None]


def test_month_number_round_trips_to_month_start(spark):
    start = times.month_start(times.month_number(col("x")))
    timestamps = [datetime(2023, 12, 31, 23, 59, 59, 999999), datetime(2024, 1, 1)]
    assert apply(spark, start, "TIMESTAMP_NTZ", timestamps) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
