"""Table-driven cases for the column cleansing functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.functions import (
    amount_stored,
    date_or_default,
    digits_or_null,
    digits_or_zero,
    normalize_channel,
    normalize_city,
    normalize_email,
    normalize_modality,
    parse_amount,
    parse_date,
    signed_amount_stored,
    strip_text,
    title_case,
)


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_strip_text_unicode_whitespace(spark):
    values = ["  Ana ", "\tBo\n", " Cy　", " ", "", None, "a b", "\x1cD\x1f"]
    assert apply(spark, strip_text, values) == ["Ana", "Bo", "Cy", "", "", None, "a b", "D"]


def test_normalize_email(spark):
    values = [" ANA@Example.COM ", None, " x at y.org", "Ñu@X.mx"]
    assert apply(spark, normalize_email, values) == [
        "ana@example.com", "", "x at y.org", "ñu@x.mx",
    ]


def test_title_case_runs_of_letters(spark):
    values = ["mente-cuerpo", "o'neil", "3d fit", "NUTRICIÓN", "bienestar/postura", " ", None]
    assert apply(spark, title_case, values) == [
        "Mente-Cuerpo", "O'Neil", "3D Fit", "Nutrición", "Bienestar/Postura", "", None,
    ]


AMOUNTS = [
    ("$MXN 650", "650.00"), ("-250", "250.00"), ("1,200.50", "1200.50"), ("1.200,50", "1.20"),
    ("Mex. 900", "0.90"), ("1e3", "13.00"), (".5", "0.50"), ("1.005", "1.01"), ("0", "0.00"),
    ("1.2.3", None), (".", None), ("No definido", None), ("", None), (None, None),
    ("１２", None), ("gratis", None),
]


def test_parse_amount_stored(spark):
    got = apply(spark, amount_stored, [a for a, _ in AMOUNTS])
    assert got == [None if e is None else Decimal(e) for _, e in AMOUNTS]


def test_parse_amount_value_unrounded(spark):
    assert apply(spark, parse_amount, ["0.004", "1.2505", "-650", None]) == [0.004, 1.2505, 650.0, None]


def test_signed_amount(spark):
    got = apply(spark, signed_amount_stored, [" -250", "$800", "-", None])
    assert got == [Decimal("-250.00"), Decimal("800.00"), None, None]


DATES = [
    ("02-07-2026", dt.date(2026, 7, 2)), ("2026/7/8", dt.date(2026, 7, 8)),
    (" 8/7/2026 ", dt.date(2026, 7, 8)), ("29/02/2024", dt.date(2024, 2, 29)),
    ("31-02-2026", None), ("07-25-2026", None), ("26-07-05", None), ("2026-07/05", None),
    ("0000-01-01", None), ("01-01-0000", None), ("+12026-01-01", None),
    ("2026-07-05 00:00:00", None), ("fecha mala", None), ("", None), (None, None),
    ("2026-7-5", dt.date(2026, 7, 5)), ("2026 -07-05", None), ("2026-07-05\n", dt.date(2026, 7, 5)),
]


def test_parse_date(spark):
    assert apply(spark, parse_date, [d for d, _ in DATES]) == [e for _, e in DATES]


def test_date_or_default(spark):
    got = apply(spark, date_or_default, ["2026-03-01", "mala", None, "13/13/2026"])
    assert got == [dt.date(2026, 3, 1)] + [dt.date(2026, 1, 1)] * 3


def test_normalize_city(spark):
    values = [" CDMX", "nuevo len", "ATIZAPÁN", "atizapan", "Pue.", "Guadalajara", "qro.", "qro",
              " ", "", None, " mérida "]
    assert apply(spark, normalize_city, values) == [
        "Ciudad de México", "Nuevo León", "Estado de México", "atizapan", "Puebla", "Jalisco",
        "Querétaro", "qro", "", "Desconocida", "Desconocida", "mérida",
    ]


def test_normalize_channel(spark):
    values = ["IG", "fb", "WEB", "google ads", "REFERIDO", "tik-tok", "TikTok", " ", None]
    assert apply(spark, normalize_channel, values) == [
        "Instagram", "Facebook", "Sitio Web", "Google Ads", "Referido", "Tik-Tok", "Tiktok", "",
        "Desconocido",
    ]


def test_normalize_modality(spark):
    values = ["Grabado en vivo", "pregrabado", "hibrido", "exhibición", "presencial", " ", None]
    assert apply(spark, normalize_modality, values) == [
        "En vivo", "Grabado", "Híbrido", "Híbrido", "Presencial", "", "No definida",
    ]


def test_digits(spark):
    values = ["007", " 7", "-7", "+7", "7.0", "12\n", "１２", None, ""]
    assert apply(spark, digits_or_null, values) == [7, None, None, None, None, None, None, None, None]
    assert apply(spark, digits_or_zero, ["150", "85%", "85.5", "-5", None]) == [150, 0, 0, 0, 0]


def test_digit_overflow_fails_the_job(spark):
    with pytest.raises(Exception):
        apply(spark, digits_or_null, ["99999999999"])


def test_amount_overflow_fails_the_job(spark):
    with pytest.raises(Exception):
        apply(spark, amount_stored, ["123456789012"])


def test_utc_date_ignores_the_time_zone(spark):
    from starforge.functions.cleanse import utc_date

    late = spark.sql("SELECT timestamp '2026-03-01 23:30:00+00:00' AS at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/Mexico_City", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert str(late.select(utc_date("at")).first()[0]) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
