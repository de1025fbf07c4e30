"""The smallest end-to-end warehouse: each of the fifteen reject codes fires once."""

import datetime as dt
from decimal import Decimal

import pytest

from golden import golden_staging
from starforge.plans.reports import (
    control_totals_report,
    format_measures_report,
    revenue_by_campaign_report,
    revenue_by_course_report,
)
from starforge.plans.warehouse import Warehouse

D = Decimal


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(golden_staging(spark))


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_dim_user(wh):
    assert rows(wh.dim_user, "user_sk") == [
        (1, 1, "Ana", "ana@example.com", "Ciudad de México", dt.date(2026, 3, 1)),
        (2, None, "Di", "di@example.com", "mérida", dt.date(2026, 1, 1)),
        (3, 6, "O'Neil", "@", "Desconocida", dt.date(2026, 4, 5)),
    ]


def test_dim_course(wh):
    assert rows(wh.dim_course, "course_sk") == [
        (1, 2, "Yoga", "Mente-Cuerpo", "Lu", "En vivo", D("800.00")),
        (2, 5, "Box", "Fuerza", "Max", "Híbrido", D("0.00")),
    ]


def test_dim_campaign(wh):
    assert rows(wh.dim_campaign, "campaign_sk") == [
        (1, 1, "Verano", "Instagram", D("1200.50"), "Leo", "Ventas", dt.date(2026, 6, 1),
         dt.date(2026, 8, 31)),
        (2, 2, "Otoño", "Tik-Tok", D("500.00"), "Marketing General", "Promoción General", None, None),
        (3, 6, "Extra", "Desconocido", D("0.00"), "", "", dt.date(2026, 12, 31), dt.date(2026, 1, 1)),
    ]


def test_fact(wh):
    assert rows(wh.fact_enrollment, "enrollment_sk") == [
        (1, 1, 1, 1, 2, dt.date(2026, 7, 1), D("800.00"), 50),
        (2, 2, 1, 2, 4, dt.date(2026, 7, 2), D("250.00"), 0),
        (3, 2, 2, 1, None, dt.date(2026, 7, 3), D("1000.50"), 150),
        (4, 3, 2, 2, 10, dt.date(2026, 7, 5), D("0.00"), 0),
    ]


def test_reject_log(wh):
    got = [tuple(r) for r in wh.reject_log.select(
        "reject_id", "source_table", "source_id", "reason_code").orderBy("reject_id").collect()]
    assert got == [
        (1, "stg_users", "2", "email_empty"),
        (2, "stg_users", "3", "email_no_at"),
        (3, "stg_users", "4", "email_duplicate"),
        (4, "stg_courses", "1", "cost_invalid"),
        (5, "stg_courses", "3", "course_duplicate"),
        (6, "stg_courses", "4", "course_empty"),
        (7, "stg_campaigns", "3", "campaign_duplicate"),
        (8, "stg_campaigns", "None", "campaign_empty"),
        (9, "stg_campaigns", "5", "budget_invalid"),
        (10, "stg_enrollments", "1", "amount_invalid"),
        (11, "stg_enrollments", "3", "enrollment_duplicate"),
        (12, "stg_enrollments", "6", "date_invalid"),
        (13, "stg_enrollments", "7", "user_unknown"),
        (14, "stg_enrollments", "8", "course_unknown"),
        (15, "stg_enrollments", "9", "campaign_unknown"),
    ]
    reasons = {r["reason_code"]: r["reason"] for r in wh.reject_log.collect()}
    assert reasons["user_unknown"] == "Usuario inexistente en dim_usuario"
    assert wh.reject_log.select("rejected_at").distinct().count() == 1


def test_revenue_reports(wh):
    assert [tuple(r) for r in revenue_by_campaign_report(wh).collect()] == [
        ("Verano", "Instagram", 2, D("1800.50")),
        ("Otoño", "Tik-Tok", 2, D("250.00")),
    ]
    assert [tuple(r) for r in revenue_by_course_report(wh).collect()] == [
        ("Yoga", "Mente-Cuerpo", "En vivo", 2, D("1050.00"), 25.0),
        ("Box", "Fuerza", "Híbrido", 2, D("1000.50"), 75.0),
    ]
    fm = {r["course_name"]: (r["revenue_text"], r["progress_text"])
          for r in format_measures_report(revenue_by_course_report(wh)).collect()}
    assert fm == {"Yoga": ("$1,050.00", "25.0%"), "Box": ("$1,000.50", "75.0%")}


def test_same_result_without_cutting_lineage(spark, wh):
    lazy = Warehouse(golden_staging(spark), cut_lineage=False)
    assert rows(lazy.fact_enrollment, "enrollment_sk") == rows(wh.fact_enrollment, "enrollment_sk")
