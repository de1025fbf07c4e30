"""A small hand-built landing set in which every reject rule fires once.

All names, addresses and amounts are made up for the tests.
"""

from pyspark.sql import SparkSession

from starforge.sources.landing import STAGING_COLUMNS

USERS = [
    (1, "1", " Ana ", " ANA@example.com ", "cdmx", "2026-03-01", "ig"),
    (2, "2", "Bo", None, "Puebla", "2026-03-02", "fb"),
    (3, "3", "Cy", "cy.example.com", "Toluca", "2026-03-03", "web"),
    (4, "4", "Ana B", "ana@example.com", "qro.", "2026-03-04", "ig"),
    (5, "U5", "Di", "di@example.com", " mérida ", "fecha mala", None),
    (6, "6", "O'Neil", "@", None, "5/4/2026", "fb"),
]
COURSES = [
    (1, "1", "Yoga", "salud", "Lu", "vivo", "No definido"),
    (2, "2", " Yoga ", "mente-cuerpo", " Lu ", "Grabado en vivo", "$800"),
    (3, "3", "Yoga", "salud", "Lu", "grabado", "900"),
    (4, "4", " ", "salud", "Lu", "grabado", "gratis"),
    (5, "5", "Box", "FUERZA", "Max", "HÍBRIDO", "0"),
]
CAMPAIGNS = [
    (1, "1", "Verano", "IG", "MXN 1,200.50", "01-06-2026", "2026/08/31"),
    (2, "2", "Otoño", "tik-tok", "500", "31-02-2026", None),
    (3, "3", "Verano", "fb", "10", None, None),
    (4, None, None, "web", "10", None, None),
    (5, "5", "Invierno", "web", "1.2.3", None, None),
    (6, "6", "Extra", None, "0", "2026-12-31", "2026-01-01"),
]
NOTES = [
    (1, "Verano", "IG", "Eva", "Alcance", "a"),
    (2, "Verano", "IG", "Leo", "Ventas", "b"),
    (3, "Extra", "", "", "", ""),
    (4, "Sin uso", "FB", "Sol", "Marca", "c"),
]
ENROLLMENTS = [
    (1, "1", "ana@example.com", "Yoga", "Verano", "2026-07-01", "0", "10"),
    (2, "2", " ANA@example.com", "Yoga ", "Verano", "01-07-2026", "$800", "50"),
    (3, "3", "ana@example.com", "Yoga", "Verano", "2026/07/01", "900", "60"),
    (4, "4", "di@example.com", "Yoga", "Otoño", "2/7/2026", "-250", "85%"),
    (5, "E5", "di@example.com", "Box", "Verano", "2026-07-03", "MXN 1,000.50", "150"),
    (6, "6", "nobody", "Nada", "Nada", "2026-07-04 00:00:00", "0", "1"),
    (7, "7", "cy.example.com", "Nada", "Verano", "2026-07-04", "100", "1"),
    (8, "8", "ana@example.com", "yoga", "Verano", "2026-07-04", "100", "1"),
    (9, "9", "ana@example.com", "Box", "Invierno", "2026-07-04", "100", "1"),
    (10, "10", "@", "Box", "Otoño", "2026-07-05", "0.004", None),
]
PAYMENTS = [
    (1, "1", "ana@example.com", "2026-07-01", "$800", "card", "TX-1", "Pagado"),
    (2, "1", "ana@example.com", "2026-07-01", "$800", "card", "TX-1", "Pagado"),
    (3, "2", " DI@example.com", "02-07-2026", "-250", "", "TX-2", "pagado "),
    (4, "3", "zed@example.com", "2026-07-02", "100", "cash", "TX-2", "pending"),
]


def _frame(spark: SparkSession, table: str, rows):
    cols = ["load_seq"] + STAGING_COLUMNS[table]
    schema = ", ".join(["load_seq bigint"] + [f"{c} string" for c in cols[1:]])
    return spark.createDataFrame(rows, schema)


def golden_staging(spark: SparkSession) -> dict:
    return {
        "stg_users": _frame(spark, "stg_users", USERS),
        "stg_courses": _frame(spark, "stg_courses", COURSES),
        "stg_campaigns": _frame(spark, "stg_campaigns", CAMPAIGNS),
        "stg_enrollments": _frame(spark, "stg_enrollments", ENROLLMENTS),
        "stg_payments": _frame(spark, "stg_payments", PAYMENTS),
        "stg_campaign_notes": _frame(spark, "stg_campaign_notes", NOTES),
    }
