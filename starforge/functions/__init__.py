"""Column-level functions: cleansing, parsing and label mapping."""

from starforge.functions.cleanse import (
    amount_stored,
    date_or_default,
    digits_or_null,
    digits_or_zero,
    normalize_email,
    parse_amount,
    parse_date,
    signed_amount_stored,
    strip_text,
    stripped_or_empty,
    title_case,
)
from starforge.functions.labels import normalize_channel, normalize_city, normalize_modality

__all__ = [
    "amount_stored",
    "date_or_default",
    "digits_or_null",
    "digits_or_zero",
    "normalize_channel",
    "normalize_city",
    "normalize_email",
    "normalize_modality",
    "parse_amount",
    "parse_date",
    "signed_amount_stored",
    "strip_text",
    "stripped_or_empty",
    "title_case",
]
