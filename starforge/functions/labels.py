"""Canonical labels for free-typed city, channel and modality text.

The vocabularies are data: a mapping from label to the spellings that mean
it, matched after stripping and lower-casing. Misspellings are real entries
and accents are not folded, so 'atizapan' and 'qro' match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.cleanse import _col, lower_stripped, strip_text, title_case

# Mexican states and the spellings typed for them in the user sheet.
CITY_ALIASES: dict[str, list[str]] = {
    "Ciudad de México": ["cdmx", "ciudad de méxico", "ciudad de mexico", "ciudad de mxico"],
    "Nuevo León": ["nuevo león", "nuevo leon", "nuevo len", "monterrey"],
    "Estado de México": [
        "estado de méxico", "estado de mexico", "edomex", "tlalnepantla",
        "atizapán", "atizapn", "toluca",
    ],
    "Puebla": ["puebla", "pue."],
    "Jalisco": ["jalisco", "guadalajara"],
    "Querétaro": ["querétaro", "queretaro", "qro."],
}
CITY_MISSING = "Desconocida"

# Marketing channels and their spellings in the campaign sheet.
CHANNEL_ALIASES: dict[str, list[str]] = {
    "Instagram": ["ig", "instagram"],
    "Facebook": ["fb", "facebook"],
    "Sitio Web": ["web", "sitio web"],
    "Google Ads": ["google ads"],
    "Referido": ["referido"],
}
CHANNEL_MISSING = "Desconocido"

# Course delivery modes, tested as substrings in this order; the first wins.
MODALITY_SUBSTRINGS: list[tuple[str, list[str]]] = [
    ("En vivo", ["vivo"]),
    ("Grabado", ["grab"]),
    ("Híbrido", ["hib", "híb"]),
]
MODALITY_MISSING = "No definida"


def _missing(raw: Column) -> Column:
    return raw.isNull() | (raw == "")


def map_aliases(
    c: Column | str,
    aliases: dict[str, list[str]],
    missing: str,
    otherwise=strip_text,
) -> Column:
    """Map spellings to labels; NULL or '' gives `missing`, others `otherwise`."""
    raw = _col(c)
    key = lower_stripped(F.coalesce(raw, F.lit("")))
    expr = None
    for label, spellings in aliases.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(_missing(raw), F.lit(missing)).otherwise(otherwise(raw))


def map_substrings(
    c: Column | str,
    rules: list[tuple[str, list[str]]],
    missing: str,
    otherwise=title_case,
) -> Column:
    """First rule whose substring occurs in the stripped lower-cased text wins."""
    raw = _col(c)
    key = lower_stripped(F.coalesce(raw, F.lit("")))
    expr = None
    for label, parts in rules:
        cond = None
        for part in parts:
            one = key.contains(part)
            cond = one if cond is None else (cond | one)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(_missing(raw), F.lit(missing)).otherwise(otherwise(raw))


def normalize_city(c: Column | str) -> Column:
    """Six state labels; other values stripped with case kept."""
    return map_aliases(c, CITY_ALIASES, CITY_MISSING, strip_text)


def normalize_channel(c: Column | str) -> Column:
    """Five channel labels; other values stripped and title-cased."""
    return map_aliases(c, CHANNEL_ALIASES, CHANNEL_MISSING, title_case)


def normalize_modality(c: Column | str) -> Column:
    """Live, recorded or hybrid by substring; others title-cased."""
    return map_substrings(c, MODALITY_SUBSTRINGS, MODALITY_MISSING, title_case)


def city_is_mapped(c: Column | str) -> Column:
    """True when the city text is one of the known spellings."""
    key = lower_stripped(F.coalesce(_col(c), F.lit("")))
    return key.isin(*[s for spellings in CITY_ALIASES.values() for s in spellings])
