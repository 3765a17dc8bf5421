"""Display text of dashboard values in the display currency's locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitloom.functions.columns import col_of

NBSP = "\u00a0"  # no-break space, as the locales put between number and symbol
# Currency symbol and placement per display currency, as the locales write them:
# GBP en-GB, USD en-US, EUR de-DE, BRL pt-BR.
CURRENCY_STYLE = {
    "GBP": ("£", "prefix"),
    "USD": ("$", "prefix"),
    "EUR": ("€", "suffix"),
    "BRL": ("R$", "prefix_spaced"),
}
# Locales that group with '.' and mark decimals with ','.
COMMA_DECIMAL = ("EUR", "BRL")
DASH = "—"


def grouped(x, currency) -> Column:
    """|x| rounded half up to cents with thousands grouping, separators swapped
    for comma-decimal locales."""
    text = F.format_number(F.round(F.abs(col_of(x).cast("decimal(38,6)")), 2), 2)
    swapped = F.translate(text, ",.", ".,")
    return F.when(col_of(currency).isin(*COMMA_DECIMAL), swapped).otherwise(text)


def money_text(x, currency) -> Column:
    """Money in the currency's locale, e.g. £1,234.50, 1.234,50 €, R$ 1.234,50;
    negative values carry a leading minus."""
    cur = col_of(currency)
    body = grouped(x, cur)
    sign = F.when(F.round(col_of(x).cast("decimal(38,6)"), 2) < 0, F.lit("-")).otherwise(F.lit(""))
    out = F.concat(sign, F.lit("£"), body)
    for code, (symbol, place) in CURRENCY_STYLE.items():
        if place == "prefix":
            styled = F.concat(sign, F.lit(symbol), body)
        elif place == "prefix_spaced":
            styled = F.concat(sign, F.lit(symbol + NBSP), body)
        else:
            styled = F.concat(sign, body, F.lit(NBSP + symbol))
        out = F.when(cur == code, styled).otherwise(out)
    return out


def count_text(x) -> Column:
    """Rounded integer with comma grouping, e.g. 1,235."""
    return F.format_number(F.round(col_of(x).cast("double"), 0), 0)


def percent_text(x, digits: int = 1) -> Column:
    return F.concat(F.format_string(f"%.{digits}f", col_of(x).cast("double") * 100), F.lit("%"))


def multiple_text(x) -> Column:
    """Multiplier with two decimals, a dash when zero."""
    v = col_of(x).cast("double")
    return F.when((v == 0) | v.isNull() | F.isnan(v), F.lit(DASH)).otherwise(F.format_string("%.2f", v))


def delta_text(d) -> Column:
    """Signed whole-percent change, e.g. +10%, -50%, 0%."""
    v = col_of(d).cast("double")
    sign = F.when(v > 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(sign, F.format_string("%.0f", v * 100), F.lit("%"))
