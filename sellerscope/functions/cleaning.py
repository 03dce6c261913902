"""Cleaning of exported text cells: money and percent text, and mixed-format report dates.

Everything here is a native ``Column`` expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbols(c: str | Column, symbols: str = "$%") -> Column:
    """Text with every character of ``symbols`` removed."""
    return F.translate(_col(c), symbols, "")


def number_text(c: str | Column, symbols: str = "$%") -> Column:
    """The cleaned text when it is a plain decimal, else null.

    A plain decimal has an optional sign, digits and at most one point (``5``, ``-2.5``, ``.5``, ``5.``).  The
    test is that the text holds nothing but digits, point and sign characters; of such texts a numeric cast
    accepts exactly the plain decimals, so ``$1,234.50``, ``<5%``, empty text, ``nan``, ``inf`` and ``1e3`` all
    give null and NaN or infinity never enter a table.  Nothing is trimmed beyond removing the symbols.  This
    is the same rule as the pattern ``PLAIN_DECIMAL`` without a regular expression per cell.
    """
    text = strip_symbols(c, symbols)
    return F.when(F.translate(text, "0123456789.+-", "") == "", text)


def clean_double(c: str | Column, symbols: str = "$%", thousands: bool = False) -> Column:
    """Money or percent text as a double (see ``number_text``); text that does not parse is null.

    With ``thousands`` a comma is read as a thousands separator, so ``$1,234.50`` gives 1234.5.
    """
    return number_text(c, symbols + ("," if thousands else "")).try_cast("double")


def clean_money(c: str | Column, thousands: bool = False) -> Column:
    """Money text as ``decimal(18,2)`` (see ``number_text``); with ``thousands`` commas separate thousands."""
    return number_text(c, "$%" + ("," if thousands else "")).try_cast(MONEY)


def cleaned_to_null(raw: str | Column, cleaned: Column) -> Column:
    """True where a non-null text cell became null by cleaning."""
    return _col(raw).isNotNull() & cleaned.isNull()


def _ymd(text: Column, pattern: str, y: int, m: int, d: int) -> Column:
    parts = [F.regexp_extract(text, pattern, i) for i in (y, m, d)]
    iso = F.format_string("%s-%s-%s", *parts)
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-M-d"))


ISO_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"
ISO_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})([ T].*)?$"
NUMERIC_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_report_date(c: str | Column) -> Column:
    """Report date text to a date.

    The trimmed text is read as ISO ``yyyy-M-d`` or ``yyyy/M/d`` (a trailing time of day is ignored), else as
    day-first ``d/M/yyyy``, else as month-first ``M/d/yyyy``.  Impossible dates (``2025-02-30``) and any other
    text give null.  So ``04/03/2025`` is 4 March 2025 and ``8/31/2025`` is 31 August 2025.
    """
    text = F.trim(_col(c))
    return F.coalesce(
        _ymd(text, ISO_DASH, 1, 2, 3),
        _ymd(text, ISO_SLASH, 1, 2, 3),
        _ymd(text, NUMERIC_SLASH, 3, 2, 1),
        _ymd(text, NUMERIC_SLASH, 3, 1, 2),
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def month_end(d: str | Column) -> Column:
    return F.last_day(_col(d))


def week_start(d: str | Column) -> Column:
    """The Monday on or before the date; weeks may span New Year."""
    return F.date_trunc("week", _col(d)).cast("date")


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")
