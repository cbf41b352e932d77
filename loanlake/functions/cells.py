"""Column expressions that read delivered text cells the way the feeds' fixed schemas bind them.

Every feed cell arrives as text. These helpers turn one cell into a typed value with the
rules the bank's loaders apply, using only built-in Spark expressions so they stay inside
whole-stage code generation:

* a NULL or empty cell is missing; any other text is kept exactly (no trimming, no case change);
* an int cell is an optional sign and ASCII digits that fit in 32 bits;
* a double cell is an optional sign, digits with an optional fraction and an optional
  exponent, optionally surrounded by spaces (``1,250.00``, ``8.5%`` or ``NaN`` are missing);
* a loan date is exactly ``dd/MM/yyyy`` and a snapshot date exactly ``yyyy-MM-dd``, each a
  real calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid cells (regular expressions over the whole cell).
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^ *+[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+ *+\z"
LOAN_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
SNAPSHOT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_cell(c: Column | str) -> Column:
    """The delivered text, with an empty cell read as missing."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or empty."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def int_cell(c: Column | str) -> Column:
    """32-bit integer, or NULL when the cell is not a plain signed run of digits that fits."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def double_cell(c: Column | str) -> Column:
    """Double, or NULL when the cell is not a plain decimal number."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), F.trim(c).try_cast("double"))


def int_is_malformed(c: Column | str) -> Column:
    """Present (non-empty) but failing the int rule."""
    return ~is_missing(c) & int_cell(c).isNull()


def double_is_malformed(c: Column | str) -> Column:
    """Present (non-empty) but failing the double rule."""
    return ~is_missing(c) & double_cell(c).isNull()


def loan_date_cell(c: Column | str) -> Column:
    """Loan business date from ``dd/MM/yyyy`` text, NULL unless exact and a real date from year 1 on.

    Turned into ``yyyy-MM-dd``, which Spark casts several times faster than it parses a date by a format.
    """
    c = _col(c)
    iso = F.concat(c.substr(7, 4), F.lit("-"), c.substr(4, 2), F.lit("-"), c.substr(1, 2))
    return F.when(c.rlike(LOAN_DATE_PATTERN) & ~c.endswith("/0000"), iso.try_cast("date"))


def snapshot_date_cell(c: Column | str) -> Column:
    """Snapshot date from ``yyyy-MM-dd`` text, NULL unless exact and a real date from year 1 on."""
    c = _col(c)
    return F.when(c.rlike(SNAPSHOT_DATE_PATTERN) & ~c.startswith("0000"), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_text(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")
