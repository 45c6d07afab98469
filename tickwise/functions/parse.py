"""Column expressions that type vendor text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation; anything else (None, '.', NaN, words) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_number(col: Column | str) -> Column:
    """Vendor number text to double; unparseable text becomes NULL, never NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def parse_integer(col: Column | str) -> Column:
    """Vendor integer text to bigint; decimals, words and overflow become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def parse_date(col: Column | str) -> Column:
    """'YYYY-MM-DD' text to a date; 'null', empty or impossible dates become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def trim_text(col: Column | str) -> Column:
    """Text without surrounding white space of any kind, line breaks and tabs included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def squeeze_symbol(col: Column | str) -> Column:
    """Request symbols: every white space character removed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"\s+", ""))


def ends_in_digit(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("[0-9]$")
