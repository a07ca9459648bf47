"""String helpers for scraped table cells and request addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandscore.functions.keys import _col


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends (like Python's str.strip)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_label(c: Column | str) -> Column:
    """Text before the first '(', stripped and lower-cased.

    ' Alder (Old Town) ' gives 'alder'; footnote marks such as 'birch[2]' stay.
    """
    return F.lower(strip_whitespace(F.substring_index(strip_whitespace(c), "(", 1)))


def grouped_digits(c: Column | str) -> Column:
    """The cell with whitespace stripped and every ',' and '.' deleted."""
    return F.regexp_replace(strip_whitespace(c), r"[,.]", "")


def is_grouped_int(c: Column | str) -> Column:
    """True when the cell is a number in any digit grouping (1,23,456 / 123,456 / 123.456)."""
    return F.coalesce(grouped_digits(c).rlike(r"^[0-9]+$"), F.lit(False))


def parse_grouped_int(c: Column | str) -> Column:
    """The grouped number as BIGINT, or NULL when the cell is not one.

    '1,23,456' -> 123456, '1.5' -> 15, '900[2]' -> NULL, '-5' -> NULL.
    """
    return F.when(is_grouped_int(c), grouped_digits(c).try_cast("bigint"))


def percent_encode(c: Column | str) -> Column:
    """UTF-8 percent-encoding that keeps only A-Z a-z 0-9 - _ . ~ (RFC 3986).

    Spark's url_encode is form encoding: it writes a space as '+', keeps '*'
    and escapes '~'. Those three differences are corrected here; a literal
    '+' in the input is already escaped as %2B, so the first replace is safe.
    """
    encoded = F.url_encode(_col(c))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def fill_template(template: str, c: Column | str, placeholder: str = "{city}") -> Column:
    """Put the percent-encoded value into a template holding the placeholder once."""
    if template.count(placeholder) != 1:
        raise ValueError(f"template must hold {placeholder} exactly once")
    head, tail = template.split(placeholder)
    return F.concat(F.lit(head), percent_encode(c), F.lit(tail))
