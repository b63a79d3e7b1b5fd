"""Text expressions: display names and case-insensitive matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name", trim: bool = True) -> Column:
    """'First Last'; null when either part is null."""
    f, l = F.col(first), F.col(last)
    if trim:
        f, l = F.trim(f), F.trim(l)
    return F.concat(f, F.lit(" "), l)


def display_name(first: str = "first_name", last: str = "last_name") -> Column:
    """'Last, First' from trimmed parts; null when either part is null."""
    return F.concat(F.trim(F.col(last)), F.lit(", "), F.trim(F.col(first)))


def equals_ignore_case(col: str | Column, value: str) -> Column:
    """Trimmed, lower-cased equality with a caller-supplied value; null never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c)) == F.lit(value.strip().lower())


def contains_ignore_case(col: str | Column, fragment: str) -> Column:
    """Literal substring test ignoring case; % and _ are ordinary characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.instr(F.lower(c), F.lit(fragment.lower())) > 0


def starts_with_ignore_case(col: str | Column, prefix: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.startswith(F.lower(c), F.lit(prefix.lower()))
