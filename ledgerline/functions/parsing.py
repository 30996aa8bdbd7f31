"""Parsing of the text columns of the raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent,
# no thousands separators and no comma decimals.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_plain_number(col: Column | str) -> Column:
    """Read text as a plain decimal number, blanks around it ignored; otherwise NULL.

    NULL, empty text, ``n/a``, ``NaN``, infinities and comma decimals give NULL.
    """
    text = F.trim(_col(col))
    number = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)  # hundreds of digits read as infinity


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast("long"))


def _or_fail(value: Column, source: Column, what: str, kind: str) -> Column:
    """``value``; where it is NULL although ``source`` is not, the job fails."""
    failure = F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), source, F.lit("'"))).cast(kind)
    return F.when(source.isNotNull(), F.coalesce(value, failure))


def strict_number(col: Column | str, what: str) -> Column:
    """Read text as a plain number; a non-NULL value that is not one fails the job."""
    return _or_fail(parse_plain_number(col), _col(col), what, "double")


def strict_warehouse_code(col: Column | str) -> Column:
    """``WH-12`` → 12, ``WH-007`` → 7, ``WH--3`` → -3; anything else fails the job."""
    text = F.trim(F.replace(_col(col), F.lit("WH-"), F.lit("")))
    return _or_fail(_integer(text), _col(col), "warehouse_id", "long")


def parse_product_ids(col: Column | str) -> Column:
    """Comma-separated product ids → ``array<bigint>``, order and repeats kept.

    Blanks around each id are accepted; a NULL list is an empty array; an empty or
    malformed element fails the job instead of being dropped.
    """
    found = F.transform(F.split(_col(col), ","), lambda piece: _or_fail(_integer(F.trim(piece)), piece, "product list element", "long"))
    return F.coalesce(found, F.array().cast("array<bigint>"))


def readable_product_ids(col: Column | str) -> Column:
    """The same list for checks of dirty rows: a malformed element is NULL."""
    return F.transform(F.split(_col(col), ","), lambda piece: _integer(F.trim(piece)))
