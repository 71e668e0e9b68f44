"""Parse amounts and counts from JSON values and spreadsheet cells."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.text import trim_whitespace

KOPECKS_PER_ROUBLE = 100

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A([+-]?)(?=\.?[0-9])([0-9]*)(?:\.[0-9]*)?\z"
_SCIENTIFIC_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\z"


def cast_json_number(value: Column | str, data_type: str) -> Column:
    """Cast a variant holding a JSON number to ``data_type``. Returns null for other JSON types or on overflow.

    A direct cast would also accept ``"12"`` and ``true``. In serialized JSON, only numbers start with a minus
    sign or a digit.
    """
    json_text = F.to_json(value)
    return F.when(F.ascii(json_text).between(ord("-"), ord("9")), json_text).try_cast(
        data_type
    )


def to_roubles(kopecks: Column, data_type: str) -> Column:
    """Convert kopecks to an exact rouble amount. Returns null if it overflows the decimal ``data_type``."""
    # Multiplying decimals is several times faster than dividing them.
    return (
        kopecks.try_cast("decimal(18,2)") * F.lit(Decimal(1) / KOPECKS_PER_ROUBLE)
    ).try_cast(data_type)


def to_roubles_or_zero(kopecks: Column) -> Column:
    """Convert kopecks to roubles, rounded half-even to three decimal places. Nulls become 0."""
    return F.coalesce(
        F.bround(kopecks.cast("double") / KOPECKS_PER_ROUBLE, 3), F.lit(0.0)
    )


def truncate_to_int(cell: Column | str) -> Column:
    """Parse a numeric cell and truncate toward zero. Returns null if missing, invalid or outside the 32-bit range."""
    text = trim_whitespace(cell)
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.regexp_replace(text, _DECIMAL_PATTERN, r"$1\0$2").try_cast("int"),
    ).when(text.rlike(_SCIENTIFIC_PATTERN), text.try_cast("double").try_cast("int"))


def truncate_to_int_or_zero(cell: Column | str) -> Column:
    """Like ``truncate_to_int``, but return 0 instead of null."""
    return F.coalesce(truncate_to_int(cell), F.lit(0))


def parse_integer(cell: Column | str, data_type: str) -> Column:
    """Parse a cell as an integer. Returns null if it is not an integer or overflows ``data_type``."""
    return F.regexp_substr(trim_whitespace(cell), F.lit(_INTEGER_PATTERN)).try_cast(
        data_type
    )


def parse_canonical_id(text: Column | str) -> Column:
    """Parse an ID in canonical decimal form. Returns null for anything else, such as '007' or ' 7'."""
    return F.regexp_substr(text, F.lit(r"\A(?:0|-?[1-9][0-9]*)\z")).try_cast("bigint")
