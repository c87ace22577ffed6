"""Text expressions for census replies: strict numbers, place names, identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A place type word after white space: ' city' or ' CDP' (Unicode white space, case kept).
PLACE_TYPE_SUFFIX = r"(?U)\s+(city|CDP)"
# A block-group identifier: exactly 12 ASCII digits.
BLOCK_GROUP_PATTERN = r"^[0-9]{12}\z"


def parse_number(text: Column) -> Column:
    """Text to double when it is a decimal number after trimming spaces, else null.

    'NaN', 'N/A', '' and null give null; sentinels such as -666666666 stay.
    """
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_unparsable(text: Column) -> Column:
    """True for non-null text that is not a decimal number."""
    return text.isNotNull() & ~F.coalesce(F.trim(text).rlike(NUMBER_PATTERN), F.lit(False))


def clean_place_name(name: Column) -> Column:
    """Drop every white-space run followed by 'city' or 'CDP', then cut at the first comma.

    'Salt Lake City city, Utah' gives 'Salt Lake City'; 'Gilbert town, Arizona'
    keeps 'Gilbert town'.
    """
    return F.substring_index(F.regexp_replace(name, PLACE_TYPE_SUFFIX, ""), ",", 1)


def is_block_group_id(value: Column) -> Column:
    """True when ``value`` is exactly 12 ASCII digits."""
    return value.rlike(BLOCK_GROUP_PATTERN)
