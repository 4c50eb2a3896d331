"""Strict parsing of delimited text. Malformed input yields null instead of failing the job."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, when

# Numeric formats in raw files: ASCII digits only, with at most 18 before the decimal point to fit in 64 bits.
INTEGER_PATTERN = r"\A *-?[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *-?[0-9]{1,18}(\.[0-9]+)? *\z"


def split_literal(text: Column, separator: str, limit: int = -1) -> Column:
    """Split text on a literal separator from left to right, keeping empty fields. Quotes have no special meaning."""
    return split(text, re.escape(separator), limit)


def split_fixed(text: Column, separator: str, n_fields: int) -> list[Column]:
    """Split text into exactly ``n_fields`` columns. The last holds the remainder; missing fields are empty strings."""
    fields = split_literal(text, separator, n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Unlike a cast, this rejects ``+1``, ``1.0`` and tabs."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse an integer or decimal string as a double. Unlike a cast, this rejects ``NaN``, ``1e3`` and ``.5``."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
