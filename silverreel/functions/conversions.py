"""Type conversions that return null for invalid values, regardless of ANSI mode.

Strings are validated against a regex before casting. Spark's casts accept formats that are invalid in
the catalogue ("1d", hexadecimal floats, "2011-3-4"), and each failed cast incurs exception overhead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, when

_DECIMAL_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
_FLOAT_PATTERN = (
    rf"(?i)\A\s*+[+-]?(?:{_DECIMAL_PATTERN}(?:e[+-]?\d++)?|inf(?:inity)?|nan)\s*+\z"
)
_INTEGRAL_PATTERN = rf"\A\s*+[+-]?{_DECIMAL_PATTERN}\s*+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_float(text: Column, data_type: str = "double") -> Column:
    """Parse decimal or scientific notation, NaN or Infinity, allowing a sign and surrounding whitespace."""
    return when(text.rlike(_FLOAT_PATTERN), text.try_cast(data_type))


def parse_integral(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed decimal, truncating toward zero. Return null for scientific notation or overflow."""
    integer_part = regexp_replace(
        text, r"(?s)\A\s*(?<sign>[+-]?)(?<digits>\d*).*", "${sign}0${digits}"
    )
    return when(text.rlike(_INTEGRAL_PATTERN), integer_part.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def safe_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Cast to ``target_type``. Numbers are never cast via strings, where 12000000 would become "1.2E7"."""
    if source_type == target_type:
        return value
    if source_type == "string":
        if target_type in ("double", "float"):
            return parse_float(value, target_type)
        if target_type in ("int", "bigint"):
            return parse_integral(value, target_type)
        if target_type == "date":
            return parse_date(value)
    if target_type == "date" and not source_type.startswith("timestamp"):
        # Schema inference yields a numeric column when a batch contains only bare years or blanks.
        return lit(None).cast("date")
    return value.try_cast(target_type)
