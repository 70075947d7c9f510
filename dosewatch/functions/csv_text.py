"""SQL expressions for splitting CSV export lines into fields and parsing typed values.

These expressions never raise and are independent of the session time zone and ANSI mode: an invalid
value must be reported with its location in the export rather than fail the job.
"""

from __future__ import annotations

from dosewatch.functions.sql import literal, literals
from dosewatch.schema import DATE, INTEGER, MONEY, NUMBER, TIMESTAMP

# Strings that source systems use to represent a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers and atomic groups keep matching linear and stack-safe at any field length.
# Enclosing quotes are not captured if the field has no embedded quotes, which saves stripping them.
_FIELD_AND_COMMA = (
    r'(?:"(?=(?>[^"]*)",))?+((?<=")(?>[^"]*)|"[^"]*+(?:""[^"]*+)*+"|(?>[^,]*))"?,'
)
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TYPE_PATTERNS = {
    DATE: _DAY,
    TIMESTAMP: rf"{_DAY}T{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_AND_MINUTE})?",
    NUMBER: _DECIMAL,
    INTEGER: _DECIMAL,
    MONEY: _DECIMAL,
}
VALUE_TYPES = tuple(_TYPE_PATTERNS)


def split_line(line: str) -> str:
    """Split a line and unquote every field. Quotes are escaped by doubling, not by backslashes."""
    return f"transform({raw_fields(line)}, f -> {unquote('f')})"


def raw_fields(line: str) -> str:
    """Split a line into raw fields. Callers must apply `unquote` to the fields they use."""
    regex_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(_FIELD_AND_COMMA)}, 1)"
    )
    return f"""IF(contains({line}, '"'), {regex_fields}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Strip enclosing quotes and unescape doubled quotes in a field from `raw_fields`."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, {field})"""


def null_if_marker(text: str) -> str:
    """Convert empty fields and null markers to null, leaving other values unchanged."""
    return f"IF({text} IN ({literals(NULL_MARKERS)}), NULL, {text})"


def trim_excess_padding(text: str, max_length: int | None) -> str:
    """Trim trailing spaces beyond `max_length`, matching VARCHAR semantics."""
    if max_length is None:
        return text
    trimmed = f"substring({text}, 1, greatest({max_length}, length(rtrim({text}))))"
    return f"IF(octet_length({text}) > {max_length}, {trimmed}, {text})"


def cast_text(text: str, value_type: str) -> str:
    """Cast a string accepted by `is_parseable` to `value_type`. Timestamps are converted to UTC."""
    text = f"trim({text})"
    if value_type == TIMESTAMP:
        offset = f"try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
        local_ts = f"try_cast(left({text}, length({text}) - 6) AS timestamp_ntz)"
        return (
            f"IF(substring({text}, -6, 1) IN ('+', '-'), {local_ts} - {offset},"
            f" try_cast({text} AS timestamp_ntz))"
        )
    number = f"try_cast({text} AS double)"
    if value_type == INTEGER:
        return f"try_cast({number} AS int)"
    if value_type == MONEY:
        # Range-check as a double first: a decimal cast expands extreme exponents digit by digit.
        return (
            f"try_cast(CASE WHEN abs({number}) < 0.001D THEN '0'"
            f" WHEN abs({number}) < 1E9 THEN {text} END AS {MONEY})"
        )
    return f"try_cast({text} AS {value_type})"


def is_parseable(text: str, value_type: str) -> str:
    """Check that a non-null string is well-formed and representable as `value_type`."""
    value = cast_text(text, value_type)
    pattern = literal(rf"\A *+{_TYPE_PATTERNS[value_type]} *+\z")
    if value_type == NUMBER:
        fits_type = f"abs({value}) < double('Infinity')"
    elif value_type == INTEGER:
        # Compare significant digits, since a double would lose a fraction in the twentieth place.
        fits_type = (
            f"{_significant_digits(text)} <=> {_significant_digits(f'string({value})')}"
        )
    else:
        fits_type = f"{value} IS NOT NULL"
    return f"({text} RLIKE {pattern} AND {fits_type})"


def _significant_digits(number: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"
