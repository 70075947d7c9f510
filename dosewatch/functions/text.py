"""SQL expressions for formatting column values as human-readable messages."""

from __future__ import annotations

from string import Formatter

from dosewatch.functions.sql import literal


def format_message(template: str, **expressions: str) -> str:
    """Replace each `{name}` placeholder with the given expression, or the column of that name.

    The message is null if any placeholder value is null.
    """
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(literal(text))
        if name:
            parts.append(f"string({expressions.get(name, name)})")
    return f"concat({', '.join(parts)})"


def format_plain_decimal(value: str) -> str:
    """Format a double as the shortest decimal that round-trips, without scientific notation.

    Spark's string cast is correct from 0.001 up to 10 million. Outside that range it uses an
    exponent and, before Java 19, sometimes extra digits. Above about 1E25 or below 1E-23, those
    Java versions may still produce a 17th digit that round-trips but is not correctly rounded.
    """
    magnitude = f"abs({value})"
    unsigned = f"IF({magnitude} BETWEEN 1E16 AND 9.2E18, {_format_large_integer(magnitude)}, {_expand_exponent(magnitude)})"
    signed = f"concat(IF({value} < 0, '-', ''), {unsigned})"
    return f"IF(contains(string({value}), 'E'), {signed}, string({value}))"


def _expand_exponent(magnitude: str) -> str:
    """Find the shortest mantissa that round-trips and shift its decimal point by the exponent."""
    rounded = f"transform(sequence(0, 16), n -> format_string(concat('%.', n, 'e'), {magnitude}))"
    # Doubles are spaced wider above a power of two, so sometimes only the next decimal up round-trips.
    mantissa = "substring_index(s, 'e', 1)"
    incremented = f"string(bigint(replace({mantissa}, '.')) + 1)"
    next_up = f"concat(left({incremented}, 1), '.', substring({incremented}, 2), substring(s, instr(s, 'e')))"
    candidates = f"flatten(transform({rounded}, s -> array(s, {next_up})))"
    digits = "replace(substring_index(s, 'e', 1), '.', '')"
    point_pos = "(int(substring_index(s, 'e', -1)) + 1)"
    plain = f"""CASE
        WHEN {point_pos} <= 0 THEN concat('0.', repeat('0', -{point_pos}), {digits})
        WHEN {point_pos} >= length({digits}) THEN concat(rpad({digits}, {point_pos}, '0'), '.0')
        ELSE concat(left({digits}, {point_pos}), '.', substring({digits}, {point_pos} + 1))
    END"""
    return f"get(transform(filter({candidates}, s -> double(s) = {magnitude}), s -> {plain}), 0)"


def _format_large_integer(magnitude: str) -> str:
    """Round a large integer from its exact value, since Java's digits are inexact in this range."""
    exact = f"CAST(bigint({magnitude}) AS decimal(20))"
    candidates = ", ".join(f"round({exact}, {scale})" for scale in range(-4, 1))
    return f"concat(string(get(filter(array({candidates}), n -> double(n) = {magnitude}), 0)), '.0')"
