r"""Format conversation turns as ChatML training text with a loss mask, and parse it back.

A turn is `<|im_start|>role\ntext<|im_end|>\n`. To prevent special token injection, a backslash is
inserted into every `<|` in the text. If backslashes already separate the two characters, one more
is added, which keeps the escaping reversible. Roles are percent-encoded. Uses only Spark's built-in
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = r"r'(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n'"


def format_conversations(
    turns: DataFrame, keys: Sequence[str], trained_role: str = "assistant"
) -> DataFrame:
    """Aggregate (`keys`, `position`, `role`, `text`) rows into (`keys`, `formatted`, `loss_spans`).

    The spans cover exactly the texts of `trained_role`, in order. Each has a zero-based `start` and
    a `length` in code points, plus the UTF-8 equivalents `byte_start` and `byte_length`.

    Null roles and texts are treated as empty. Every row is a turn, ordered by position (nulls
    first) with ties broken by role, then text. Each conversation becomes one string, so it must fit
    Spark's 2 GB limit. Other columns are ignored, and empty input produces empty output.
    """
    keyed = turns.select(
        F.struct(*keys).alias("key"),
        F.col("role").eqNullSafe(trained_role).alias("is_trained"),
        *exprs(
            "position",
            rf"concat('{TURN_START}', url_encode(coalesce(role, '')), '\n') AS head",
            _escape("coalesce(text, '')") + " AS body",
        ),
    )
    preceding_window = (
        "OVER (PARTITION BY key ORDER BY position, head, body "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )

    def body_offset_sql(length_fn: str) -> str:
        turn_length = f"{length_fn}(head) + {length_fn}(body) + {len(TURN_END) + 1}"
        return f"coalesce(sum({turn_length}) {preceding_window}, 0) + {length_fn}(head)"

    span = f"""struct(
        {body_offset_sql("length")} AS start, bigint(length(body)) AS length,
        {body_offset_sql("octet_length")} AS byte_start, bigint(octet_length(body)) AS byte_length)"""
    with_spans = keyed.selectExpr(
        "key",
        f"{span} AS span",
        "is_trained",
        rf"concat(head, body, '{TURN_END}\n') AS written",
    )
    conversations = with_spans.groupBy("key").agg(
        F.expr("sort_array(collect_list((span, is_trained, written))) AS turns")
    )
    return conversations.selectExpr(
        "key.*",
        "array_join(turns.written, '') AS formatted",
        "filter(turns, turn -> turn.is_trained).span AS loss_spans",
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse `formatted` and `loss_spans`, adding `turns` of (role, text) and `loss_text`."""
    parse_turn = (
        f"(role, text) -> struct(url_decode(role) AS role, {_unescape('text')} AS text)"
    )
    roles, texts = (
        f"regexp_extract_all(formatted, {_TURN_PATTERN}, {group})" for group in (1, 2)
    )
    span_text = "string(substring(encoded, span.byte_start + 1, span.byte_length))"
    # The single-element array makes Spark encode the conversation once instead of once per span.
    loss_text = f"""transform(array(binary(formatted)),
        encoded -> array_join(transform(loss_spans, span -> {_unescape(span_text)}), ''))[0]"""
    return conversations.withColumns(
        {
            "turns": F.expr(f"zip_with({roles}, {texts}, {parse_turn})"),
            "loss_text": F.expr(loss_text),
        }
    )


def _escape(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*+)\|', r'<\\$1|')"


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*+)\|', '<$1|')"
