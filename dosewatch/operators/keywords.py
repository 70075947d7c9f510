"""Keyword substring matching without a cross join of texts and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dosewatch.operators.joins import lookup_join
from dosewatch.sources.scratch import estimate_size

_PREFIX_LENGTH = 3


def match_keywords(
    texts: DataFrame, text_col: str, keywords: DataFrame, keyword_col: str
) -> DataFrame:
    """Join each text to the keywords it contains, using a literal, case-insensitive match.

    A keyword can only occur where its three-character prefix does. Each text is split into
    character n-grams up to that length, which are equi-joined to the keyword prefixes. Each
    candidate is then checked against the full keyword.
    """
    # A lookahead captures overlapping n-grams in one pass over the text.
    lengths = range(1, _PREFIX_LENGTH + 1)
    ngrams_sql = ", ".join(
        f"regexp_extract_all(_text, '(?s)(?=(.{{{n}}}))')" for n in lengths
    )
    text_ngrams = texts.selectExpr("*", f"lower({text_col}) AS _text").selectExpr(
        "*", f"explode(array_distinct(concat(array(''), {ngrams_sql}))) AS _anchor"
    )
    keyword_prefixes = keywords.selectExpr(
        "*",
        f"lower({keyword_col}) AS _keyword",
        f"left(lower({keyword_col}), {_PREFIX_LENGTH}) AS _anchor",
    )
    candidates = lookup_join(text_ngrams, estimate_size(keyword_prefixes), ["_anchor"])
    return candidates.filter("contains(_text, _keyword)").drop(
        "_anchor", "_text", "_keyword"
    )
