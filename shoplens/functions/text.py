"""Text expressions: the whitespace tokenizer.

``tokenize`` is written with built-in string functions, so it runs inside
whole-stage code generation in batch and streaming plans alike, and it can
be a ``SQLTransformer`` stage of a saved pipeline. It gives the same tokens
as ``pyspark.ml.feature.Tokenizer``: the text is lower-cased and split at
every single space, tab, line feed, vertical tab, form feed or carriage
return; empty tokens between separators are kept and trailing empty tokens
dropped ('' gives [''], a text of separators only gives []). A NULL text has
no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators as a Java regex class (space, tab, LF, VT, FF, CR) and as a
# character set for TRIM, both written for a Spark SQL string literal.
_SEPARATORS_SQL = "[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]"
_SEPARATOR_CHARS_SQL = " \\t\\n\\u000B\\u000C\\r"


def tokenize_sql(text_col: str) -> str:
    """The tokenizer as a Spark SQL expression over column ``text_col``.

    Each character is lower-cased by itself, so a capital sigma becomes the
    same letter everywhere. Trailing separators are trimmed first (so ``split`` leaves no trailing
    empty tokens); a non-empty text that trims to nothing has no tokens.
    """
    c = f"`{text_col}`"
    trimmed = f"TRIM(TRAILING '{_SEPARATOR_CHARS_SQL}' FROM lower(replace({c}, 'Σ', 'σ')))"
    return (f"CASE WHEN {c} IS NULL THEN CAST(array() AS array<string>) "
            f"WHEN length({c}) > 0 AND length({trimmed}) = 0 THEN CAST(array() AS array<string>) "
            f"ELSE split({trimmed}, '{_SEPARATORS_SQL}', -1) END")


def tokenize(text_col: str) -> Column:
    """Lower-case and split a text column at each whitespace character."""
    return F.expr(tokenize_sql(text_col))
