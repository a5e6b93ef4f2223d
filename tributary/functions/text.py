"""Text helpers: Java-style splitting and lower-casing of whole lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_drop_trailing(text: Column, sep: str) -> Column:
    """Split on a one-character separator, dropping trailing empty pieces only.

    Matches the classic ``String.split`` rule: ``'of  it '`` gives
    ``[of, '', it]``, the empty text gives one empty piece, and text made only
    of separators gives no pieces.
    """
    esc = "\\" + sep if sep in ".[]{}()*+?^$|\\" else sep
    trimmed = F.regexp_replace(text, f"{esc}+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, esc, -1))
    )


def json_string_literal(text: Column) -> Column:
    """A string as an escaped JSON string literal, quotes included."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.char_length(listed) - 2)
