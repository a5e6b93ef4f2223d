"""Lenient reads of JSON values, in the manner of a dynamic JSON tree.

Values are parsed once into a VARIANT; fields are then read by path. A missing
field reads as SQL NULL, a JSON null as a variant null, so the two can be told
apart, which plain ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Closes the array that a text is parsed in; no text is expected to hold this string itself.
END_MARK = "\\u0001end\\u0001"
# Text that reads as a number.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse(value: Column) -> Column:
    """VARIANT of JSON text, or null when the text is not one valid JSON value.

    The parser stops after the first value and ignores what follows. So the text is parsed as the
    first of two elements, and counts only if the second is the mark put behind it.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')))
    return F.get(F.transform(F.array(pair), lambda both: F.when(
        F.try_variant_get(both, "$[1]", "string") == "\x01end\x01", F.variant_get(both, "$[0]", "variant"))), 0)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT: SQL NULL when missing, variant null when JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def lenient_int(f: Column) -> Column:
    """A field read as a 32-bit integer, leniently.

    Numbers and numeric text truncate toward zero, ``true`` is 1; ``false``,
    null, other text and containers are 0.
    """
    other_text = (F.schema_of_variant(f) == "STRING") & ~F.try_variant_get(f, "$", "string").rlike(NUMERIC_TEXT)
    as_double = F.when(~F.coalesce(other_text, F.lit(False)), F.try_variant_get(f, "$", "double"))
    return F.coalesce(as_double.try_cast("int"), F.lit(0))


def text_or_null(f: Column) -> Column:
    """The field's JSON text value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def as_text(f: Column) -> Column:
    """Any scalar field rendered as text; null when missing or null."""
    return F.try_variant_get(f, "$", "string")


def integer_or_null(f: Column) -> Column:
    """The field as BIGINT when it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(f).isin(*INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def object_entries(v: Column) -> Column:
    """The (key, value) entries of a parsed JSON object, values as VARIANT."""
    return F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))


def entry_any_case(entries: Column, name: str) -> Column:
    """From an entries array, the value whose key matches ``name`` regardless of case.

    When several keys match, the first in the object's key order wins.
    """
    hits = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.get(hits, 0)["value"]


def compact_json(*fields: tuple[str, Column]) -> Column:
    """JSON object text with the given fields in order and no white space."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "false"})
