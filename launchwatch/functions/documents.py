"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse ``fields`` (DDL) from text that is exactly one complete JSON object; return null otherwise.

    A field of the wrong type becomes null without affecting the others. ``from_json`` alone would accept trailing
    content and partially parse truncated input, so the text is parsed as the first element of a two-element array.
    The parser reaches the second element, a sentinel, only if the first is complete. The sentinel holds a hash of
    the text, so the input cannot forge it.
    """
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(',{"_end":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _end bigint>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2) & (pair[1]["_end"] == F.xxhash64(text)),
            pair[0].dropFields("_end"),
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def extract_poster_id(poster: Column | str) -> Column:
    """Return the integer id from a launch's poster JSON, or null."""
    return parse_json_object(poster, "id bigint")["id"]
