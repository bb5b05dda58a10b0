"""Extract words, trigrams and email addresses from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a whole semicolon-delimited entry with one '@' between two non-empty parts, ignoring surrounding whitespace.
_EMAIL_PATTERN = (
    r"(?:\A|;)[ \t\r\n]*+([^@; \t\r\n]++@[^@; \t\r\n]++)[ \t\r\n]*+(?=;|\z)"
)


def words(*texts: Column | str) -> Column:
    """Tokenize the texts into lowercase alphanumeric words, in order. Null text yields no words."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove all characters except ``a-z`` and ``0-9``."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]+", "")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays' distinct elements, or null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def extract_email_addresses(text: Column | str) -> Column:
    """Extract distinct, lowercased email addresses from ``;``-separated user input."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_EMAIL_PATTERN), 1)
    )
