"""Extract hosts, domain keys, directory slugs and social handles from URLs.

Parsing uses regexes because real links contain spaces and underscores, which Spark's ``parse_url`` rejects.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchwatch.rules import DIRECTORY_PREFIX, SOCIAL_HOST

# Group 1 is the scheme and group 2 the host. The userinfo match is possessive, so it is never captured as the host.
_SCHEME_AND_HOST = r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?+([^/?#:]+)"


def extract_origin(url: Column | str) -> Column:
    """Return the lowercased ``scheme://host`` of a URL, or null if it has no host."""
    return F.lower(
        F.regexp_replace(
            F.regexp_substr(url, F.lit(_SCHEME_AND_HOST)), r"(?s)://.*@", "://"
        )
    )


def domain_key(url: Column | str) -> Column:
    """Return the lowercased host of a URL with one leading ``www.`` removed, or null if it has no host."""
    return F.regexp_replace(extract_origin(url), r"^[^:]*://(?:www\.)?", "")


def extract_domain(product_url: Column | str) -> Column:
    """Strip the HTTP(S) scheme and one leading ``www.`` from a stored origin, to match a company's domain key."""
    return F.regexp_replace(product_url, r"^(?:https?://)?(?:www\.)?", "")


def extract_directory_slug(
    link: Column | str, prefix: str = DIRECTORY_PREFIX
) -> Column:
    """Remove the first occurrence of the directory prefix from a search result's link."""
    return _remove_first(link, re.escape(prefix))


def is_top_level(slug: Column) -> Column:
    """Check whether a slug refers to a company's main page rather than a subpage, a query or another site."""
    return ~slug.rlike("[/?]")


def extract_social_handle(url: Column | str, host: str = SOCIAL_HOST) -> Column:
    """Extract the handle from a social profile URL, returning null if it is empty."""
    # Only the first occurrence of each pattern is stripped from around the handle, in this order.
    strip_patterns = (
        "https://",
        "http://",
        re.escape(f"www.{host}/"),
        re.escape(f"{host}/"),
        "[?!/#]+",
    )
    for pattern in strip_patterns:
        url = _remove_first(url, pattern)
    return F.regexp_substr(url, F.lit("(?s).+"))


def _remove_first(text: Column | str, pattern: str) -> Column:
    return F.regexp_replace(text, rf"(?s)\A(.*?){pattern}", "$1")
