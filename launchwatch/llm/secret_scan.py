"""Detect and mask credentials with regular expressions, using a trigram index as a prefilter.

Each rule's pattern is compiled to a Boolean trigram query. Intersecting the posting lists gives the rule's candidate
documents, and the pattern runs only on those. A rule with no required trigrams runs on every document. The scan is
implemented entirely with the DataFrame API.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.corpus import (
    checkpoint_to_scratch,
    select_texts,
    with_computed_columns,
)
from launchwatch.llm.trigram_index import BIT_OF_DOC, BLOCK_OF_DOC, TrigramIndex
from launchwatch.llm.trigram_query import build_trigram_query
from launchwatch.operators.joins import skew_join


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match whose capture ``group`` has fewer than ``min_length``
    characters is dropped, and its text is not searched again.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credential formats documented by their issuers or by a standard.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer +[A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: TrigramIndex | None = None,
    mask: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the full matches (``kind``, ``start``, ``end``), in code points.

    Spans are sorted by start and then by rule order; spans from different rules may overlap. With ``mask``, ``text``
    is also returned, with each group of overlapping spans replaced by its first kind in brackets.

    Pass an ``index`` of the same documents to reuse it for new rules. Otherwise one is built for the trigrams that
    these rules use. The candidate bitmaps take one bit per rule and document. Spark broadcasts them if their size on
    disk is within the broadcast threshold, and otherwise shuffles the texts for the join.

    A null text is treated as empty and has no spans. Rows with a null or duplicate id are processed like any other.
    Each text is scanned whole, in time linear in its length and O(n log n) in its matches, with a few copies in memory.
    """
    if not rules:
        raise ValueError("there is no rule to scan with")
    docs = select_texts(docs)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index = index or TrigramIndex.build(
        docs, frozenset().union(*(query.trigrams() for query in queries))
    )
    prefilters = list(dict.fromkeys(filter(index.narrows, queries)))
    if prefilters:
        candidates = checkpoint_to_scratch(index.candidates(prefilters))
        docs = skew_join(
            docs.withColumn("block", F.expr(BLOCK_OF_DOC)), candidates, "block", "left"
        )

    rule_spans = []
    for rule_idx, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = (
            f"(bitmaps[{prefilters.index(query)}] & {BIT_OF_DOC}) != 0"
            if query in prefilters
            else "true"
        )
        has_match = F.expr(f"({is_candidate}) IS TRUE") & F.col("text").rlike(
            rule.pattern
        )
        rule_spans.append(
            F.when(has_match, _find_rule_spans(rule, rule_idx)).otherwise(F.array())
        )
    sorted_spans = F.sort_array(F.concat(*rule_spans))
    spans = F.transform(
        sorted_spans, lambda span: F.struct(span.kind, span.start, span.end)
    )
    spans = spans.cast("array<struct<kind: string, start: int, end: int>>")
    return with_computed_columns(docs, spans=spans).select(
        "doc_id", "spans", *[_mask_spans().alias("text")] * mask
    )


def _find_rule_spans(rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's spans. Spark exposes no match offsets, so they are prefix sums of match and gap lengths."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    gaps = F.split("text", pattern, -1)

    def build_spans(lengths: Column) -> Column:
        ends = _prefix_scan(
            F.zip_with(lengths, gaps, lambda length, gap: F.length(gap) + length),
            lambda a, b: a + b,
        )
        sizes = (
            F.transform(F.regexp_extract_all("text", pattern, rule.group), F.length)
            if rule.group
            else lengths
        )
        spans = F.zip_with(lengths, ends, to_span_struct)
        return F.array_compact(
            F.zip_with(
                spans, sizes, lambda span, size: F.when(size >= rule.min_length, span)
            )
        )

    def to_span_struct(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "rule": F.lit(rule_idx),
            "kind": F.lit(rule.kind),
            "end": end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return _bind_once(F.transform(matches, F.length), build_spans)


def _mask_spans() -> Column:
    def redact(utf32: Column, ends: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan the preceding characters.
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(utf32, 4 * start + 1, 4 * (end - start))

        def mask_span(span: Column, i: Column) -> Column:
            label = F.encode(
                F.concat(F.lit("["), F.upper(span.kind), F.lit("]")), "UTF-32"
            )
            return F.when(
                span.start >= ends[i], F.concat(slice_text(ends[i], span.start), label)
            )

        suffix = slice_text(F.element_at(ends, -1), F.length("text"))
        parts = F.array_append(F.transform("spans", mask_span), suffix).cast(
            "array<string>"
        )
        # Decoding strips one byte order mark, so prepend one to preserve a leading BOM in the text.
        return F.decode(
            F.concat(F.unhex(F.lit("0000FEFF")), F.concat_ws("", parts).cast("binary")),
            "UTF-32",
        )

    max_ends = F.array_prepend(_prefix_scan(F.col("spans.end"), F.greatest), 0)
    masked = _bind_once(
        F.encode("text", "UTF-32"),
        lambda utf32: _bind_once(max_ends, lambda ends: redact(utf32, ends)),
    )
    return F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative values by doubling the stride. Appending one by one is quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return _bind_once(
        values,
        lambda xs: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(xs)))), xs, scan_step
        ),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
