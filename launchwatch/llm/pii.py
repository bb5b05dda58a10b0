"""PII detection and masking using strict regex patterns, plus a semi-Markov CRF for entities they miss."""

import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.arrays import iter_chunks
from launchwatch.llm.corpus import clean_text, select_texts
from launchwatch.llm.pii_examples import generate_synthetic_examples
from launchwatch.llm.semi_crf import Span, SpanModel

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, mask: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``).

    Offsets are in code points. Every match from ``find_pattern_spans`` is included. A model prediction is added unless
    a pattern span contains it or a pattern span of the same kind overlaps it. Spans are sorted by kind (pattern kinds
    first), then by start. If ``mask`` is set, also return ``text`` with each span replaced by its kind in brackets.

    Null text is treated as empty and has no spans. Rows with null or duplicate ids are processed normally. Very long
    texts are scored in windows, so memory use is limited to a few copies of the text. If ``model`` is omitted, the
    default model is trained first, which takes a few seconds per process; use ``SpanModel.save`` and ``load`` to
    avoid retraining.
    """
    model = model or default_model()

    def detect_spans(batches):
        for chunk in iter_chunks(batches, 1 << 21):
            texts = chunk["text"].to_pylist()
            spans = list(
                map(_combine_spans, map(pattern_spans, texts), model.spans(texts))
            )
            columns = {"doc_id": chunk["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            if mask:
                columns["text"] = pa.array(map(_mask_spans, texts, spans), pa.string())
            yield pa.record_batch(columns)

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    return select_texts(docs).mapInArrow(
        detect_spans, schema + (", text string" if mask else "")
    )


@cache
def default_model() -> SpanModel:
    """Return a model trained on synthetic sentences, covering extra formats of the pattern kinds and five more kinds."""
    return SpanModel.fit(generate_synthetic_examples(8000))


def fit_span_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 3,
    max_chars: int = 2000,
) -> SpanModel:
    """Train a model on up to ``max_examples`` labelled sentences with ``text`` and ``spans`` (kind, start, end).

    Raises ``ValueError`` if no sampled sentence has a span (e.g. the table is empty) or any exceeds ``max_chars``.
    """
    sample_df = (
        labelled_df.select(clean_text().alias("text"), "spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    if not sample_df.filter(F.length("text") > max_chars).isEmpty():
        raise ValueError(
            f"split the labelled texts into sentences of at most {max_chars} characters"
        )
    rows = sample_df.collect()
    examples = [
        (text, [(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in rows
    ]
    return SpanModel.fit(examples, epochs)


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, in linear time.

    Matches email addresses, IPv4 addresses (four dot-separated numbers up to 255), card numbers (16 to 19 digits that
    pass the Luhn check) and phone numbers (a plus sign and 8 to 15 digits). A match that fails validation is not
    retried on a shorter substring.
    """
    rules = (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_spans = (
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in regex.finditer(text)
        if is_valid(m[0])
    )
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    # Scan backwards from the @ to avoid trying every start position in a long word.
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = domain.start() + 1
        if start < domain.start():
            search_start = domain.end()
            yield "email", start, search_start


def _is_ip_address(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _combine_spans(
    certain: Sequence[Span], learned: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in certain]
    pending, active = sorted(certain, key=lambda span: -span[1]), []
    for kind, start, end in learned:
        while pending and pending[-1][1] < end:
            active.append(pending.pop())
        active = [span for span in active if span[2] > start]
        if not any(
            other_kind == kind or low <= start and end <= high
            for other_kind, low, high in active
        ):
            spans.append((kind, start, end, False))
    return sorted(
        spans, key=lambda span: ((*PATTERN_KINDS, span[0]).index(span[0]), span)
    )


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
