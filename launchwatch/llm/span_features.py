"""Generate candidate segments for PII detection and extract their span-level features."""

import itertools
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from launchwatch.llm.arrays import mix64

MAX_TOKENS = 16
FEATURE_BITS = 17

# Honorifics that precede a name.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
_TITLE_FORMS = {*TITLES, *map(str.upper, TITLES)}
# Words that get their own shape feature instead of a generic one: spelled-out symbols and street types.
_SHAPE_KEYWORDS = {
    *("dot", "DOT", "at", "AT"),
    *("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard", "St", "Ave", "Rd"),
}
_STREET_SUFFIXES = ("straße", "strasse", "gasse", "allee", "platz", "weg")
# Common English, German, French and Spanish given names, used to detect names that have no title.
GIVEN_NAMES = """
    Adam Alejandro Alex Alice Amanda Ana Andrea Andreas Andrew Angela Ann Anna Anne Anthony Antonio Barbara Ben Brian
    Camille Carlos Carmen Catherine Charles Charlotte Chris Christian Christine Claire Claudia Daniel David Diego Elena
    Elizabeth Emily Emma Eric Fernando Francisco François Frank George Hannah Hans Helen Isabel Isabelle Jacques James
    Jane Javier Jean Jennifer Jessica John Jorge Joseph José Juan Julia Julie Jürgen Karen Karl Kevin Klaus Laura Linda
    Lisa Louis Lucas Lucía Luis Manuel Margaret Maria Marie Martin Mary María Matthew Michael Michel Michelle Miguel
    Monika Nancy Nathalie Nicolas Nicole Oliver Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rachel
    Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Stephen Steven Susan Thomas Ursula William Wolfgang
""".split()
_GIVEN_NAME_FORMS = {*GIVEN_NAMES, *map(str.upper, GIVEN_NAMES)}

# The first alternative is only a fast path for the most common words; the second also matches them.
_TOKENS = re.compile(r" [a-z]++(?!\w)|\s*+(?:[^\W_]++|\S)")
# A full group has more tokens than a segment plus its context.
_TOKEN_GROUPS = re.compile(r"(?:\s*+(?:[^\W_]++|\S)){1,32}")
_GROUPS_PER_WINDOW = 1 << 11
_CONTEXT = 3
_SLAB = 1 << 13
_SYMBOLS = "@.-+:/(_,"
_MULTIPLIERS = mix64(np.arange(64)).reshape(-1, 4) | 1
_BASE = _MULTIPLIERS[-1, -1]


class Tokens:
    """The concatenated tokens of a batch of texts. A token is an alphanumeric run or a single symbol.

    ``row`` is each token's text index, and ``start`` and ``end`` are its offsets in code points. Texts are separated
    by padding tokens with row -1.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        # Prepend a newline to each text so that its first token has leading whitespace.
        tokens, text_starts = ["\n"] * _CONTEXT, []
        for text in texts:
            text_starts.append(len(tokens))
            tokens += _TOKENS.findall("\n" + text.rstrip())
            tokens += ["\n"] * _CONTEXT
        vocab = defaultdict(itertools.count().__next__)
        shape_cache = {}
        token_ids = np.fromiter(map(vocab.__getitem__, tokens), np.int64, len(tokens))
        features = itertools.chain.from_iterable(
            _extract_token_features(token, shape_cache) for token in vocab
        )
        columns = (
            np.fromiter(features, np.int64)
            .reshape(len(vocab), -1)
            .T.copy()
            .take(token_ids, axis=1)
        )
        (raw_lengths, lengths), self._columns = columns[:2], columns[2:].view(np.uint64)

        ends = np.cumsum(raw_lengths)
        token_counts = np.diff([0, *text_starts, len(tokens)])
        self.row = np.where(
            lengths > 0, np.repeat(np.arange(-1, len(texts)), token_counts), -1
        )
        self.end = (
            ends - np.repeat((ends - raw_lengths)[[0, *text_starts]] + 1, token_counts)
        ) * (lengths > 0)
        self.start = self.end - lengths

    def candidates(
        self, max_weights: np.ndarray | None = None, min_score: float = 0.0
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield all segments of up to ``MAX_TOKENS`` in batches of (first tokens, shared length, hashed features).

        If ``max_weights`` gives an upper bound on each feature's contribution to the score, segments that cannot
        reach ``min_score`` are pruned.
        """
        for low in range(_CONTEXT, len(self.row), _SLAB):
            count = min(_SLAB, len(self.row) - low)
            indices = np.minimum(
                np.arange(low - _CONTEXT, low + count + MAX_TOKENS + 1),
                len(self.row) - 1,
            )
            word, shape, kind, spaced, digits, flags = self._columns.take(
                indices, axis=1
            )
            spaced_shape = shape * 3 + spaced
            spaced_kind = kind * 3 + spaced
            in_text = self.row[indices] >= 0
            # Feature templates that depend on only one end of a segment are hashed once per token.
            head_templates = {
                8: (kind, spaced, np.roll(kind, 1)),
                10: (spaced, np.roll(spaced_kind, 1), np.roll(kind, 2)),
                **{11 + lag: (np.roll(word, lag),) for lag in range(1, _CONTEXT + 1)},
            }
            next_kind = np.roll(spaced_kind, -1)
            tail_templates = {
                7: (word,),
                9: (kind, next_kind),
                11: (next_kind, np.roll(next_kind, -1)),
            }

            head = slice(_CONTEXT, _CONTEXT + count)
            shapes = shape[head]
            kinds = kind[head]
            n_digits = digits[head]
            span_flags = flags[head]
            n_spaces, valid = 0 * spaced[head], in_text[head]
            for length in range(1, MAX_TOKENS + 1):
                tail = slice(head.start + length - 1, head.stop + length - 1)
                if length > 1:
                    shapes = shapes * _BASE + spaced_shape[tail]
                    kinds = kinds * _BASE + spaced_kind[tail]
                    n_spaces = n_spaces + spaced[tail]
                    n_digits = n_digits + digits[tail]
                    span_flags = span_flags | flags[tail]
                    valid = valid & in_text[tail]
                if length <= 2:
                    head_ids = _hash_templates(
                        head_templates | {5: (shape, np.roll(spaced_shape, 1 - length))}
                    )
                    tail_ids = _hash_templates(
                        tail_templates
                        | {6: (shape, spaced, np.roll(shape, length - 1))}
                    )
                    if max_weights is not None:
                        head_max = max_weights.take(head_ids).sum(axis=0)
                        tail_max = max_weights.take(tail_ids).sum(axis=0)
                span_templates = {
                    0: (np.full(1, length, np.uint64), np.minimum(n_spaces, 2)),
                    1: (shapes,),
                    2: (kinds, span_flags),
                    3: (np.minimum(n_digits, 24), span_flags),
                    4: (span_flags, np.minimum(n_spaces, 4)),
                }
                inner_ids, mask = _hash_templates(span_templates), valid
                if max_weights is not None:
                    mask = valid & (
                        head_max[head]
                        + tail_max[tail]
                        + max_weights.take(inner_ids).sum(axis=0)
                        >= min_score
                    )
                if len(first := np.flatnonzero(mask)) or max_weights is None:
                    features = [
                        ids[:, first]
                        for ids in (inner_ids, head_ids[:, head], tail_ids[:, tail])
                    ]
                    yield low + first, length, np.concatenate(features).T


def iter_context_windows(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Split a text at token boundaries, yielding (context start, start, end, context end) for each window."""
    if len(text) <= 32 * _GROUPS_PER_WINDOW:
        yield 0, 0, len(text), len(text)
        return
    boundaries = [0, *(group.end() for group in _TOKEN_GROUPS.finditer(text.rstrip()))]
    for first in range(0, len(boundaries) - 1, _GROUPS_PER_WINDOW):
        indices = (
            max(first - 1, 0),
            first,
            first + _GROUPS_PER_WINDOW,
            first + _GROUPS_PER_WINDOW + 1,
        )
        yield tuple(boundaries[min(i, len(boundaries) - 1)] for i in indices)


def _hash_templates(templates: dict[int, Sequence[np.ndarray]]) -> np.ndarray:
    return np.stack([_hash_template(*item) for item in templates.items()])


def _hash_template(template: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    """Compute feature ids by multiply-shift hashing, with an odd multiplier for each template and part."""
    hashes = sum(
        (part * factor for part, factor in zip(parts, _MULTIPLIERS[template, 1:])),
        _MULTIPLIERS[template, 0],
    )
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def _extract_token_features(
    raw_token: str, shape_cache: dict[tuple, tuple]
) -> tuple[int, ...]:
    """Return the features of a single token.

    In order: length with and without leading whitespace, the word, shape and kind hashes, whether it has leading
    whitespace, digit count and bit flags.
    """
    token = raw_token.lstrip()
    if token.isalpha() and token.islower() and token not in _SHAPE_KEYWORDS:
        shape, kind, flags = _LOWERCASE_WORD_FEATURES
        return (
            len(raw_token),
            len(token),
            zlib.crc32(token.encode()),
            shape,
            kind,
            token != raw_token,
            0,
            flags,
        )
    digits = 0 if token.isalpha() else sum(map(str.isdigit, token))
    if token.isascii() and token.isdigit():
        kind = "number"
        shape = f"{min(digits, 24)} digits{' from 0' * (token[0] == '0')}"
    elif token in _TITLE_FORMS:
        kind = shape = "title"
    elif token in _GIVEN_NAME_FORMS:
        kind = shape = "given name"
    elif token.endswith(_STREET_SUFFIXES) and token.istitle():
        kind = shape = "street name"
    elif token in _SHAPE_KEYWORDS:
        kind = shape = token.lower()
    elif (
        len(token) >= 16
        and token.isascii()
        and token.isalpha()
        and not (token[1:].islower() or token.isupper())
    ):
        # A random key is about half uppercase; a camel-case identifier has a much lower ratio.
        kind = "long code"
        shape = f"letters {min(8 * sum(map(str.isupper, token)) // len(token), 3)}"
    elif token.isalpha():
        kind = "word"
        shape = (
            "small"
            if token.islower()
            else "capitals" if token.isupper() else "capitalised"
        )
    elif token.isalnum():
        kind = "long code" if len(token) >= 16 else "word"
        shape = f"{'hex' if re.fullmatch('[0-9a-fA-F]+', token) else 'code'} {min(len(token) // 5, 6)}"
    else:
        kind = token if token in _SYMBOLS else "sign"
        shape = token
    key = shape, kind, kind == "number" and (digits > 3 or int(token) > 255)
    shape_hash, kind_hash, flags = shape_cache.get(key) or shape_cache.setdefault(
        key, _extract_shape_features(*key)
    )
    word_hash = kind_hash if digits else zlib.crc32(token.lower().encode())
    return (
        len(raw_token),
        len(token),
        word_hash,
        shape_hash,
        kind_hash,
        token != raw_token,
        digits,
        flags,
    )


def _extract_shape_features(
    shape: str, kind: str, exceeds_byte: bool
) -> tuple[int, int, int]:
    flags = (
        *(
            kind == name
            for name in (*_SYMBOLS, "word", "sign", "dot", "title", "given name")
        ),
        exceeds_byte,
    )
    return (
        zlib.crc32(shape.encode()),
        zlib.crc32(kind.encode()),
        sum(flag << bit for bit, flag in enumerate(flags)),
    )


_LOWERCASE_WORD_FEATURES = _extract_shape_features("small", "word", False)
