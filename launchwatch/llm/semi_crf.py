"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling splits a text into segments: single outside (non-entity) tokens, and entities of up to ``MAX_TOKENS``
tokens. Its score is the sum of each entity's feature weights for its kind, plus a transition weight wherever one
entity directly follows another. The outside label is the baseline, with all its weights fixed at 0.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby

import numpy as np

from launchwatch.llm.span_features import (
    FEATURE_BITS,
    MAX_TOKENS,
    Tokens,
    iter_context_windows,
)

# (kind, start, end), with half-open offsets in code points.
Span = tuple[str, int, int]

_BATCH, _LEARNING_RATE = 40, 0.3
_LOG_ZERO = -1e4
# Keeps rounding error in a sum of weights from tightening the pruning bound.
_TOLERANCE = 1e-3
# Number of characters scored per batch.
_CHUNK_SIZE = 1 << 21


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF parameterised by ``weights[feature, kind]`` and ``transitions[previous kind, kind]``."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 1
    ) -> "SpanModel":
        """Maximise the conditional likelihood of short labelled texts, such as sentences, with AdaGrad.

        Labelled spans that are not candidates, because they are too long or split a token, are ignored.
        """
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        if not kinds:
            raise ValueError("the examples have no labelled span")
        model = cls(
            kinds,
            np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32),
            np.zeros((len(kinds),) * 2),
        )
        sum_sq = np.full(model.weights.shape, 0.01)
        transition_sum_sq = np.full(model.transitions.shape, 1.0)
        for offset in [*range(0, len(examples), _BATCH)] * epochs:
            features, grads, transition_grads = model._gradient(
                examples[offset : offset + _BATCH]
            )
            sum_sq[features] += grads**2
            model.weights[features] += (
                _LEARNING_RATE * grads / np.sqrt(sum_sq[features])
            )
            transition_sum_sq += transition_grads**2
            model.transitions[:] += (
                _LEARNING_RATE * transition_grads / np.sqrt(transition_sum_sq)
            )
        return model

    @classmethod
    def load(cls, file) -> "SpanModel":
        """Load a model written by ``save`` from a local path or an open binary file."""
        with np.load(file) as saved:
            return cls(
                tuple(saved["kinds"].tolist()), saved["weights"], saved["transitions"]
            )

    def save(self, file) -> None:
        """Save the model as an ``.npz`` file."""
        np.savez_compressed(file, **asdict(self))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entities of each text's highest-scoring labelling.

        Ties go to the labelling whose last entity ends first. Long texts are scored in overlapping windows, which
        does not affect the result.
        """
        windows = [
            (row, *window)
            for row, text in enumerate(texts)
            for window in iter_context_windows(text)
        ]
        batch_ids = (
            n_chars // _CHUNK_SIZE
            for n_chars in accumulate(high - low for _, low, _, _, high in windows)
        )
        segments, starts = [[] for _ in texts], {}
        for _, batch in groupby(zip(batch_ids, windows), key=lambda pair: pair[0]):
            for row, start, *segment in self._promising(
                texts, [window for _, window in batch]
            ):
                segments[row].append(tuple(segment))
                starts[row, segment[0]] = start
        return [
            [
                (self.kinds[kind], starts[row, prev], end)
                for prev, end, kind in viterbi_decode(scored, self.transitions)
            ]
            for row, scored in enumerate(segments)
        ]

    def _promising(
        self, texts: Sequence[str], windows: list[tuple[int, ...]]
    ) -> Iterator[tuple]:
        """Yield (row, start, previous token's end, end, kind, score) for each segment that survives pruning."""
        tokens = Tokens([texts[row][low:high] for row, low, _, _, high in windows])
        windows = np.array(windows)
        # A segment whose penalty exceeds the maximum gain from its two transitions scores worse than outside labels.
        min_score = -2 * max(self.transitions.max(), 0)
        for first, length, features in tokens.candidates(
            self.weights.max(axis=1), min_score - _TOLERANCE
        ):
            scores = self.weights[features].sum(axis=1)
            row, offset, low, high, _ = windows[tokens.row[first]].T
            start, prev_end, end = offset + (
                tokens.start[first],
                tokens.end[first - 1],
                tokens.end[first + length - 1],
            )
            index, kind = np.nonzero(
                (scores > min_score) & ((low <= start) & (start < high))[:, None]
            )
            columns = (
                row[index],
                start[index],
                prev_end[index],
                end[index],
                kind,
                scores[index, kind],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _gradient(self, examples) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature ids, their gradients by kind, and the transition gradients.

        Each gradient is the observed count minus the expected count.
        """
        tokens = Tokens([text for text, _ in examples])
        batches = [
            (first, np.full(len(first), length), features)
            for first, length, features in tokens.candidates()
        ]
        first, length, features = map(np.concatenate, zip(*batches))
        row = tokens.row[first]
        position = first - np.searchsorted(np.maximum.accumulate(tokens.row), row)
        scores = np.full(
            (
                len(examples),
                (position + length).max(initial=1),
                MAX_TOKENS,
                len(self.kinds),
            ),
            _LOG_ZERO,
        )
        scores[row, position, length - 1] = self.weights[features].sum(axis=1)
        expected, expected_transitions = compute_marginals(scores, self.transitions)
        grads = -expected[row, position, length - 1]
        transition_grads = -expected_transitions

        bounds = zip(
            row.tolist(),
            tokens.start[first].tolist(),
            tokens.end[first + length - 1].tolist(),
        )
        span_to_idx = {span: idx for idx, span in enumerate(bounds)}
        for text_idx, (_, spans) in enumerate(examples):
            label_by_end = {}
            for kind, start, end in sorted(spans, key=lambda span: span[1]):
                if (idx := span_to_idx.get((text_idx, start, end))) is not None:
                    label = label_by_end[first[idx] + length[idx]] = self.kinds.index(
                        kind
                    )
                    grads[idx, label] += 1
                    if first[idx] in label_by_end:
                        transition_grads[label_by_end[first[idx]], label] += 1

        is_active = np.abs(grads).max(axis=1, initial=0) > 1e-4
        feature_ids, inverse = np.unique(features[is_active], return_inverse=True)
        feature_grads = np.zeros((len(feature_ids), len(self.kinds)))
        np.add.at(feature_grads, inverse, grads[is_active, None])
        return feature_ids, feature_grads, transition_grads


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal of each ``scores[text, first token, length - 1, kind]``, and the expected transition counts.

    Uses the forward-backward algorithm, with outside as label 0.
    """
    n_texts, n_tokens, max_length, _ = scores.shape
    scores = np.insert(scores, 0, _LOG_ZERO, axis=3)
    scores[:, :, 0, 0] = 0
    trans_scores = np.pad(transitions, ((1, 0), (1, 0)))
    # Forward (alpha) and backward (beta) log weights at each token boundary, indexed by the label of the segment
    # that ends there or the one that starts there.
    alpha_end, alpha_start, beta_end, beta_start = np.zeros(
        (4, n_texts, n_tokens + 1, len(trans_scores))
    )
    alpha_end[:, 0, 1:] = _LOG_ZERO
    for token in range(n_tokens):
        alpha_start[:, token] = _logsumexp(
            alpha_end[:, token, :, None] + trans_scores, axis=1
        )
        lags = np.arange(min(max_length, token + 1))
        alpha_end[:, token + 1] = _logsumexp(
            alpha_start[:, token - lags] + scores[:, token - lags, lags], axis=1
        )
    log_z = _logsumexp(alpha_end[:, -1], axis=1)[:, None, None]

    marginals = np.zeros_like(scores)
    for token in reversed(range(n_tokens)):
        n_lengths = min(max_length, n_tokens - token)
        suffix_scores = (
            scores[:, token, :n_lengths]
            + beta_end[:, token + 1 : token + 1 + n_lengths]
        )
        marginals[:, token, :n_lengths] = np.exp(
            alpha_start[:, token, None] + suffix_scores - log_z
        )
        beta_start[:, token] = _logsumexp(suffix_scores, axis=1)
        beta_end[:, token] = _logsumexp(
            trans_scores + beta_start[:, token, None], axis=2
        )
    pair_marginals = np.exp(
        alpha_end[:, :-1, :, None]
        + trans_scores
        + beta_start[:, :-1, None]
        - log_z[..., None]
    )
    return marginals[..., 1:], pair_marginals.sum(axis=(0, 1))[1:, 1:]


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, ...]]:
    """Return the highest-scoring sequence of disjoint segments, given (first, end, kind, score) candidates."""
    segments_by_start = defaultdict(list)
    paths_by_end = defaultdict(list)
    for segment in segments:
        segments_by_start[segment[0]].append(segment)
    # A path is (total score, last segment, backpointer to the previous path).
    best = (0.0, None, None)
    for token in sorted({bound for segment in segments for bound in segment[:2]}):
        incoming = paths_by_end.pop(token, [])
        for first, end, kind, score in segments_by_start.get(token, []):
            options = [
                (best[0], best),
                *((path[0] + transitions[path[1][2], kind], path) for path in incoming),
            ]
            total, prev_path = max(options, key=lambda option: option[0])
            paths_by_end[end].append((total + score, (first, end, kind), prev_path))
        best = max([best, *incoming], key=lambda path: path[0])
    decoded = []
    while best[1]:
        decoded.append(best[1])
        best = best[2]
    return decoded[::-1]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_value, -60)).sum(axis=axis)
    ) + max_value.squeeze(axis)
