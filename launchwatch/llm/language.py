"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., EACL 2017)."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.arrays import (
    iter_chunks,
    sliding_uint64,
    ragged_indices,
    to_ragged_bytes,
    mix64,
)
from launchwatch.llm.corpus import checkpoint_to_scratch, clean_text, select_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SUBWORD_BYTES = (2, 3, 4, 5)
_BUCKET_BITS, _DIMENSIONS = 17, 16
_SEGMENT_BYTES = 32
_LEAST_STEPS = 300
_BATCH = 32
_LEARNING_RATE = 0.5
# Training uses one task per _EXAMPLES_PER_TASK examples, capped at _MAX_TASKS.
_EXAMPLES_PER_TASK, _MAX_TASKS = 1000, 16

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Logits for a text of n bytes are scaled by ``gain * n / (n + half_bytes)``.

    The scaling calibrates scores as probabilities across text lengths. Scores at or below ``min_score`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    gain: float = 1.0
    half_bytes: float = 0.0
    min_score: float = 0.0

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.gain * sizes / (sizes + self.half_bytes))[:, None]
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    target_precision: float = 0.99,
    seed: int = 0,
    epochs: int = 1,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_examples`` distinct rows, balanced across languages.

    Each epoch covers every subword of every example; very small datasets run for more than ``epochs`` epochs.
    Examples stay on the executors: a few tasks run SGD from the same initialization, and their models are averaged.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model always predicts undetermined.
    A fifth of the examples is held out to calibrate the scores and to choose the score threshold that reaches
    ``target_precision`` on both full and truncated texts.
    """
    if epochs < 1:
        raise ValueError("learning takes at least one epoch")
    df = labelled_df.select(F.col("lang").cast("string"), clean_text().alias("text"))
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sampled = _sample(
        df.withColumn("draw", F.xxhash64("text", "lang", F.lit(seed))), max_examples
    )
    selected = (
        sampled.orderBy("turn", "lang")
        .select("lang", "draw")
        .limit(max_examples)
        .toArrow()
    )
    languages, labels = np.unique(selected["lang"].to_numpy(), return_inverse=True)
    if not len(labels):
        log.warning("no labelled text to learn languages from")
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1 << _BUCKET_BITS, 1)), np.zeros((1, 1))
        )

    label_order, (labels, rank) = np.argsort(labels, kind="stable"), ragged_indices(
        np.bincount(labels)
    )
    is_holdout = rank % 5 == 4
    n_tasks = min(len(labels) // _EXAMPLES_PER_TASK or 1, _MAX_TASKS)
    splits = {
        "label": labels,
        "held_back": is_holdout,
        "task": np.int32(np.cumsum(~is_holdout) % n_tasks),
    }
    splits = labelled_df.sparkSession.createDataFrame(
        pa.table({"draw": selected["draw"].take(label_order), **splits})
    )
    examples = sampled.join(F.broadcast(splits), "draw")

    train_df = (
        examples.filter("NOT held_back")
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("draw")
    )
    model = LanguageModel(
        tuple(languages), *_train_averaged_sgd(train_df, len(languages), epochs, seed)
    )
    return _calibrate(
        model,
        examples.filter("held_back") if is_holdout.any() else examples,
        target_precision,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and an ``accepted`` flag.

    Predictions use only the text, without truncation. Text that is null or has no letters gets ``und`` with a score
    of 0. Ties between languages are broken by code point order. Rows with a null or duplicate id are processed like
    any other. A task needs about 40 bytes of memory per byte of the longest text.
    """
    predict = _build_predictor(model)
    model = replace(model, embeddings=None)

    def classify_batches(batches):
        for chunk in iter_chunks(batches, 1 << 17):
            probs = model.probabilities(*predict(*_encode_texts(chunk["text"])))
            has_letter = pc.match_substring_regex(chunk["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            language = np.where(
                has_letter,
                np.array(model.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            score = probs.max(axis=1) * (language != UNDETERMINED)
            columns = [
                chunk["doc_id"],
                pa.array(language, pa.string()),
                score,
                score > model.min_score,
            ]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "accepted"])

    return select_texts(docs).mapInArrow(
        classify_batches,
        "doc_id long, lang_pred string, score double, accepted boolean",
    )


def _build_predictor(
    model: LanguageModel,
) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps ``_encode_texts`` output to each text's logits (over all subwords) and size."""
    # Averaging commutes with the linear layer, so pre-projected embeddings need only one value per language.
    preproject = len(model.languages) <= _DIMENSIONS
    weights = model.weights
    table = np.ascontiguousarray(
        (model.embeddings @ weights if preproject else model.embeddings).T
    )

    def predict(windows, bounds):
        sums = np.zeros((len(table), len(bounds)))
        for buckets in _iter_subword_buckets(windows.copy()):
            sums += [
                np.add.reduceat(column.take(buckets), bounds.ravel())[::2]
                for column in table
            ]
        sizes = bounds[:, 1] - bounds[:, 0]
        return (sums / sizes).T if preproject else (sums / sizes).T @ weights, sizes

    return predict


def _sample(df: DataFrame, max_examples: int) -> DataFrame:
    """Sample about ``max_examples`` distinct rows, adding a ``turn`` sort key that is independent of partitioning."""
    counts = (
        df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different values of lang")

    # `turn` approximates a row's rank within its language, so taking the lowest values gives a balanced sample.
    count = F.create_map(
        *(F.lit(value) for row in counts or [("", 0)] for value in row)
    )[F.col("lang")]
    df = df.withColumn("turn", (F.col("draw") / 2.0**64 + 0.5) * count)
    return checkpoint_to_scratch(
        df.filter(F.col("turn") <= max_examples / max(len(counts), 1)).dropDuplicates(
            ["draw"]
        )
    )


def _train_averaged_sgd(
    examples: DataFrame, n_labels: int, epochs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train one model per partition and return the averaged embeddings and weights."""

    def train_partition(batches):
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            params = _run_sgd(
                table["text"].combine_chunks(),
                table["label"].to_numpy(),
                n_labels,
                epochs,
                seed,
            )
            yield pa.record_batch(
                [[param.astype(np.float16).tobytes()] for param in params],
                ["embeddings", "weights"],
            )

    models = (
        examples.select("text", "label")
        .mapInArrow(train_partition, "embeddings binary, weights binary")
        .collect()
    )
    sums = [
        sum(np.frombuffer(blob, np.float16).astype(np.float32) for blob in blobs)
        for blobs in zip(*models)
    ]
    return sums[0].reshape(-1, _DIMENSIONS) / len(models), sums[1].reshape(
        _DIMENSIONS, -1
    ) / len(models)


def _run_sgd(
    texts: pa.Array, labels: np.ndarray, n_labels: int, epochs: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy with stochastic gradient descent over mini-batches of fixed-length text segments."""
    windows, bounds = _encode_texts(texts)
    sizes = bounds[:, 1] - bounds[:, 0]
    row, segment = ragged_indices(-(-sizes // _SEGMENT_BYTES))
    n_batches = -(-len(row) // _BATCH)
    epochs = max(epochs, -(-_LEAST_STEPS // n_batches))

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(_DIMENSIONS, n_labels)).astype(np.float32)
    batches = (
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(len(row)), n_batches)
    )
    for lr, batch in zip(
        np.linspace(_LEARNING_RATE, 0, epochs * n_batches + 1, dtype=np.float32),
        batches,
    ):
        # Pad a text's last segment by wrapping around to the start of the text.
        text_idx = row[batch, None]
        positions = (
            bounds[text_idx, 0]
            + (segment[batch, None] * _SEGMENT_BYTES + np.arange(_SEGMENT_BYTES))
            % sizes[text_idx]
        )
        buckets = np.hstack(list(_iter_subword_buckets(windows[positions])))
        hidden = np.full(
            buckets.shape[1], 1 / buckets.shape[1], np.float32
        ) @ embeddings.take(buckets, axis=0)
        error = _softmax(hidden @ weights)
        error[np.arange(len(batch)), labels[row[batch]]] -= 1
        update = np.repeat(
            lr * error @ weights.T / buckets.shape[1], buckets.shape[1], axis=0
        )
        flat_idx = buckets.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.subtract.at(embeddings.reshape(-1), flat_idx.ravel(), update.ravel())
        weights -= lr * hidden.T @ error / _BATCH
    return embeddings, weights


def _calibrate(
    model: LanguageModel, examples: DataFrame, target_precision: float
) -> LanguageModel:
    """Calibrate scores on the examples, at full length and truncated to each power of two from 4 to 256 bytes."""
    predict = _build_predictor(model)
    lengths = [*(2**power for power in range(2, 9)), 2**62]

    def score_batches(batches):
        for chunk in iter_chunks(batches, 1 << 17):
            windows, bounds = _encode_texts(chunk["text"])
            for length in lengths:
                logits, sizes = predict(
                    windows, np.minimum(bounds, bounds[:, :1] + length)
                )
                columns = [
                    np.full(len(chunk), length),
                    chunk["draw"],
                    chunk["label"],
                    sizes,
                    logits.tolist(),
                ]
                yield pa.record_batch(
                    columns, ["length", "draw", "label", "size", "logits"]
                )

    schema = "length long, draw long, label long, size long, logits array<double>"
    scored = (
        examples.select("draw", "label", "text")
        .mapInArrow(score_batches, schema)
        .toArrow()
    )
    scored = scored.sort_by([("length", "ascending"), ("draw", "ascending")])
    labels = scored["label"].to_numpy()
    sizes = scored["size"].to_numpy()
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(len(labels), -1)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, sizes)[np.arange(len(labels)), labels]
            + 1e-12
        ).sum()

    grid = (
        replace(model, gain=2 ** (i / 2), half_bytes=4.0**j)
        for i in range(-8, 7)
        for j in range(5)
    )
    model = min(grid, key=log_loss)
    probs = model.probabilities(logits, sizes)
    scores, is_correct = (
        arr.reshape(len(lengths), -1)
        for arr in (probs.max(axis=1), probs.argmax(axis=1) == labels)
    )
    return replace(
        model,
        min_score=max(
            _find_rejection_threshold(*pair, target_precision)
            for pair in zip(scores, is_correct)
        ),
    )


def _find_rejection_threshold(
    scores: np.ndarray, is_correct: np.ndarray, target_precision: float
) -> float:
    """Return the highest score that must be rejected to reach ``target_precision``, or 0 if it is already met."""
    order = np.argsort(-scores, kind="stable")
    counts = np.arange(1, len(order) + 1)
    n_accepted = counts[np.cumsum(is_correct[order]) >= target_precision * counts].max(
        initial=0
    )
    return float(np.append(scores[order], 0)[n_accepted])


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase, single-spaced words and return sliding 8-byte windows and each text's bounds."""
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8),
        offsets[:-1],
        32,
    )
    offsets = offsets + np.arange(len(offsets))
    is_extra_space = (data == 32) & (np.roll(data, 1) == 32)
    is_extra_space[offsets[:-1]] = False
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    # Pad each text with trailing spaces so its last subwords do not cross into the next text.
    padding = max(_SUBWORD_BYTES)
    data = np.insert(data[~is_extra_space], np.repeat(offsets[1:], padding), 32)
    bounds = (
        np.column_stack([offsets[:-1], offsets[1:]])
        + padding * np.arange(len(texts))[:, None]
    )
    return sliding_uint64(data), bounds


def _iter_subword_buckets(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket of the subword at each position, one array per subword length."""
    for length, multiplier in zip(_SUBWORD_BYTES, mix64(np.array(_SUBWORD_BYTES)) | 1):
        yield (
            (windows & (1 << 8 * length) - 1) * multiplier >> 64 - _BUCKET_BITS
        ).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
