"""Document quality scoring with weak supervision: heuristic rules vote, and their accuracies are learned without labels.

Each rule votes good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) uses the agreement between
rules to estimate each rule's vote distribution on good and bad documents. The votes are then combined into the
probability that a document is good, so a single noisy rule cannot reject a document that the others accept.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.corpus import (
    WORD_PATTERN,
    checkpoint_to_scratch,
    select_texts,
    with_computed_columns,
    exclude_rows,
    words,
)

BAD, ABSTAIN, GOOD = range(3)

# Documents outside these limits are rejected regardless of the votes.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Matches words that do not count towards ``n_plain_words``.
_IRREGULAR_WORD_PATTERN = (
    r"(?<!\S)(?!\p{P}?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+\p{P}{0,2}(?!\S))\S+"
)


@dataclass(frozen=True)
class Rule:
    """A quality heuristic defined by SQL conditions on the output of ``compute_quality_metrics``.

    Votes bad or good when the corresponding condition holds, and abstains otherwise.
    """

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.85 * n_words",
    ),
    Rule(
        "letters",
        bad="n_letters < 0.7 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    Rule("symbols", bad="n_symbols > 0.2 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "capitals",
        bad="n_capitals > 0.5 * n_letters",
        good="n_capitals < 0.15 * n_letters",
    ),
    Rule(
        "sentences",
        bad="n_stops > 0.6 * n_words",
        good="n_stops BETWEEN 0.02 * n_words AND 0.3 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars < 7 * n_words",
    ),
    Rule("stutter", bad="n_echoes > 0.2 * n_words", good="n_echoes < 0.05 * n_words"),
    Rule(
        "variety",
        bad="n_distinct < pow(n_words, 0.7)",
        good="n_distinct > pow(n_words, 0.8)",
    ),
    Rule(
        "repeated_phrases",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.4 * n_lines",
        good="n_dup_lines < 0.2 * n_lines",
    ),
)

# Prior for every rule: the probabilities of (BAD, ABSTAIN, GOOD) given a bad document and given a good one.
# A defect caught by one rule is usually missed by the others, so a good vote is weaker evidence than a bad vote.
_PRIOR_VOTE_PROBS = ((0.3, 0.1, 0.6), (0.001, 0.049, 0.95))
_PRIOR_GOOD_PROB = 0.8
# Prior weight: a fixed pseudocount of documents plus a fraction of the corpus. The fraction anchors the two classes
# to good and bad: the rules are not independent, so the likelihood alone would tend to isolate one type of defect.
_BELIEF_DOCUMENTS, _BELIEF_SHARE = 50, 0.05


@dataclass(frozen=True)
class VoteModel:
    """Dawid-Skene parameters: the fraction of good documents and vote probabilities ``chances[rule][is_good][vote]``."""

    rules: Sequence[Rule]
    good_share: float
    chances: Sequence[Sequence[Sequence[float]]]

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        accuracy_by_rule = {}
        for rule, (given_bad, given_good) in zip(self.rules, self.chances):
            p_correct = (
                self.good_share * given_good[GOOD]
                + (1 - self.good_share) * given_bad[BAD]
            )
            p_incorrect = (
                self.good_share * given_good[BAD]
                + (1 - self.good_share) * given_bad[GOOD]
            )
            accuracy_by_rule[rule.name] = p_correct / (p_correct + p_incorrect)
        return accuracy_by_rule

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """Return the prior log odds of a good document and the log-likelihood ratio for each rule and vote."""
        log_ratios = [
            [math.log(p_good / p_bad) for p_bad, p_good in zip(*vote_probs)]
            for vote_probs in self.chances
        ]
        return math.log(self.good_share / (1 - self.good_share)), log_ratios

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, log_ratios = self.log_odds()
        return 1 / (
            1
            + F.exp(
                -sum(
                    (F.lit(ratios)[votes[i]] for i, ratios in enumerate(log_ratios)),
                    F.lit(prior),
                )
            )
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``compute_quality_metrics`` for each row, plus ``votes``, a ``quality`` probability and a ``kept`` flag.

    ``base_failed`` flags documents that are always rejected as too short or too repetitive, including null and empty
    texts. The model is fitted on the votes of all rows. Rows with null or duplicate ids are scored normally, and
    identical texts get identical results. A very long text is processed whole in a single task, which holds several
    arrays with one entry per word and sorts one of them if any window repeats.
    """
    votes_df = checkpoint_to_scratch(compute_quality_metrics(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    # Collects one row per vote pattern: at most 3 ** len(rules), regardless of corpus size.
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    quality = fit_vote_model(pattern_counts, rules).probability(F.col("votes"))
    scored_df = votes_df.withColumns({"base_failed": base_failed, "quality": quality})
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Drop the rows rejected by ``score_quality``, preserving all input columns."""
    return exclude_rows(
        docs, score_quality(docs, rules, min_probability).filter("NOT kept")
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and the counts used by the quality rules.

    - ``n_words``, ``n_distinct``: total and distinct words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_letters``, ``n_capitals``: all letters and uppercase letters.
    - ``n_stops``: characters in ``.!?``.
    - ``n_plain_words``: alphabetic words with no uppercase after the first letter, and at most one leading and two
      trailing punctuation marks.
    - ``n_echoes``: words equal to the previous word.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    """
    features_df = with_computed_columns(
        select_texts(docs),
        words=words(),
        word_chars=F.length(F.concat_ws("", "words")),
        # Stripping lowercase ASCII and whitespace leaves a short string, so counting other characters is cheap.
        unusual=F.regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        hashes="transform(words, word -> xxhash64(word))",
        twos=_double_window_hashes_sql("hashes", 1),
        fours=_double_window_hashes_sql("twos", 2),
        windows=_double_window_hashes_sql("fours", 4),
        # Skip the sort unless the text has a duplicate window, which is rare.
        ranked="""if(size(array_distinct(windows)) = size(windows), array(),
                     sort_array(transform(windows, (hash, start) -> struct(hash, start))))""",
        repeats="""sort_array(filter(ranked, (window, place) ->
                       window.hash IN (get(ranked, place - 1).hash, get(ranked, place + 1).hash)).start)""",
    )
    counts = {
        "n_words": F.size("hashes"),
        "word_chars": F.col("word_chars"),
        "n_symbols": _count_unusual(but="[^#*$%&|<>]+"),
        "n_dup_lines": F.expr("size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": F.expr(
            """aggregate(transform(repeats, (start, place) -> least(8, get(repeats, place + 1) - start)),
                         0, (total, covered) -> total + covered)"""
        ),
        "n_letters": F.col("word_chars") - _count_unusual(but=r"\p{L}+"),
        "n_capitals": _count_unusual(but=r"\P{Lu}+"),
        "n_stops": _count_unusual(but="[^.!?]+"),
        "n_plain_words": F.size("words")
        - F.regexp_count("text", F.lit(_IRREGULAR_WORD_PATTERN)),
        "n_distinct": F.size(F.array_distinct("hashes")),
        "n_echoes": F.expr(
            "size(filter(hashes, (hash, place) -> hash = get(hashes, place - 1)))"
        ),
        "n_lines": F.size("lines"),
    }
    metric_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return features_df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *metric_cols
    )


def fit_vote_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    rules: Sequence[Rule],
    iterations: int = 50,
) -> VoteModel:
    """Fit a ``VoteModel`` by expectation-maximisation, given the document count for each vote pattern."""
    prior_weight = _BELIEF_DOCUMENTS + _BELIEF_SHARE * sum(pattern_counts.values())
    pseudocounts = (
        prior_weight * (1 - _PRIOR_GOOD_PROB),
        prior_weight * _PRIOR_GOOD_PROB,
    )
    model = VoteModel(rules, _PRIOR_GOOD_PROB, [_PRIOR_VOTE_PROBS] * len(rules))
    for _ in range(iterations):
        prior, log_ratios = model.log_odds()
        class_sizes = list(pseudocounts)
        tallies = [
            [
                [size * p for p in probs]
                for size, probs in zip(class_sizes, _PRIOR_VOTE_PROBS)
            ]
            for _ in rules
        ]
        for votes, count in sorted(pattern_counts.items()):
            p_good = (
                1
                + math.tanh(
                    (
                        prior
                        + sum(ratios[vote] for ratios, vote in zip(log_ratios, votes))
                    )
                    / 2
                )
            ) / 2
            for is_good, expected_count in enumerate(
                (count * (1 - p_good), count * p_good)
            ):
                class_sizes[is_good] += expected_count
                for tally, vote in zip(tallies, votes):
                    tally[is_good][vote] += expected_count
        vote_probs = [
            [
                [count / size for count in counts]
                for size, counts in zip(class_sizes, tally)
            ]
            for tally in tallies
        ]
        model = VoteModel(rules, class_sizes[1] / sum(class_sizes), vote_probs)
    return model


def _double_window_hashes_sql(hash_col: str, width: int) -> str:
    """Build SQL that combines hashes of ``width``-word windows into hashes of all windows twice as wide."""
    return f"transform(slice({hash_col}, {width + 1}, size({hash_col})), (second, at) -> xxhash64({hash_col}[at], second))"


def _count_unusual(but: str) -> Column:
    return F.length(F.regexp_replace("unusual", but, ""))
