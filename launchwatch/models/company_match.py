"""Text-based matching of products to companies, for launches whose website does not identify the company.

Each word of a company's name is a blocking key (``clue``). A word shared by many companies also forms compound keys
with every other word of the name and pitch, and with the full name. A product's candidates are the companies that
share a blocking key with its name and tagline, plus the company with the most launches, which is the correct match
for app store pages. A logistic regression trained on confirmed links then scores the candidates on key rarity, name,
tagline and popularity. URLs are not used.

The model is trained on each product's shortlist: every company matching one of its rare keys, and the most popular
company for each common key. The prediction is the best of all candidates; a candidate is pruned without scoring only
if an upper bound proves that it cannot rank first.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.text import jaccard_similarity, words
from launchwatch.models.linear import fit_logistic
from launchwatch.operators.joins import many_to_many_join, skew_join
from launchwatch.operators.keyed import latest_per_key
from launchwatch.operators.similarity import fuzzy_join_names
from launchwatch.session import materialize
from launchwatch.steps.matching import with_company_details, get_linked_companies

# Minimum trigram similarity for a word in a product name to match a word in a company name.
WORD_SIMILARITY = 0.6

# A blocking key shared by more companies than this is too common to distinguish them.
COMMON_KEY_THRESHOLD = 20

_FEATURES = (
    "similarity",
    "similarity = 0",
    "rarity",
    "name_overlap",
    "pitch_overlap",
    "if(similarity = 0, 0, log1p(other_launches))",
)
_TOP_COMPANY_SQL = "max_by(company_id, struct(launches, ~company_id))"
_PRODUCT_TEXT = ["product_words", "tagline_words"]

# Tolerance that prevents floating-point error from tightening the pruning bound.
_EPSILON = 1e-9


def learned_company_match(
    products: DataFrame, links: DataFrame, companies: DataFrame, split_at: datetime
) -> DataFrame:
    """Predict the most likely company for each product created at or after ``split_at``, training on earlier ones.

    ``confidence`` is the estimated probability that the match is correct, given that the product's company is known.
    """
    products = products.select(
        "product_id",
        (F.col("created_at") < split_at).alias("is_training"),
        _word_set("product_name").alias("product_words"),
        _word_set("tagline").alias("tagline_words"),
    )
    training_links = links.join(
        products.filter("is_training"), "product_id", "left_semi"
    )
    labels = materialize(
        get_linked_companies(
            skew_join(training_links, companies, "company_id", "left_semi")
        )
    )
    to_predict = products.filter("NOT is_training")
    # Deduplicate products with identical text so they are scored once, under the smallest id.
    to_score = materialize(
        to_predict.groupBy("is_training", *_PRODUCT_TEXT).agg(
            F.min("product_id").alias("product_id")
        )
    )
    examples = to_score.unionByName(
        products.join(labels.select("product_id").distinct(), "product_id", "left_semi")
    )
    companies = materialize(_prepare_companies(companies, labels))

    company_keys = _build_company_blocking_keys(companies)
    product_keys = _match_product_blocking_keys(examples, company_keys)
    pairs = materialize(
        _with_features(
            _shortlist_candidates(examples, companies, product_keys, company_keys),
            examples,
            companies,
            labels,
        )
    )
    confidence = fit_logistic(
        pairs.filter("is_training"), _FEATURES, "is_true", untrained=F.col("similarity")
    )
    shortlist = pairs.filter("NOT is_training")
    additional = _find_additional_candidates(
        _open_words(shortlist, to_score, product_keys, confidence),
        shortlist,
        companies,
        product_keys,
        company_keys,
    )
    scored = shortlist.unionByName(
        _with_features(additional, to_score, companies, labels)
    )
    scored = scored.withColumn("confidence", confidence).filter("confidence > 0")
    best = latest_per_key(
        scored,
        ["product_id"],
        ["company_id", "confidence"],
        order=["confidence", "~company_id"],
    )
    predictions = skew_join(
        to_predict,
        to_score.join(best, "product_id").drop("product_id"),
        _PRODUCT_TEXT,
        "left",
    )
    return predictions.select("product_id", "company_id", "confidence").fillna(
        0.0, ["confidence"]
    )


def _word_set(text: str) -> Column:
    return F.sort_array(F.array_distinct(words(text)))


def _prepare_companies(companies: DataFrame, labels: DataFrame) -> DataFrame:
    launch_counts = labels.groupBy("company_id").agg(F.expr("count(*) AS launches"))
    tokenized = with_company_details(companies).select(
        "company_id",
        _word_set("company_name").alias("company_words"),
        _word_set("pitch").alias("pitch_words"),
    )
    return tokenized.join(launch_counts, "company_id", "left").fillna(0, ["launches"])


def _key_qualifiers_sql(name: str, description: str) -> str:
    """Return SQL for a common word's qualifiers: each word of both arrays, and the full name prefixed with '='."""
    return f"array_append(array_union({name}, {description}), '=' || concat_ws(' ', sort_array({name})))"


def _build_company_blocking_keys(companies: DataFrame) -> DataFrame:
    """Return one row per company and blocking key (``clue``): a name ``word`` with an optional qualifier (``hint``).

    ``holders`` is the number of companies sharing the key, and ``best`` is the one with the most launches.
    """

    def with_key_stats(keys: DataFrame) -> DataFrame:
        stats = keys.groupBy("word", "hint").agg(
            F.expr("count(*) AS holders"), F.expr(f"{_TOP_COMPANY_SQL} AS best")
        )
        return skew_join(keys, stats, ["word", "hint"])

    word_keys = companies.selectExpr(
        "company_id", "launches", "explode(company_words) AS word", "'' AS hint"
    )
    word_keys = materialize(with_key_stats(word_keys))
    compound_keys = (
        word_keys.filter(f"holders > {COMMON_KEY_THRESHOLD}")
        .join(companies.drop("launches"), "company_id")
        .selectExpr(
            "company_id",
            "launches",
            "word",
            f"explode({_key_qualifiers_sql('company_words', 'pitch_words')}) AS hint",
        )
        .filter("hint != word")
    )
    return materialize(
        word_keys.unionByName(with_key_stats(compound_keys)).withColumn(
            "clue", F.expr("word || ' ' || hint")
        )
    )


def _match_product_blocking_keys(
    products: DataFrame, company_keys: DataFrame
) -> DataFrame:
    """Return each product's matching blocking keys, with name-word ``similarity``, ``rarity`` and ``most_launches``."""
    company_keys = company_keys.filter("company_id = best").selectExpr(
        "word", "hint", "clue", "holders", "launches AS most_launches"
    )
    vocabulary = company_keys.filter("hint = ''").selectExpr(
        "word", f"holders > {COMMON_KEY_THRESHOLD} AS is_common"
    )
    tokens = materialize(
        products.selectExpr("product_id", "explode(product_words) AS typed")
    )
    # Words without trigrams (too short, or in an unsupported script) can still match exactly.
    exact_matches = skew_join(
        tokens.withColumn("word", F.col("typed")), vocabulary, "word"
    ).withColumn("similarity", F.lit(1.0))
    matches = (
        fuzzy_join_names(tokens, vocabulary, "typed", "word", WORD_SIMILARITY)
        .filter("typed != word")
        .unionByName(exact_matches)
    )
    qualifiers = f"explode(array_append(if(is_common, {_key_qualifiers_sql('product_words', 'tagline_words')}, array()), '')) AS hint"
    product_keys = matches.join(products, "product_id").selectExpr(
        "product_id", "word", "similarity", qualifiers
    )
    # Down-weight word pairs: a product has many of them, so some will be rare by chance.
    rarity = f"if(hint = '' OR startswith(hint, '='), 1, 1 / {COMMON_KEY_THRESHOLD}) / holders"
    return materialize(
        skew_join(product_keys, company_keys, ["word", "hint"]).withColumn(
            "rarity", F.expr(f"sqrt({rarity})")
        )
    )


def _aggregate_best_matches(matches: DataFrame) -> DataFrame:
    """Return the maximum name-word ``similarity`` and blocking key ``rarity`` for each product-company pair."""
    pairs = matches.groupBy("product_id", "company_id")
    return pairs.agg(
        F.expr("max(similarity) AS similarity"), F.expr("max(rarity) AS rarity")
    )


def _match_common_keys(
    pairs: DataFrame, product_keys: DataFrame, company_keys: DataFrame
) -> DataFrame:
    """Return the ``similarity`` and ``rarity`` of each common blocking key shared by a product-company pair."""
    is_common = f"holders > {COMMON_KEY_THRESHOLD}"
    pair_keys = skew_join(
        pairs.select("product_id", "company_id"),
        product_keys.filter(is_common),
        "product_id",
    )
    matches = pair_keys.join(
        company_keys.filter(is_common), ["clue", "company_id"], "left_semi"
    )
    return matches.select("product_id", "company_id", "similarity", "rarity")


def _shortlist_candidates(
    products: DataFrame,
    companies: DataFrame,
    product_keys: DataFrame,
    company_keys: DataFrame,
) -> DataFrame:
    """Return the candidates to score first, each with its best similarity and rarity over all matching keys."""
    top_company_id = F.lit(companies.selectExpr(_TOP_COMPANY_SQL).first()[0]).cast(
        "bigint"
    )
    shortlist_keys = company_keys.filter(
        f"holders <= {COMMON_KEY_THRESHOLD} OR company_id = best"
    ).select("clue", "company_id")
    matches = skew_join(product_keys, shortlist_keys, "clue").select(
        "product_id", "company_id", "similarity", "rarity"
    )
    pairs = materialize(
        _aggregate_best_matches(
            matches.union(
                products.select("product_id", top_company_id, F.lit(0.0), F.lit(0.0))
            )
        )
    )
    return _aggregate_best_matches(
        pairs.unionByName(_match_common_keys(pairs, product_keys, company_keys))
    )


def _open_words(
    shortlist: DataFrame,
    products: DataFrame,
    product_keys: DataFrame,
    confidence: Column,
) -> DataFrame:
    """Return, per product, each common ``word`` whose companies could tie or beat the best ``shortlist`` score.

    A company outside the shortlist shares no rare key with the product, so their texts can overlap only in that word
    and the qualifiers that form common keys with it. The confidence is monotonic in each feature, so its upper bound
    lies at a corner of the feature ranges.
    """
    common_keys = product_keys.filter(f"holders > {COMMON_KEY_THRESHOLD}")
    by_product = common_keys.groupBy("product_id").agg(
        F.expr("array(min(similarity), max(similarity)) AS similarities"),
        F.expr("max(rarity) AS rarest"),
    )
    by_word = common_keys.groupBy("product_id", "word").agg(
        F.expr("array_append(collect_set(hint), word) AS shareable"),
        F.expr("max(most_launches) AS most_launches"),
    )
    best_scores = shortlist.groupBy("product_id").agg(
        F.max(confidence).alias("to_beat")
    )
    overlap_template = (
        "array(0D, size(array_intersect({0}, shareable)) / greatest(size({0}), 1))"
    )
    feature_ranges = {
        "similarity": "similarities",
        "rarity": "array(0D, rarest)",
        "name_overlap": overlap_template.format("product_words"),
        "pitch_overlap": overlap_template.format("tagline_words"),
        "other_launches": "array(0L, most_launches)",
    }
    corners = (
        by_word.join(by_product, "product_id")
        .join(products, "product_id")
        .join(best_scores, "product_id")
    )
    for name, bounds in feature_ranges.items():
        corners = corners.withColumn(name, F.expr(f"explode(array_distinct({bounds}))"))
    return materialize(
        corners.filter(confidence + _EPSILON >= F.col("to_beat"))
        .select("product_id", "word")
        .distinct()
    )


def _find_additional_candidates(
    candidate_words: DataFrame,
    shortlist: DataFrame,
    companies: DataFrame,
    product_keys: DataFrame,
    company_keys: DataFrame,
) -> DataFrame:
    """Return candidates outside ``shortlist`` matching ``candidate_words``. Guaranteed ties keep the smallest id."""
    deduplicated = companies.groupBy("company_words", "pitch_words", "launches").agg(
        F.min("company_id").alias("company_id")
    )
    pairs = many_to_many_join(
        candidate_words,
        deduplicated.selectExpr("company_id", "explode(company_words) AS word"),
        "word",
    )
    return _aggregate_best_matches(
        _match_common_keys(
            pairs.join(shortlist, ["product_id", "company_id"], "left_anti"),
            product_keys,
            company_keys,
        )
    )


def _with_features(
    candidates: DataFrame, products: DataFrame, companies: DataFrame, labels: DataFrame
) -> DataFrame:
    labelled = candidates.join(
        labels.selectExpr("*", "true AS is_linked"),
        ["product_id", "company_id"],
        "left",
    )
    return skew_join(
        labelled.join(products, "product_id"), companies, "company_id"
    ).select(
        *candidates.columns,
        "is_training",
        F.expr("is_linked IS NOT NULL AS is_true"),
        F.coalesce(
            jaccard_similarity("product_words", "company_words"), F.lit(0.0)
        ).alias("name_overlap"),
        F.coalesce(
            jaccard_similarity("tagline_words", "pitch_words"), F.lit(0.0)
        ).alias("pitch_overlap"),
        # Exclude a training product's own link to avoid label leakage.
        F.expr("launches - int(is_linked IS NOT NULL) AS other_launches"),
    )
