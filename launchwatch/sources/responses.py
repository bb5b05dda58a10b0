"""Parse raw response bodies from the feed archive and the directory API. A malformed body never fails a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.days import parse_iso_date, parse_iso_timestamp
from launchwatch.functions.documents import parse_json_object, extract_poster_id
from launchwatch.functions.reuse import evaluate_once
from launchwatch.operators.keyed import OBSERVATION_ORDER, latest_per_key

FEED_ENDPOINT = "posts"
DIRECTORY_ENDPOINTS = ("slug", "company", "user")

# Parse posts as strings first, so that one malformed element cannot invalidate the whole page.
PAGE_SCHEMA = "posts array<string>"
POST_SCHEMA = """
    id bigint, name string, tagline string, created_at string, day string, discussion_url string,
    redirect_url string, screenshot_url variant, `current_user` variant, maker_inside variant, `user` variant,
    votes_count bigint, comments_count bigint
"""
# As a string, a double-encoded object looks like a real one. Only the rare pages that may contain one are reparsed.
_QUOTED_POSTS_EXPR = r"""
    if(body RLIKE r'[\[,]\s*" *[{\\]',
       transform(try_variant_get(try_parse_json(body), '$.posts', 'array<variant>'),
                 post -> schema_of_variant(post) = 'STRING'),
       NULL)
"""
DOCUMENT_SCHEMA = "id bigint, name string, company_url string, social_url string"


def explode_posts(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one typed row per post, with the poll columns, ``post_index`` and the post's raw ``text``.

    A page without a posts array produces one row with a null ``post_index`` and the page's ``body`` as ``text``.
    """
    posts_df = (
        pages_df.select(
            "*",
            evaluate_once(parse_json_object("body", PAGE_SCHEMA)["posts"]).alias(
                "posts"
            ),
        )
        .withColumn("is_page", F.expr("posts IS NOT NULL"))
        .withColumn("quoted", F.expr(_QUOTED_POSTS_EXPR))
        .selectExpr("*", "posexplode(coalesce(posts, array(body))) AS (position, text)")
        .withColumn("post_index", F.expr("if(is_page, position, NULL)"))
        .withColumn("is_post", F.expr("is_page AND get(quoted, position) IS NOT TRUE"))
        .drop("body", "posts", "is_page", "position", "quoted")
    )
    parsed_post = F.when(F.col("is_post"), parse_json_object("text", POST_SCHEMA))
    return posts_df.select("*", evaluate_once(parsed_post).alias("post")).select(
        *posts_df.drop("is_post").columns,
        F.col("post.id").alias("product_id"),
        F.col("post.name").alias("product_name"),
        "post.tagline",
        parse_iso_timestamp("post.created_at").alias("created_at"),
        parse_iso_date("post.day").alias("launch_day"),
        "post.discussion_url",
        "post.redirect_url",
        _json_text("post.screenshot_url").alias("screenshot_url"),
        _json_text("post.current_user").alias("viewer"),
        _json_text("post.maker_inside").alias("maker_inside"),
        _json_text("post.user").alias("poster"),
        "post.votes_count",
        "post.comments_count",
    )


def feed_pages(responses: DataFrame) -> DataFrame:
    """Return deduplicated feed responses: ``seq``, ``observed_at``, ``body`` and the requested ``feed_day``."""
    pages_df = responses.filter(F.col("endpoint") == FEED_ENDPOINT)
    return pages_df.select(
        *OBSERVATION_ORDER, "body", parse_iso_date("request_key").alias("feed_day")
    ).distinct()


def feed_posts(responses: DataFrame) -> DataFrame:
    """Return every post in the feed responses, with its ``poster_id``."""
    posts_df = explode_posts(feed_pages(responses)).filter("post_index IS NOT NULL")
    return posts_df.withColumn("poster_id", extract_poster_id("poster"))


def usable_documents(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the directory API responses that are complete JSON objects with a nonzero integer id.

    ``doc`` is the raw body, and ``doc_url`` is a company's website or a person's social profile.
    """
    return (
        responses.filter(F.col("endpoint").isin(*endpoints))
        .select(
            "*",
            evaluate_once(parse_json_object("body", DOCUMENT_SCHEMA)).alias("decoded"),
        )
        .filter("decoded.id != 0")
        .selectExpr(
            "endpoint",
            "request_key",
            *OBSERVATION_ORDER,
            "decoded.id AS doc_id",
            "decoded.name AS doc_name",
            "CASE endpoint WHEN 'company' THEN decoded.company_url WHEN 'user' THEN decoded.social_url END AS doc_url",
            "body AS doc",
        )
    )


def latest_documents(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the latest valid document per request. A later malformed response does not supersede it."""
    columns = [*OBSERVATION_ORDER, "doc_id", "doc_name", "doc_url", "doc"]
    return latest_per_key(
        usable_documents(responses, *endpoints), ["endpoint", "request_key"], columns
    )


def _json_text(variant_col: str) -> Column:
    return F.expr(f"nullif(to_json({variant_col}), 'null')")
