"""Schema definitions for the landing tables and the application's stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, column types and primary key.

    A ``landed`` table is delivered by an external source and must exist; other tables read as empty until written.
    Rows are upserted by key. ``sorted_by`` lists the columns that jobs use for lookups, and ``rising`` lists
    the columns whose maximum they use as a high-water mark.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    landed: bool = False
    sorted_by: tuple[str, ...] = ()
    rising: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{self.schema}>>)) LIMIT 0"
        )

    def checked(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with its columns in schema order. Raise ``ValueError`` if column names or types differ."""
        if sorted(df.dtypes) != sorted(self.types.items()):
            actual_schema = ", ".join(
                f"{column} {dtype}" for column, dtype in df.dtypes
            )
            raise ValueError(
                f"table {self.name} needs ({self.schema}), not ({actual_schema})"
            )
        return df if df.columns == self.columns else df.selectExpr(*self.columns)


def _landed(name: str, **types: str) -> Table:
    """Define a landing table for an external service, adding the delivery sequence ``seq`` and ``observed_at``."""
    return Table(
        name,
        {"seq": "bigint", "observed_at": "timestamp", **types},
        ("seq",),
        landed=True,
    )


def keyed_table(name: str, **types: str) -> Table:
    """Define a stored table whose first column is both its primary key and its lookup key."""
    key = (next(iter(types)),)
    return Table(name, types, key, sorted_by=key)


def _serial_id_table(name: str, sorted_by: tuple[str, ...], **types: str) -> Table:
    """Define a stored table keyed by a serial id in its first column and looked up by ``sorted_by``."""
    key = (next(iter(types)),)
    return Table(name, types, key, sorted_by=sorted_by, rising=key)


# Product attributes from the feed. The last four columns hold JSON strings.
LISTING_TYPES = {
    "product_name": "string",
    "tagline": "string",
    "created_at": "timestamp",
    "launch_day": "date",
    "discussion_url": "string",
    "redirect_url": "string",
    "screenshot_url": "string",
    "viewer": "string",
    "maker_inside": "string",
    "poster": "string",
}
COUNT_TYPES = {"votes_count": "bigint", "comments_count": "bigint"}

POST_POLLS = _landed(
    "post_polls", feed_day="date", product_id="bigint", **LISTING_TYPES, **COUNT_TYPES
)
API_RESPONSES = _landed(
    "api_responses", endpoint="string", request_key="string", body="string"
)
LINK_LOOKUPS = _landed(
    "link_lookups", service="string", request_url="string", target_url="string"
)
SEARCHES = _landed("searches", search_text="string", hits="array<struct<link:string>>")
COMPANY_ROLES = _landed(
    "company_roles",
    company_id="bigint",
    startup_roles="array<struct<role_id:bigint,role_name:string,person:struct<user_id:bigint>>>",
)
SIGNUPS = _landed("signups", email="string")

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        **LISTING_TYPES,
        "product_url": "string",
        "url_attempted": "boolean",
    },
    ("product_id",),
    sorted_by=("product_id", "created_at"),
)
PRODUCT_COUNTS = keyed_table(
    "product_counts", product_id="bigint", comments_count="bigint", votes_count="bigint"
)
# Tracks the source poll of each product's stored counts, so that an older, late-arriving poll cannot overwrite them.
COUNT_SOURCES = keyed_table(
    "count_sources", product_id="bigint", observed_at="timestamp", seq="bigint"
)
COMPANIES = keyed_table("companies", company_id="bigint", doc="string")
PRODUCT_LINKS = _serial_id_table(
    "product_links",
    PRODUCTS.key,
    link_id="bigint",
    product_id="bigint",
    company_id="bigint",
)
STAKEHOLDERS = _serial_id_table(
    "stakeholders",
    ("company_id", "user_id"),
    stakeholder_id="bigint",
    company_id="bigint",
    user_id="bigint",
    doc="string",
    handle="string",
)
STAKEHOLDER_ATTEMPTS = keyed_table("stakeholder_attempts", company_id="bigint")
NOTIFICATIONS = _serial_id_table(
    "notifications",
    PRODUCTS.key,
    notification_id="bigint",
    product_id="bigint",
    num_votes="bigint",
)

# Deduplication key for messages: each recipient is notified at most once per product and tier.
MESSAGE_KEY = ("product_id", "tier", "handle")

# The shared outbox. ``send_at`` is when a message is due and ``sent_at`` is when it was handed to the sender.
# ``producer`` identifies what queued it, and is null for messages imported from an external queue.
QUEUED_MESSAGES = Table(
    "queued_messages",
    {
        "message_id": "bigint",
        "product_id": "bigint",
        "tier": "bigint",
        "handle": "string",
        "votes_count": "bigint",
        "short_url": "string",
        "message": "string",
        "send_at": "timestamp",
        "sent_at": "timestamp",
        "producer": "string",
    },
    ("message_id",),
    sorted_by=PRODUCTS.key,
    rising=("message_id", "send_at", "sent_at"),
)

APPLICATION_TABLES = (
    PRODUCTS,
    PRODUCT_COUNTS,
    COMPANIES,
    PRODUCT_LINKS,
    STAKEHOLDERS,
    STAKEHOLDER_ATTEMPTS,
    NOTIFICATIONS,
    QUEUED_MESSAGES,
)
