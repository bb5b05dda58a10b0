"""Streaming updates to stakeholder profiles and the mailing list."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchwatch.functions.text import extract_email_addresses
from launchwatch.functions.urls import extract_social_handle
from launchwatch.operators.joins import skew_join
from launchwatch.operators.keyed import OBSERVATION_ORDER, latest_per_key
from launchwatch.rules import SOCIAL_HOST
from launchwatch.session import materialize
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.responses import usable_documents
from launchwatch.sources.store import TableStore, append, supersede
from launchwatch.sources.tables import STAKEHOLDERS, keyed_table
from launchwatch.streaming.runner import first_deliveries, start_stream

# Tracks the source response of each user's profile, so that an older, late-arriving response cannot overwrite it.
PROFILE_REFRESHES = keyed_table(
    "profile_refreshes", user_id="bigint", refreshed_at="timestamp", seq="bigint"
)
MAILING_LIST = keyed_table(
    "mailing_list",
    address="string",
    submissions="bigint",
    first_signup="timestamp",
    last_signup="timestamp",
)
COUNTED_SIGNUPS = keyed_table("counted_signups", seq="bigint")


def start_profile_refresh(
    store: TableStore,
    responses: DataFrame,
    social_host: str = SOCIAL_HOST,
    every: str | None = None,
) -> StreamingQuery:
    """Update each user's stakeholder rows with their latest profile and handle. No rows are inserted or deleted."""

    def get_latest_profiles(batch: DataFrame) -> DataFrame:
        profiles = latest_per_key(
            usable_documents(batch, "user"),
            ["doc_id"],
            [*OBSERVATION_ORDER, "doc", "doc_url"],
        )
        profiles = profiles.withColumn(
            "doc_url", extract_social_handle("doc_url", social_host)
        )
        return profiles.toDF(*PROFILE_REFRESHES.columns, "doc", "handle")

    def update_profiles(profiles: DataFrame) -> None:
        user_ids = LookupKeys(profiles, "user_id")
        refreshes, stakeholders = (
            store.lookup(table, user_ids, by="user_id")
            for table in (PROFILE_REFRESHES, STAKEHOLDERS)
        )
        newer_profiles = materialize(
            profiles.join(
                refreshes.selectExpr("user_id", "struct(refreshed_at, seq) AS applied"),
                "user_id",
                "left",
            )
            .filter("applied IS NULL OR applied < struct(refreshed_at, seq)")
            .drop("applied")
        )
        updates = skew_join(
            stakeholders.drop("doc", "handle"),
            newer_profiles.drop("refreshed_at", "seq"),
            "user_id",
        )
        store.commit(
            supersede(STAKEHOLDERS, updates),
            supersede(PROFILE_REFRESHES, newer_profiles.drop("doc", "handle")),
        )

    return start_stream(
        store,
        "profile_refresh",
        responses,
        update_profiles,
        every,
        condense=get_latest_profiles,
    )


def refreshed_stakeholders(store: TableStore) -> DataFrame:
    """Return the stakeholders with ``refreshed_at``, the observation time of the profile applied by the stream."""
    stakeholders = skew_join(
        store.read(STAKEHOLDERS), store.read(PROFILE_REFRESHES), "user_id", "left"
    )
    return stakeholders.select(*STAKEHOLDERS.columns, "refreshed_at")


def start_mailing_list(
    store: TableStore, signups: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``mailing_list`` with one row per submitted email address, deduplicated case-insensitively."""

    def upsert_signups(new_signups: DataFrame) -> None:
        submissions = new_signups.select(
            F.explode(extract_email_addresses("email")),
            F.lit(1),
            "observed_at",
            "observed_at",
        ).toDF(*MAILING_LIST.columns)
        merged = (
            store.lookup(MAILING_LIST, LookupKeys(submissions, "address"))
            .unionByName(submissions)
            .groupBy("address")
            .agg(
                F.expr("sum(submissions) AS submissions"),
                F.expr("min(first_signup) AS first_signup"),
                F.expr("max(last_signup) AS last_signup"),
            )
        )
        store.commit(
            supersede(MAILING_LIST, merged),
            append(COUNTED_SIGNUPS, new_signups.select("seq")),
        )

    return start_stream(
        store,
        "mailing_list",
        signups,
        upsert_signups,
        every,
        partial(first_deliveries, store, COUNTED_SIGNUPS),
    )
