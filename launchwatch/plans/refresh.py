"""Incrementally maintain the stakeholder table as the join of two changing inputs: role lists and profiles.

The first run computes the full join and stores both inputs as state, so that later runs only need to join

* the members of each role list newer than the applied one, with their profiles, and
* each profile newer than the applied one, with the companies whose current list includes that user.

Only unprocessed landed files are read, and only the newer profiles in them are decoded. Older responses are looked
up by key, and only for companies or users seen for the first time.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.operators.joins import filter_by_keys, skew_join
from launchwatch.operators.keyed import (
    OBSERVATION_ORDER,
    anti_join,
    filter_newer_than,
    update_matched,
)
from launchwatch.operators.numbering import number_rows
from launchwatch.rules import SOCIAL_HOST, STAKEHOLDER_ROLES
from launchwatch.session import concurrently, materialize
from launchwatch.sources.answers import PROFILES, ROLE_LISTS, ResponseReader
from launchwatch.sources.backlog import (
    file_ledger_table,
    read_files,
    find_unprocessed_files,
)
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import TableStore, append, replace, supersede
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    COMPANY_ROLES,
    STAKEHOLDER_ATTEMPTS,
    STAKEHOLDERS,
    Table,
    keyed_table,
)
from launchwatch.steps import stakeholders
from launchwatch.steps.stakeholders import STAKEHOLDER_KEY

_RESPONSE_ORDER_TYPES = {"observed_at": "timestamp", "seq": "bigint"}

REFRESHED_FILES = file_ledger_table("refreshed_files")
# The role list version applied to each refreshed company; nulls if none had landed.
APPLIED_ROLE_LISTS = keyed_table(
    "applied_role_lists", company_id="bigint", **_RESPONSE_ORDER_TYPES
)
# The last role list that included each user, per company. The membership is current if that is the applied list.
LISTED_PEOPLE = Table(
    "listed_people",
    {"company_id": "bigint", "user_id": "bigint", "seq": "bigint"},
    STAKEHOLDER_KEY,
    sorted_by=("user_id",),
)
# The latest valid profile, decoded, of each listed user who has one.
APPLIED_PROFILES = keyed_table(
    "applied_profiles",
    user_id="bigint",
    **_RESPONSE_ORDER_TYPES,
    doc="string",
    handle="string",
)

STATE_TABLES = (REFRESHED_FILES, APPLIED_ROLE_LISTS, LISTED_PEOPLE, APPLIED_PROFILES)


def run_stakeholder_refresh(
    store: TableStore,
    roles: Sequence[str] = STAKEHOLDER_ROLES,
    social_host: str = SOCIAL_HOST,
) -> DataFrame:
    """Upsert the current stakeholders of every company that is not in the attempt ledger.

    The result always matches a full refresh, and a run with no new input writes nothing. The join is fully
    recomputed if the rules changed since the last run or a table was overwritten.
    Returns the updated table, with each row's ``outcome`` for this run: 'inserted', 'updated' or 'kept'.
    """
    bookmark = (
        f"stakeholders={zlib.crc32(repr((sorted(roles), social_host)).encode()):08x}"
    )
    companies, edited, attempts = (
        store.changed_since(bookmark, table)
        for table in (COMPANIES, STAKEHOLDERS, STAKEHOLDER_ATTEMPTS)
    )
    is_full_refresh = companies is None or edited is None or attempts is None
    join = _IncrementalJoin(store, ResponseReader(store), roles, social_host)
    before = store.read(STAKEHOLDERS)
    delta = join.everything() if is_full_refresh else join.news(companies, edited)
    if delta is None:
        return before.selectExpr("*", "'kept' AS outcome")

    stored = (
        before
        if is_full_refresh
        else store.lookup(STAKEHOLDERS, LookupKeys(delta.people, "company_id"))
    )
    max_id = store.greatest(STAKEHOLDERS)["stakeholder_id"]
    upserts = materialize(_find_new_or_changed_people(delta.people, stored))
    new_rows = upserts.filter("is_new").select(*STAKEHOLDER_KEY, "doc", "handle")
    inserts = number_rows(new_rows, STAKEHOLDER_KEY, "stakeholder_id", after=max_id)
    updates = upserts.filter("NOT is_new").selectExpr(*STAKEHOLDERS.columns)
    write_state, write_ledger = (
        (replace, replace) if is_full_refresh else (supersede, append)
    )
    store.commit(
        supersede(STAKEHOLDERS, updates.unionByName(inserts)),
        write_state(APPLIED_ROLE_LISTS, delta.rosters.drop("user_ids")),
        write_state(LISTED_PEOPLE, _explode_memberships(delta.rosters)),
        write_state(APPLIED_PROFILES, delta.profiles),
        write_ledger(REFRESHED_FILES, delta.files),
        bookmark=bookmark,
        even_if_empty=True,
    )
    return update_matched(before, delta.people, STAKEHOLDER_KEY).unionByName(
        inserts.selectExpr("*", "'inserted' AS outcome")
    )


@dataclass(frozen=True)
class _JoinDelta:
    """A run's new rows on each side of the join, their source ``files``, and the joined ``people`` to upsert."""

    files: DataFrame
    rosters: DataFrame
    profiles: DataFrame
    people: DataFrame


@dataclass(frozen=True)
class _IncrementalJoin:
    """Joins rosters to profiles. Files are listed before reading, so one landing in between is just reread next run."""

    store: TableStore
    answers: ResponseReader
    roles: Sequence[str]
    social_host: str

    def everything(self) -> _JoinDelta:
        store = self.store
        files = store.landed_files(COMPANY_ROLES).union(
            store.landed_files(API_RESPONSES)
        )
        pending = stakeholders.get_companies_pending_stakeholders(
            store.read(COMPANIES), store.read(STAKEHOLDER_ATTEMPTS)
        )
        rosters = materialize(self._rosters_of(pending))
        memberships = _explode_memberships(rosters).drop("seq")
        profiles = materialize(
            stakeholders.get_latest_profiles(
                self._responses_about(memberships), self.social_host
            )
        )
        return _JoinDelta(
            files,
            rosters,
            profiles,
            skew_join(memberships, profiles.drop(*OBSERVATION_ORDER), "user_id"),
        )

    def news(self, companies: DataFrame, edited: DataFrame) -> _JoinDelta | None:
        """Return the delta, if any, from new files, changed ``companies`` and stakeholders ``edited`` by other jobs."""
        store = self.store
        unprocessed = [
            find_unprocessed_files(store, table, REFRESHED_FILES)
            for table in (COMPANY_ROLES, API_RESPONSES)
        ]
        new_inputs = concurrently(
            store.spark,
            *(
                partial(materialize, df)
                for df in (*unprocessed, self._unseen(companies))
            ),
        )
        role_files, response_files, new_companies = new_inputs
        if all(df.isEmpty() for df in (*new_inputs, edited)):
            return None

        rosters = materialize(
            self._rosters_of(new_companies).unionByName(self._later_rosters(role_files))
        )
        memberships = _explode_memberships(rosters).drop("seq")
        known_users = store.lookup(LISTED_PEOPLE, LookupKeys(memberships, "user_id"))
        new_users = materialize(
            anti_join(
                memberships.select("user_id").distinct(), known_users, ["user_id"]
            )
        )
        responses = self._responses_about(new_users).unionByName(
            self._later_responses(response_files)
        )
        profiles = materialize(
            stakeholders.get_latest_profiles(responses, self.social_host)
        )

        other_memberships = self._seats_of(
            profiles.select("user_id").union(edited.select("user_id")), but_at=rosters
        )
        people = self._with_profiles(
            materialize(memberships.unionByName(other_memberships)), profiles
        )
        return _JoinDelta(
            role_files.union(response_files), rosters, profiles, materialize(people)
        )

    def _unseen(self, companies: DataFrame) -> DataFrame:
        """Return the pending companies that have never been refreshed."""
        keys = LookupKeys(companies, "company_id")
        pending = stakeholders.get_companies_pending_stakeholders(
            companies, self.store.lookup(STAKEHOLDER_ATTEMPTS, keys)
        )
        return pending.join(
            self.store.lookup(APPLIED_ROLE_LISTS, keys), "company_id", "left_anti"
        )

    def _rosters_of(self, companies: DataFrame) -> DataFrame:
        """Build each company's roster from all landed role lists, with nulls for companies that have none."""
        role_lists = self.answers.of(ROLE_LISTS)(LookupKeys(companies, "company_id"))
        return companies.join(
            stakeholders.rosters(role_lists, self.roles), "company_id", "left"
        )

    def _responses_about(self, users: DataFrame) -> DataFrame:
        return self.answers.of(PROFILES)(
            LookupKeys(users.selectExpr("string(user_id) AS request"), "request")
        )

    def _later_rosters(self, files: DataFrame) -> DataFrame:
        """Return the rosters in new files that are newer than their company's applied roster."""
        landed = read_files(self.store, COMPANY_ROLES, files)
        applied = self.store.lookup(
            APPLIED_ROLE_LISTS, LookupKeys(landed, "company_id")
        )
        return stakeholders.rosters(
            filter_newer_than(
                filter_by_keys(landed, "company_id", applied), applied, "company_id"
            ),
            self.roles,
        )

    def _later_responses(self, files: DataFrame) -> DataFrame:
        """Return the responses in new files that are newer than a listed user's applied profile, not yet validated."""
        landed = stakeholders.with_requested_user_id(
            read_files(self.store, API_RESPONSES, files).filter(PROFILES.condition)
        )
        keys = LookupKeys(landed, "user_id")
        listed, applied = (
            self.store.lookup(table, keys)
            for table in (LISTED_PEOPLE, APPLIED_PROFILES)
        )
        return filter_newer_than(
            filter_by_keys(landed, "user_id", listed), applied, "user_id"
        ).drop("user_id")

    def _seats_of(self, users: DataFrame, but_at: DataFrame) -> DataFrame:
        """Return the users' memberships in the applied role lists, excluding companies whose list is being replaced."""
        history = self.store.lookup(LISTED_PEOPLE, LookupKeys(users, "user_id"))
        history = materialize(
            skew_join(history, but_at.select("company_id"), "company_id", "left_anti")
        )
        applied = self.store.lookup(
            APPLIED_ROLE_LISTS, LookupKeys(history, "company_id")
        )
        return skew_join(history, applied, ["company_id", "seq"], "left_semi").drop(
            "seq"
        )

    def _with_profiles(self, memberships: DataFrame, profiles: DataFrame) -> DataFrame:
        """Join memberships at pending companies to each user's new profile, falling back to the applied one."""
        store = self.store
        keys = LookupKeys(memberships, "company_id")
        companies, attempts = (
            store.lookup(table, keys) for table in (COMPANIES, STAKEHOLDER_ATTEMPTS)
        )
        pending = filter_by_keys(
            memberships,
            "company_id",
            stakeholders.get_companies_pending_stakeholders(companies, attempts),
        )
        unchanged = store.lookup(
            APPLIED_PROFILES, LookupKeys(memberships, "user_id")
        ).join(profiles, "user_id", "left_anti")
        return skew_join(
            pending, profiles.unionByName(unchanged).drop(*OBSERVATION_ORDER), "user_id"
        )


def _find_new_or_changed_people(people: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new memberships, flagged ``is_new``, plus one row for each stored row whose profile has changed."""
    existing = stored.selectExpr(
        *STAKEHOLDER_KEY, "stakeholder_id", "struct(doc, handle) AS was"
    )
    upserts = skew_join(people, existing, STAKEHOLDER_KEY, "left").filter(
        "NOT was <=> struct(doc, handle)"
    )
    return upserts.selectExpr(*STAKEHOLDERS.columns, "was IS NULL AS is_new")


def _explode_memberships(rosters: DataFrame) -> DataFrame:
    return rosters.select("company_id", F.explode("user_ids").alias("user_id"), "seq")
