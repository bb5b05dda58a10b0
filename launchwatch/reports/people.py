"""Reports on the people behind the launches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.urls import extract_social_handle
from launchwatch.operators.joins import skew_join
from launchwatch.operators.keyed import OBSERVATION_ORDER
from launchwatch.operators.reach import split_reach
from launchwatch.operators.timeline import (
    SkewAwareWindow,
    count_preceding,
    lead_row,
    build_scd2_history,
)
from launchwatch.reports.launches import VOTE_RANKING_EXPR
from launchwatch.session import materialize
from launchwatch.sources.responses import usable_documents
from launchwatch.steps.matching import get_linked_companies
from launchwatch.steps.stakeholders import (
    STAKEHOLDER_KEY,
    explode_eligible_roles,
    get_latest_eligible_roles,
)


def role_changes(company_roles: DataFrame) -> DataFrame:
    """Return the stakeholder roles added or removed between a company's consecutive non-empty role snapshots."""
    snapshots = company_roles.filter("array_size(startup_roles) > 0")
    window = SkewAwareWindow(company_roles, "company_id", OBSERVATION_ORDER)
    ordered = window.fold(
        window.distinct(snapshots),
        earlier=count_preceding(),
        after=lead_row(*OBSERVATION_ORDER),
    )
    # Each snapshot is the new side of its own diff and the old side of the next snapshot's diff.
    stack_args = "true, if(earlier > 0, struct(observed_at, seq), NULL), false, after"
    entries = explode_eligible_roles(ordered).selectExpr(
        *STAKEHOLDER_KEY, "role_name", f"stack(2, {stack_args}) AS (is_new_side, list)"
    )
    change_kind = "CASE WHEN every(is_new_side) THEN 'added' WHEN NOT any(is_new_side) THEN 'removed' END"
    return (
        entries.filter("list IS NOT NULL")
        .groupBy("list.seq", "user_id", "role_name", "company_id", "list.observed_at")
        .agg(F.expr(f"{change_kind} AS change_kind"))
        .filter("change_kind IS NOT NULL")
    )


def handle_history(responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each person's social handle."""
    observations = usable_documents(responses, "user").select(
        F.col("doc_id").alias("user_id"),
        *OBSERVATION_ORDER,
        extract_social_handle("doc_url").alias("handle"),
    )
    return build_scd2_history(
        materialize(observations), "user_id", OBSERVATION_ORDER, ["handle"]
    ).drop("observations")


def shared_handles(stakeholders: DataFrame) -> DataFrame:
    """Find social accounts with multiple people or handle spellings, which would receive duplicate messages."""
    return (
        stakeholders.withColumn(
            "account", F.lower(F.regexp_replace("handle", r"\A@", ""))
        )
        .filter("account != ''")
        .groupBy("account")
        .agg(
            F.expr("count(DISTINCT user_id) AS people"),
            F.expr("count(DISTINCT company_id) AS companies"),
            # Spellings differ only in case and a leading '@', so the set is bounded regardless of table size.
            F.expr("sort_array(collect_set(handle)) AS spellings"),
        )
        .filter("people > 1 OR size(spellings) > 1")
    )


def stakeholder_portfolios(
    company_roles: DataFrame, links: DataFrame, products: DataFrame, counts: DataFrame
) -> DataFrame:
    """Summarize each person's companies and those companies' launches and votes, counting each launch once."""
    memberships = materialize(
        get_latest_eligible_roles(company_roles)
        .groupBy(*STAKEHOLDER_KEY)
        .agg(
            F.expr("any(role_name = 'founder') AS founded"),
            F.expr("any(role_name = 'past_investor') AS backed"),
        )
    )
    launches = (
        products.select("product_id")
        .join(counts, "product_id", "left")
        .selectExpr(
            "product_id",
            "1L AS launches",
            "votes_count AS total_votes",
            f"{VOTE_RANKING_EXPR} AS best",
        )
    )
    reach = split_reach(
        get_linked_companies(links),
        memberships.select(*STAKEHOLDER_KEY),
        "product_id",
        *STAKEHOLDER_KEY,
    )

    aggregates = [
        F.expr("sum(launches) AS launches"),
        F.expr("sum(total_votes) AS total_votes"),
        F.expr("max(best) AS best"),
    ]
    company_totals = (
        reach.main.join(launches, "product_id").groupBy("company_id").agg(*aggregates)
    )
    main_totals = skew_join(memberships, company_totals, "company_id", "left")
    extra_launches = skew_join(reach.extra, launches, "product_id")
    return (
        main_totals.unionByName(extra_launches, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.expr("count(company_id) AS companies"),
            F.expr("count_if(founded) AS founded"),
            F.expr("count_if(backed) AS backed"),
            F.expr("coalesce(sum(launches), 0) AS launches"),
            F.expr("coalesce(sum(total_votes), 0) AS total_votes"),
            F.expr("max(best).product_id AS top_product_id"),
        )
    )
