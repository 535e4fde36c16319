"""Reports on the members of trading networks and fraud rings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide, when

from paysift.columns import (
    AMOUNT,
    BLACKLIST_FLAG,
    BUYER,
    COMPANY,
    CREATED_AT,
    FRAUD_FLAG,
    SELLER,
    TESTING_FLAG,
)
from paysift.functions.numeric import as_flag
from paysift.graph.components import COMPONENT
from paysift.graph.edges import filter_distinct_parties, edge_endpoints
from paysift.graph.eigenvector import SCORE
from paysift.graph.network import Component, Network, highest_degree_node
from paysift.graph.refinement import CLASS, compute_equitable_partition
from paysift.operators.frames import (
    scalar_aggregate,
    union_with_label,
    top_k,
    union_all,
)
from paysift.operators.parties import unpivot_parties, company_flags, is_flagged
from paysift.session import run_concurrently
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint

# Eigenvector scores within this relative tolerance of the maximum count as ties.
TIE_MARGIN = 0.01

_PROFILE_COLUMNS = ("is_registered", FRAUD_FLAG, BLACKLIST_FLAG, TESTING_FLAG)


def with_profile(nodes: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``is_registered`` and the fraud, blacklist and testing flags. The flags are null for unregistered nodes."""
    profiles = company_flags(
        companies,
        F.max(TESTING_FLAG).alias(TESTING_FLAG),
        lit(1).alias("is_registered"),
    )
    joined = nodes.join(profiles, COMPANY, "left").fillna({"is_registered": 0})
    return joined.select(*nodes.columns, *_PROFILE_COLUMNS)


def with_risk_flags(nodes: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``is_registered`` and ``is_flagged``, which marks fraud-flagged or blacklisted companies."""
    flagged = as_flag(is_flagged()).alias("is_flagged")
    return with_profile(nodes, companies).select(
        *nodes.columns, "is_registered", flagged
    )


def component_transactions(payments: DataFrame, component: Component) -> DataFrame:
    """Return payments between distinct members. Filtering by buyer suffices, as a member's payees are also members."""
    return component.rows_of_members(filter_distinct_parties(payments), BUYER)


def component_members(companies: DataFrame, component: Component) -> DataFrame:
    """Return the company records of the component's registered members."""
    return component.rows_of_members(companies, COMPANY)


def top_nodes_by_degree(component: Component, k: int = 5) -> DataFrame:
    """Return the ``k`` members with the most counterparties."""
    return top_k(component.degree_centrality(), k, [desc("degree"), COMPANY])


def top_nodes_by_eigenvector(
    component: Component, k: int = 5, max_steps: int = 1000
) -> DataFrame:
    """Return the top ``k`` members by eigenvector centrality. Scores equal up to rounding error are ordered by id."""
    return top_k(
        component.eigenvector_centrality(max_steps),
        k,
        [F.round(SCORE, 10).desc(), COMPANY],
    )


def central_node(component: Component, by: str) -> DataFrame:
    """Return the top member ``by`` degree or eigenvector centrality, with its degree. Ties go to the smallest id."""
    if by == "degree":
        return top_nodes_by_degree(component, 1).select(COMPANY, "degree")
    if by != "eigenvector":
        raise ValueError(f"Expected 'degree' or 'eigenvector', got {by!r}.")
    scores = component.eigenvector_centrality()
    top_nodes = scores.where(
        col(SCORE) >= (1 - TIE_MARGIN) * scalar_aggregate(scores, F.max(SCORE))
    )
    return component.nodes.where(
        col(COMPANY) == scalar_aggregate(top_nodes, F.min(COMPANY))
    ).select(COMPANY, "degree")


def central_node_profiles(
    network: Network, companies: DataFrame, ranks: Sequence[int] = (1, 2)
) -> DataFrame:
    """Return the top account by each centrality measure for the rings in ``ranks``, with its registration and flags."""

    def get_central_nodes(rank: int) -> DataFrame:
        component = network.component(rank)
        central_nodes = union_with_label(
            {by: central_node(component, by) for by in ("degree", "eigenvector")},
            "chosen_by",
        )
        return central_nodes.select(lit(rank).alias("size_rank"), "*")

    nodes_by_rank = run_concurrently(
        companies.sparkSession,
        {rank: partial(get_central_nodes, rank) for rank in ranks},
    )
    return with_profile(union_all(nodes_by_rank.values()), companies)


def ring_members(component: Component, companies: DataFrame) -> DataFrame:
    """Return each member with its degree and eigenvector centrality, registration status and flags."""
    return with_profile(
        component.degree_centrality().join(component.eigenvector_centrality(), COMPANY),
        companies,
    )


def ring_payments(network: Network, payments: DataFrame) -> DataFrame:
    """Return payments between distinct members of the same ring, adjacent or not, with ``component_id`` prepended."""
    ring_lookup = Lookup.of(network.nodes.select(COMPANY, COMPONENT), COMPANY)
    party_lookups = ring_lookup.renamed({COMPANY: BUYER}), ring_lookup.renamed(
        {COMPANY: SELLER, COMPONENT: "seller_ring"}
    )
    joined = join_lookups(
        filter_distinct_parties(payments), *party_lookups, how="inner"
    )
    return joined.where(col(COMPONENT) == col("seller_ring")).select(
        COMPONENT, *payments.columns
    )


def case_members(
    network: Network, intra_ring_payments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return all ring members with both centrality scores and their paid and received totals from ``ring_payments``."""
    roles = {
        "made": col("party_role") == "buyer",
        "received": col("party_role") == "seller",
    }
    aggregations = [
        *(
            count_if(is_role).alias(f"payments_{name}")
            for name, is_role in roles.items()
        ),
        F.sum(when(roles["made"], col(AMOUNT))).alias("amount_paid"),
        F.sum(when(roles["received"], col(AMOUNT))).alias("amount_received"),
    ]
    payment_totals = (
        unpivot_parties(intra_ring_payments, AMOUNT)
        .groupBy(col("party_id").alias(COMPANY))
        .agg(*aggregations)
    )
    ranked = join_lookups(
        network.nodes, Lookup.of(network.component_sizes(), COMPONENT)
    )
    members = with_profile(
        ranked.join(network.eigenvector_centrality(), COMPANY), companies
    )
    degree_centrality = (col("degree") / (col("node_count") - 1)).alias(
        "degree_centrality"
    )
    member_profiles = members.select(
        COMPANY, COMPONENT, "size_rank", degree_centrality, SCORE, "is_registered"
    )
    return member_profiles.join(payment_totals, COMPANY, "left").fillna(
        0, payment_totals.columns[1:]
    )


def ring_summary(
    network: Network, payments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return one summary row per ring, for prioritizing investigations.

    Each row has the ring's size, its highest-degree member, its flagged and unregistered member counts, and the
    count, total amount and time range of all payments along its edges, in either direction.
    """
    member_stats = (
        with_risk_flags(network.nodes, companies)
        .groupBy(COMPONENT)
        .agg(
            highest_degree_node().alias("central_company_id"),
            F.sum("is_flagged").alias("flagged_members"),
            count_if(col("is_registered") == 0).alias("unregistered_members"),
        )
    )
    edge_stats = (
        filter_distinct_parties(payments)
        .groupBy(*edge_endpoints())
        .agg(
            count("*").alias("payments"),
            F.sum(AMOUNT).alias("amount"),
            F.min(CREATED_AT).alias("first"),
            F.max(CREATED_AT).alias("last"),
        )
    )
    ring_edges = network.with_component(network.edges, "src")
    payment_stats = (
        edge_stats.join(ring_edges, ["src", "dst"])
        .groupBy(COMPONENT)
        .agg(
            F.sum("payments").alias("total_transactions"),
            F.sum("amount").alias("total_amount"),
            F.min("first").alias("first_transaction"),
            F.max("last").alias("last_transaction"),
        )
    )
    return (
        network.components()
        .join(member_stats, COMPONENT)
        .join(payment_stats, COMPONENT)
    )


def find_equivalent_accounts(network: Network, companies: DataFrame) -> DataFrame:
    """Find accounts with the same structural role as another in their ring, such as a batch of throwaway accounts.

    Each row has the account's class from ``paysift.graph.refinement``, its risk flags, and the class's
    ``flagged_members`` count.
    """
    classes = (
        compute_equitable_partition(network.with_component(network.edges, "src"))
        .where("class_size > 1")
        .drop("rounds")
    )
    members = checkpoint(
        with_risk_flags(network.nodes.join(classes, COMPANY), companies)
    )
    return join_lookups(
        members,
        Lookup.of(
            members.groupBy(CLASS).agg(F.sum("is_flagged").alias("flagged_members")),
            CLASS,
        ),
    )


def network_split(nodes: DataFrame) -> DataFrame:
    """Count the nodes from ``Network.split_nodes`` overall, in the largest component and outside it."""
    return nodes.agg(*_split_counts())


def registration_coverage(nodes: DataFrame) -> DataFrame:
    """Count registered and unregistered nodes, overall and outside the largest component.

    ``nodes`` needs ``in_largest`` from ``Network.split_nodes`` and ``is_registered`` from ``with_risk_flags``.
    """
    is_outside = col("in_largest") == 0
    is_registered = col("is_registered") == 1
    unregistered = count_if(~is_registered)
    outside_unregistered = count_if(is_outside & ~is_registered)
    return nodes.agg(
        *_split_counts(),
        count_if(is_registered).alias("registered_nodes"),
        unregistered.alias("unregistered_nodes"),
        count_if(is_outside & is_registered).alias("outside_registered"),
        outside_unregistered.alias("outside_unregistered"),
        try_divide(outside_unregistered, unregistered).alias(
            "unregistered_outside_share"
        ),
        try_divide(outside_unregistered, count_if(is_outside)).alias(
            "outside_unregistered_share"
        ),
    )


def _split_counts() -> list[Column]:
    return [
        count("*").alias("node_count"),
        count_if(col("in_largest") == 1).alias("largest_nodes"),
        count_if(col("in_largest") == 0).alias("outside_nodes"),
    ]
