"""Eigenvector centrality: an account's score is proportional to the sum of its trading partners' scores.

The scores are the positive, unit-norm principal eigenvector of a ring's adjacency matrix. Every ring follows the same
steps, whether it is solved in a single task or distributed across the cluster:

1. Lanczos iteration computes an estimate, and the spectral gap check in ``paysift.graph.lanczos`` confirms it.
2. If the check fails, nodes are merged by equitable partition (``paysift.graph.refinement``). A graph with distant,
   symmetric halves has no detectable gap, but its quotient graph does, so the iteration continues on the quotient.

Each pass over a ring's edges counts towards its ``max_steps``, except the few that try to prove the gap for a finished
estimate. ``NotConverged`` is raised if a ring runs out of steps or fails both checks.

All large rings are batched into each pass. Their coefficients and convergence results are stored in a table with one
row per ring, so the slowest ring determines the number of jobs, and the driver sees only how many rings are still
active. Vectors stay bucketed by node (``paysift.graph.neighbour_sums``), so a pass shuffles only the compressed sums.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    bool_and,
    col,
    count,
    count_if,
    element_at,
    get,
    isnull,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from paysift.columns import COMPANY
from paysift.graph.components import COMPONENT
from paysift.graph.edges import symmetrize_edges
from paysift.graph.in_task import principal_eigenvector
from paysift.graph.lanczos import (
    GAP_CHECK_PASSES,
    QUICK,
    THOROUGH,
    ConvergenceCriteria,
    NotConverged,
    LanczosSteps,
    second_eigenvalue_bound,
    check_spectral_gap,
    find_converged_weights,
)
from paysift.graph.neighbour_sums import NeighbourSums
from paysift.graph.numbering import NAME, NodeIdMapping, restore_node_ids
from paysift.graph.refinement import (
    CLASS,
    compute_equitable_partition,
    build_quotient_edges,
)
from paysift.skew.hot_keys import HotKeyTable
from paysift.skew.joins import Lookup, join_lookups, join_hot_key_table
from paysift.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_measuring,
    estimate_size_in_bytes,
)

SCORE = "eigenvector_centrality"
# A chain is the slowest ring to converge, at about two steps per member.
MAX_STEPS = 20_000

# A task holds its partition of this many basis vectors while summing them.
_VECTORS_PER_SUM = 8

# Takes a ring's steps so far and its row. Returns the iteration's result, or None to continue.
ConvergenceCheck = Callable[[LanczosSteps, dict], list[float] | None]


def small_ring_centrality(edges: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Compute scores within each ``component_id`` of ``edges``. Each ring must fit in a single task."""
    rings = edges.select(
        COMPONENT,
        "src",
        "dst",
        *(_draw(end).alias(f"{end}_draw") for end in ("src", "dst")),
    )
    scores = rings.groupBy(COMPONENT).applyInArrow(
        lambda ring: principal_eigenvector(ring, max_steps), "node string, score double"
    )
    scores, metrics = checkpoint_measuring(scores, unsettled=count_if(isnull("score")))
    if metrics["unsettled"]:
        raise NotConverged
    return scores.toDF(COMPANY, SCORE)


def eigenvector_centrality(
    edges: DataFrame, max_steps: int = MAX_STEPS, members: DataFrame | None = None
) -> DataFrame:
    """Compute scores per ``component_id`` for rings of any size. Without that column, ``edges`` is a single ring.

    If ``members`` is given, only its rings are scored. It must list whole rings, with ``component_id`` and ``degree``.
    """
    if members is None:
        ring_id = (
            col(COMPONENT) if COMPONENT in edges.columns else lit("").alias(COMPONENT)
        )
        edges, edge_count = checkpoint_and_count(edges.select(ring_id, "src", "dst"))
        members = (
            symmetrize_edges(edges, COMPONENT)
            .groupBy(COMPANY, COMPONENT)
            .agg(count("*").alias("degree"))
        )
    else:
        edge_count = (members.agg(F.sum("degree")).first()[0] or 0) // 2
    edges = edges.select("src", "dst", lit(1.0).alias("weight"))
    # The square root of the degree is exact for stars and cycles, and a good initial estimate around hubs.
    initial = members.select(COMPANY, COMPONENT, sqrt("degree").alias(SCORE))
    if not edge_count:
        return initial.drop(COMPONENT)
    nodes, all_confirmed = _refine_scores(
        edges, edge_count, initial.withColumn("steps_left", lit(max_steps)), QUICK
    )
    scores = nodes.where("is_confirmed").select(COMPANY, SCORE)
    if not all_confirmed:
        scores = scores.union(
            _solve_on_quotient_graph(edges, nodes.where("NOT is_confirmed"), max_steps)
        )
    return scores.withColumn(SCORE, F.abs(SCORE))


def _solve_on_quotient_graph(
    edges: DataFrame, unconfirmed_nodes: DataFrame, max_steps: int
) -> DataFrame:
    """Score the rings of ``unconfirmed_nodes`` by solving for one unknown per equivalence class."""
    rings = Lookup.of(
        unconfirmed_nodes.select(col(COMPANY).alias("src"), COMPONENT), "src"
    )
    edges = checkpoint(join_lookups(edges, rings, how="inner"))
    classes = compute_equitable_partition(edges, max_steps)
    scale = 1 / sqrt("class_size")
    start = (
        unconfirmed_nodes.join(classes, COMPANY)
        .groupBy(col(CLASS).alias(COMPANY), COMPONENT)
        .agg(
            F.sum(col(SCORE) * scale).alias(SCORE),
            F.max(col("steps_left") - col("rounds")).alias("steps_left"),
        )
    )
    solved, all_confirmed = _refine_scores(
        *checkpoint_and_count(build_quotient_edges(edges, classes)), start, THOROUGH
    )
    if not all_confirmed:
        raise NotConverged
    class_scores = Lookup.of(solved.select(col(COMPANY).alias(CLASS), SCORE), CLASS)
    return join_lookups(classes, class_scores).select(COMPANY, col(SCORE) * scale)


def _refine_scores(
    edges: DataFrame, edge_count: int, start: DataFrame, criteria: ConvergenceCriteria
) -> tuple[DataFrame, bool]:
    """Return refined scores with each ring's ``steps_left`` and ``is_confirmed``, and whether all are confirmed."""

    def evaluate_estimate(steps: LanczosSteps, _: dict) -> list[float] | None:
        return next(
            (
                [value, residual, second_eigenvalue_bound(value, residual)]
                for value, residual in steps
            ),
            None,
        )

    def confirm_gap(steps: LanczosSteps, ring: dict) -> list[float] | None:
        is_confirmed = check_spectral_gap(
            steps,
            ring["value"],
            ring["residual"],
            ring["node_count"],
            criteria.patience,
        )
        return None if is_confirmed is None else [float(is_confirmed)]

    id_mapping = NodeIdMapping(start, edge_count)
    nodes = id_mapping.nodes
    verdict = col("verdict")
    zero = lit(0.0)
    rings = nodes.groupBy(COMPONENT, "steps_left").agg(
        count("*").alias("node_count"), zero.alias("value")
    )
    with NeighbourSums.along(
        id_mapping.edges(edges.select("src", "dst", "weight")), "weight"
    ) as graph:
        lanczos = _BatchedLanczos(graph)
        rings = lanczos.run(
            nodes,
            col(SCORE),
            zero,
            rings,
            lambda steps, _: find_converged_weights(steps, criteria.aim),
        )
        estimate = lanczos.combination(rings)

        rings = lanczos.run(estimate, col(SCORE), zero, rings, evaluate_estimate)
        rings = rings.withColumns(
            {"value": verdict[0], "residual": verdict[1], "ceiling": verdict[2]}
        )
        estimate = join_hot_key_table(
            estimate,
            rings.select(COMPONENT, col("lengths")[0].alias("length")),
            [COMPONENT],
        )
        estimate = estimate.select(
            COMPANY, COMPONENT, (col(SCORE) / col("length")).alias(SCORE)
        )
        estimate = checkpoint(id_mapping.with_names(estimate))

        unconfirmed = _find_unconfirmed_rings(graph, estimate, rings)
        statuses = unconfirmed.attach_to(rings, "left_anti").select(
            COMPONENT, "steps_left", lit(True)
        )
        if unconfirmed.size:
            members, rings = (
                unconfirmed.attach_to(df, "left_semi") for df in (estimate, rings)
            )
            rings = lanczos.run(members, _draw(NAME), col(SCORE), rings, confirm_gap)
            statuses = statuses.union(
                rings.select(COMPONENT, "steps_left", verdict[0] == 1)
            )
    scores = join_hot_key_table(
        restore_node_ids(estimate),
        statuses.toDF(COMPONENT, "steps_left", "is_confirmed"),
        [COMPONENT],
    )
    scores, metrics = checkpoint_measuring(
        scores, all_confirmed=bool_and("is_confirmed")
    )
    return scores, metrics["all_confirmed"]


def _find_unconfirmed_rings(
    graph: NeighbourSums, estimate: DataFrame, rings: DataFrame
) -> HotKeyTable:
    """Return the ``rings`` whose second eigenvalue is not proven to be below their ``ceiling`` within a few passes."""
    current = col("current")
    product = col("product")
    top_nodes = estimate.groupBy(COMPONENT).agg(
        min_by(COMPANY, struct(-F.abs(SCORE), NAME)).alias("leader")
    )
    unconfirmed = HotKeyTable.of(
        rings.select(COMPONENT, "ceiling").join(top_nodes, COMPONENT), [COMPONENT]
    )
    subgraph_mask = (col(COMPANY) != col("leader")).cast("double").alias("current")
    state = graph.bucketed(
        unconfirmed.attach_to(estimate).select(COMPANY, COMPONENT, subgraph_mask)
    )
    for _ in range(GAP_CHECK_PASSES):
        state = graph.with_product(state, current * col("weight"))
        bounds = state.groupBy(COMPONENT).agg(
            F.max(zeroifnull(try_divide(product, current))).alias("bound")
        )
        unconfirmed = HotKeyTable.of(
            unconfirmed.attach_to(bounds).where("bound >= ceiling").drop("bound"),
            [COMPONENT],
        )
        if not unconfirmed.size:
            break
        # Damp with a geometric mean, since the product alone would oscillate between hubs and leaves.
        damped = sqrt(current * (current + product)).alias("current")
        state = graph.store(
            unconfirmed.attach_to(state, "left_semi").select(COMPANY, COMPONENT, damped)
        )
    return unconfirmed


class _BatchedLanczos:
    """Runs Lanczos iteration on many rings at once. Each step stores three numbers per node of an active ring."""

    def __init__(self, graph: NeighbourSums):
        self._graph = graph
        self._basis: list[DataFrame] = []

    def run(
        self,
        nodes: DataFrame,
        start: Column,
        deflation_vector: Column,
        rings: DataFrame,
        check: ConvergenceCheck,
    ) -> DataFrame:
        """Iterate until all ``rings`` have a ``verdict``, and return them with their basis norms in ``lengths``.

        Each ring's adjacency matrix is deflated by its ``value`` times the projection onto ``deflation_vector``.
        """
        current = col("current")
        product = col("product")
        is_active = isnull("verdict")
        steps_taken = size("lengths") - 1
        empty = array().cast("array<double>")
        vectors = start.alias("current"), deflation_vector.alias("known")
        self._basis = [self._graph.bucketed(nodes.select(COMPANY, COMPONENT, *vectors))]
        rings = rings.withColumns(
            {"entries": empty, "lengths": empty, "verdict": when(lit(False), empty)}
        )
        while True:
            state = self._graph.with_product(self._basis[-1], current * col("weight"))
            rings, metrics = checkpoint_measuring(
                _with_convergence_result(_with_step(rings, state), check),
                open=count_if(is_active),
                spent=count_if(is_active & (steps_taken >= col("steps_left"))),
                size=estimate_size_in_bytes(rings.select(COMPONENT)) + 32 * count("*"),
            )
            if metrics["spent"]:
                raise NotConverged
            if not metrics["open"]:
                return rings.withColumn("steps_left", col("steps_left") - steps_taken)

            latest = (
                element_at("entries", -1).alias("entry"),
                element_at("lengths", -1).alias("length"),
                "pull",
            )
            latest += (try_element_at("lengths", lit(-2)).alias("earlier_length"),)
            scalars = HotKeyTable(
                rings.where(is_active).select(COMPONENT, *latest),
                [COMPONENT],
                metrics["size"],
            )
            alpha = col("entry")
            beta = col("length")
            deflation_coeff = col("pull")
            previous = zeroifnull(col("earlier") / col("earlier_length"))
            residual = (
                product - deflation_coeff * col("known") - alpha * current
            ) / beta - beta * previous
            # The first step has no previous norm, so the placeholder for the previous vector evaluates to zero.
            previous_df = self._basis[-2:][0].select(COMPANY, current.alias("earlier"))
            state = scalars.attach_to(
                state.join(previous_df.hint("shuffle_hash"), COMPANY), "inner"
            )
            self._basis.append(
                self._graph.store(
                    state.select(COMPANY, COMPONENT, residual.alias("current"), "known")
                )
            )

    def combination(self, rings: DataFrame) -> DataFrame:
        """Sum the normalized basis vectors of the last run, weighted by the coefficients in each ring's ``verdict``."""
        total = self._basis[0].select(COMPANY, COMPONENT, lit(0.0).alias(SCORE))
        for offset in range(0, len(self._basis), _VECTORS_PER_SUM):
            factors = F.slice(
                zip_with("verdict", "lengths", try_divide), offset + 1, _VECTORS_PER_SUM
            )
            total = join_hot_key_table(
                total, rings.select(COMPONENT, factors.alias("factors")), [COMPONENT]
            )
            for i, vector in enumerate(self._basis[offset : offset + _VECTORS_PER_SUM]):
                term = zeroifnull(col("current") * get("factors", i))
                total = total.join(
                    vector.select(COMPANY, "current").hint("shuffle_hash"),
                    COMPANY,
                    "left",
                )
                total = total.select(
                    COMPANY, COMPONENT, "factors", (col(SCORE) + term).alias(SCORE)
                )
            total = self._graph.store(total.drop("factors"))
        return total


def _with_step(rings: DataFrame, state: DataFrame) -> DataFrame:
    """Append the norm of each active ring's ``current`` vector and the corresponding diagonal entry."""
    square, product, overlap = (
        F.sum(col("current") * col(name)) for name in ("current", "product", "known")
    )
    sums = state.groupBy(COMPONENT).agg(
        square.alias("square"), product.alias("product"), overlap.alias("overlap")
    )
    deflation_coeff = col("value") * col("overlap")
    alpha = try_divide(col("product") - deflation_coeff * col("overlap"), "square")
    updates = {
        name: when(isnull("square"), col(name)).otherwise(array_append(name, value))
        for name, value in {"entries": alpha, "lengths": sqrt("square")}.items()
    }
    return (
        rings.join(sums, COMPONENT, "left")
        .withColumns({**updates, "pull": deflation_coeff})
        .drop(*sums.columns[1:])
    )


def _with_convergence_result(rings: DataFrame, check: ConvergenceCheck) -> DataFrame:
    def check_ring(ring: dict) -> list[float] | None:
        return ring["verdict"] or check(zip(ring["entries"], ring["lengths"][1:]), ring)

    @arrow_udf("array<double>")
    def check_rings(rows: pa.Array) -> pa.Array:
        return pa.array(map(check_ring, rows.to_pylist()), pa.list_(pa.float64()))

    return rings.withColumn("verdict", check_rings(struct(*rings.columns)))


def _draw(node: str) -> Column:
    """Return a pseudorandom value in [-1, 1], identical across single-task and distributed plans and task retries."""
    return xxhash64(node) / 2.0**63
