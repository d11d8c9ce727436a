"""Iterative graph algorithms on an edge list with ``source`` and ``target`` columns.

All run until convergence, with no limit on path length. Each pass is checkpointed to shared
storage, so query plans stay small and losing an executor costs at most one pass.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null, hash_salt, total
from readerpulse.operators.joins import join_lookup, union_by_name
from readerpulse.sources.workspace import materialize

# Target number of links per task, and the maximum number of a single node's edges per task.
SHARD_SIZE = 500_000
MIN_LINKS_PER_TASK = 20_000
STEPS_PER_PASS = 6


def _explode_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    """Explode each edge into one row per endpoint ``node``, with ``outgoing`` true for sources."""
    endpoints = [
        F.struct(
            F.col(endpoint).alias("node"), F.lit(endpoint == "source").alias("outgoing")
        )
        for endpoint in ("source", "target")
    ]
    return edges.select(F.inline(F.array(*endpoints)), *columns)


class _Graph:
    """A graph of distinct weighted edges, partitioned for iterative message passing.

    Nodes get numeric ids, and the links between ids are partitioned once. Each link stores its
    ``share`` of the sender's outgoing weight and the receiver's out-degree, ``out_edges``.
    Every node also has a self-loop with a null share, flagged as ``own`` in messages.

    Node values are shuffled to the links. A high-degree node's links are sharded, and its values
    are replicated to each shard. Values are never broadcast, since that would collect all of
    them in one process at every step.
    """

    def __init__(self, edges: DataFrame, shard_size: int):
        self.nodes = materialize(
            _explode_endpoints(edges, "weight")
            .groupBy("node")
            .agg(
                F.sum(F.when(F.col("outgoing"), F.col("weight"))).alias("out_weight"),
                F.count_if("outgoing").alias("out_edges"),
            )
            .withColumn("id", F.monotonically_increasing_id())
        )
        node_count, edge_count = self.nodes.agg(
            F.count("*"), total("out_edges")
        ).first()
        self._shards = (F.floor(F.col("out_edges") / shard_size) + 1).cast("int")

        senders = self.nodes.select(
            F.col("node").alias("source"),
            "id",
            "out_weight",
            self._shards.alias("shards"),
        )
        receivers = self.nodes.select(
            F.col("node").alias("target"), F.col("id").alias("to"), "out_edges"
        )
        out_links = (
            edges.join(senders, "source")
            .join(receivers, "target")
            .withColumn("share", F.col("weight") / F.col("out_weight"))
            .select(
                "id",
                hash_salt(F.col("shards"), "to").alias("shard"),
                "to",
                "out_edges",
                "share",
            )
        )
        self_loops = receivers.select(
            F.col("to").alias("id"), F.lit(0).alias("shard"), "to", "out_edges"
        )
        links = union_by_name([out_links, self_loops])
        link_count = node_count + edge_count
        cores = edges.sparkSession.sparkContext.defaultParallelism
        # Joins avoid reshuffling the links only if they are cached in more than one partition.
        num_partitions = max(
            link_count // shard_size, min(cores, link_count // MIN_LINKS_PER_TASK), 2
        )
        self._links = (
            materialize(links).repartition(num_partitions, "id", "shard").persist()
        )
        self._links.count()

    def step(
        self, values: DataFrame, *aggregates: Column, sends: Column | None = None
    ) -> DataFrame:
        """Send each node's values along its links and aggregate the messages by receiver.

        Both ``values`` and the result have the ``id`` and ``out_edges`` columns of ``nodes``.
        A node for which ``sends`` is false sends only along its self-loop.
        """
        replicas = values.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
        )
        replicas = replicas.drop("out_edges").hint("shuffle_hash")
        messages = self._links.join(replicas, ["id", "shard"]).withColumn(
            "own", F.isnull("share")
        )
        if sends is not None:
            messages = messages.where(F.col("own") | sends)
        by_receiver = messages.groupBy(F.col("to").alias("id"))
        return by_receiver.agg(F.max("out_edges").alias("out_edges"), *aggregates)

    def named(self, values: DataFrame, value: Column | str) -> DataFrame:
        return self.nodes.join(values, "id").select("node", value)

    def close(self) -> None:
        self._links.unpersist()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node``, weighting edges by ``weight``.

    Dangling nodes teleport uniformly to all nodes. Ranks are scaled so that every node receives
    a teleport mass of 1, which lets several steps run as one job. Iteration stops when the
    largest relative change in rank in one step is at most ``tolerance``.
    """
    rank = F.col("rank")
    teleport_mass = F.sum(
        F.when(F.col("out_edges") == 0, rank).otherwise((1 - damping) * rank)
    )
    updates = [
        (1 + damping * total(rank * F.col("share"))).alias("rank"),
        F.max(F.when(F.col("own"), rank)).alias("before"),
    ]
    with closing(_Graph(materialize(edges), shard_size)) as graph:
        ranks = graph.nodes.select(
            "id", "out_edges", F.lit(1 / (1 - damping)).alias("rank")
        )
        while True:
            for _ in range(STEPS_PER_PASS):
                ranks = graph.step(ranks, *updates)
            ranks = materialize(ranks)
            max_change, scale_factor, total_rank = ranks.agg(
                F.max(F.abs(1 - F.col("before") / rank)),
                F.count("*") / teleport_mass,
                F.sum(rank),
            ).first()
            if max_change is None or max_change <= tolerance:
                return graph.named(ranks, (rank / total_rank).alias("rank"))
            # Renormalizing the teleport mass removes the slowest-decaying error component.
            ranks = ranks.withColumn("rank", rank * scale_factor)


def shortest_path_lengths(
    edges: DataFrame, origins: DataFrame, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Compute the minimum hop count, ``distance``, from any origin to each reachable ``node``."""
    edges = edges.where(all_not_null("source", "target")).withColumn("weight", F.lit(1))
    origins = origins.select("node", F.lit(0).alias("distance")).distinct()
    distance = F.col("distance")
    updates = [
        F.min(F.when(F.col("own"), distance).otherwise(distance + 1)).alias("distance"),
        (~F.bool_or("own")).alias("just_reached"),
    ]
    with closing(_Graph(edges, shard_size)) as graph:
        visited = graph.nodes.join(origins, "node").withColumn(
            "just_reached", F.lit(True)
        )
        has_frontier = True
        while has_frontier:
            for _ in range(STEPS_PER_PASS):
                visited = graph.step(visited, *updates, sends=F.col("just_reached"))
            visited = materialize(visited)
            has_frontier = visited.where("just_reached").count() > 0
        return origins.unionByName(graph.named(visited.where(distance > 0), distance))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its connected ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows and chain lengths halve in each
    pass, until every component is a star rooted at its minimum node. Self-loops are ignored.
    """
    # Invariant: every edge points from the larger node to the smaller one.
    edge_cols = ("source", "target")
    edges = edges.where(F.col("source") != F.col("target"))
    edges = materialize(
        edges.select(F.greatest(*edge_cols), F.least(*edge_cols))
        .toDF(*edge_cols)
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = _explode_endpoints(edges, "target").select(
        "node", F.col("target").alias("component")
    )
    return members.distinct()


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("source").alias(name)).agg(
        F.min("target").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = join_lookup(edges, _min_neighbours(edges, "target"), "target")
    return joined.select("source", F.coalesce("least", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source = F.col("source")
    target = F.col("target")
    min_neighbour = F.col("least")
    joined = join_lookup(edges, _min_neighbours(edges, "source"), "source")
    new_source = F.when(target == min_neighbour, source).otherwise(target)
    return joined.select(
        new_source.alias("source"), min_neighbour.alias("target")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    is_invalid = F.bool_or("outgoing") & (F.count("*") > 1)
    return (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(is_invalid.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )
