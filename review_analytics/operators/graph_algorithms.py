"""Iterative and structural algorithms on the friendship graph.

Iterative algorithms keep their state as a DataFrame with one row per node.
Each round is a join with the edge list plus a keyed aggregation, and the
state is checkpointed to the shared checkpoint folder after every round, so
the lineage (and the recomputation after a lost executor) stays one round
long.  Convergence is tested with one small aggregate per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import checkpointed, with_group_size
from .graph import directed_edges, graph_nodes, undirected_edges


def _both_ways(undirected: DataFrame) -> DataFrame:
    """Adjacency rows (src, dst) in both directions of each undirected edge."""
    return (undirected.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(undirected.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def triangle_count(friendships: DataFrame) -> DataFrame:
    """Triangles per node in the undirected simple graph.

    Edges are oriented from the endpoint with the smaller (degree, id) to the
    larger, so each node only pairs up its higher-ranked neighbours.  A node
    has at most sqrt(2m) such neighbours (m undirected edges), which bounds
    the wedges any one node emits no matter how many friends it has; each
    triangle is found exactly once, at its lowest-ranked corner, by probing
    the closing edge with an equi-join on the (a, b) pair.
    """
    edges = undirected_edges(friendships)
    adjacency = _both_ways(edges)
    degree = adjacency.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    ranked = (edges
              .join(degree.select(F.col("node").alias("a"), F.col("deg").alias("da")), "a")
              .join(degree.select(F.col("node").alias("b"), F.col("deg").alias("db")), "b"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"))
    wedges = (oriented.join(oriented.select("x", F.col("y").alias("z")), "x")
              .where(F.col("y") < F.col("z")))
    closing = edges.select(F.col("a").alias("y"), F.col("b").alias("z"))
    triangles = wedges.join(closing, ["y", "z"], "left_semi")
    corners = triangles.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
    return corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_triangles"))


TRIANGLE_COUNT_SQL = """
WITH e AS (SELECT DISTINCT least(src_user_id, dst_user_id) AS a, greatest(src_user_id, dst_user_id) AS b
           FROM friendships WHERE src_user_id IS NOT NULL AND dst_user_id IS NOT NULL
             AND src_user_id <> dst_user_id),
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
      JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b)
SELECT user_id, count(*) AS n_triangles
FROM (SELECT x AS user_id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
GROUP BY user_id
"""


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each end of the undirected edges (a, b), the smallest node it is connected to.

    Alternates two steps until no edge changes.  Large-star: every node links its larger
    neighbours to the smallest node it knows.  Small-star: every node links its smaller neighbours,
    and itself, to the smallest of them.  Both keep what is connected connected, and every
    component ends as a star around its smallest node after a number of rounds that grows with the
    logarithm of its size, long chains included.  A node's smallest neighbour is a combined
    minimum and the rest are joins, so a node with very many neighbours is never one group.

    Returns (node, root) for every node of an edge between different nodes.
    """
    links = checkpointed(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())

    def state(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        both = links.select(F.col("node").alias("src"), F.col("root").alias("dst")).unionByName(
            links.select(F.col("root").alias("src"), F.col("node").alias("dst")))
        lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
        large = (both.where(F.col("dst") > F.col("src")).join(lowest, "src")
                 .select(F.col("dst").alias("node"), "root").distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node").where(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        links = checkpointed(small.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct())
        now = state(links)
        if now == before:
            break
        before = now
    return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())


def connected_components(friendships: DataFrame) -> DataFrame:
    """Weakly connected components, each node labelled by the smallest id in its component.

    Runs until the components are complete, however long their chains are
    (see :func:`smallest_reachable`).  Component sizes are joined back in
    slices, so a giant component is never gathered into one task.
    """
    found = smallest_reachable(undirected_edges(friendships))
    labels = (graph_nodes(friendships).withColumnRenamed("user_id", "node").join(found, "node", "left")
              .select("node", F.coalesce("root", "node").alias("label")))
    return with_group_size(labels, "label", "node", "component_size").select(
        F.col("node").alias("user_id"), F.col("label").alias("component"), "component_size")


CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT src_user_id AS s, dst_user_id AS d FROM friendships
  WHERE src_user_id IS NOT NULL AND dst_user_id IS NOT NULL AND src_user_id <> dst_user_id
  UNION SELECT dst_user_id, src_user_id FROM friendships
  WHERE src_user_id IS NOT NULL AND dst_user_id IS NOT NULL AND src_user_id <> dst_user_id),
n AS (SELECT src_user_id AS v FROM friendships WHERE src_user_id IS NOT NULL
      UNION SELECT dst_user_id FROM friendships WHERE dst_user_id IS NOT NULL),
r(v, c) USING KEY (v) AS (
  SELECT v, v FROM n
  UNION
  SELECT e.d, min(r.c) FROM r JOIN e ON e.s = r.v
  GROUP BY e.d HAVING min(r.c) < (SELECT min(c) FROM recurring.r x WHERE x.v = e.d)),
l AS (SELECT v AS user_id, c AS component FROM r)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM l
"""


def _stay_with(edges: DataFrame, key: str) -> DataFrame:
    """``edges`` cached in the partitions of ``key``, so that rounds that join on it don't shuffle them again."""
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(n, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)


def user_pagerank(friendships: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
                  rounds_per_check: int = 5) -> DataFrame:
    """PageRank over distinct directed edges between different users.

    The fixed point of rank = (1 - d)/N + d * (M rank + D/N), with D the rank
    held by nodes without out-edges, is a scalar multiple of the solution of
    x = 1 + d * M x, because both the teleport and the dangling terms are
    uniform.  So the rounds iterate x (no global sum per round) and the ranks
    are x divided by its total at the end.

    Only users with out-edges pass rank on, so the rounds run on the core:
    the edges whose destination also has out-edges.  Every other user's x is
    one step from the converged core, taken once at the end over all edges.

    Each round is one join with the weighted edges and one keyed sum; a
    zero-weight edge from every source to itself carries its previous x into
    the same aggregation, so the change of the round comes out of it without
    another join.  Users are numbered, and the edges stay in the partitions of
    their sources, where a round also leaves its state: only the sums, two
    numbers a row, are shuffled.  Rounds
    run in groups of ``rounds_per_check`` between checkpoints.  The slowest
    error components of this iteration shrink by a factor of exactly -d or d
    per round (groups of users who only link among themselves), so after
    every second group the last two changes are extrapolated away:
    x + (delta_prev + delta) * d**2 / (1 - d**2).  That roughly halves the
    rounds; it only moves the starting point of the next round, so the fixed
    point is unchanged.  Iteration stops when no node's change in a round
    exceeds ``tolerance`` of its value.
    """
    nodes = checkpointed(graph_nodes(friendships).withColumn("node", F.monotonically_increasing_id()))
    number = lambda user, name: nodes.select(F.col("user_id").alias(user), F.col("node").alias(name))
    edges = checkpointed(directed_edges(friendships).where(F.col("src_user_id") != F.col("dst_user_id"))
                         .join(number("src_user_id", "src"), "src_user_id")
                         .join(number("dst_user_id", "dst"), "dst_user_id").select("src", "dst"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    # Every source also gets a zero-weight edge to itself that carries its own
    # previous x and change into the round's aggregation, so a round reads the
    # state once.
    self_edges = out_deg.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("w"),
                                F.lit(True).alias("own"))
    weighted = (edges.join(out_deg, "src")
                .select("src", "dst", (F.lit(damping) / F.col("outdeg")).alias("w"),
                        F.lit(False).alias("own")))
    all_edges = checkpointed(weighted.unionByName(self_edges))
    core_edges = _stay_with(weighted.join(out_deg.select(F.col("src").alias("dst")), "dst", "left_semi")
                            .unionByName(self_edges), "src")

    def step(state: DataFrame, over: DataFrame) -> DataFrame:
        """One round: x' = 1 + sum of w * x over in-edges; delta = x' - x; keeps the last delta."""
        parts = over.join(state.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("w") * F.col("x")).alias("part"),
            F.when(F.col("own"), F.col("x")).alias("before"),
            F.when(F.col("own"), F.col("delta")).alias("last"))
        summed = parts.groupBy("node").agg(
            (F.lit(1.0) + F.sum("part")).alias("x"),
            F.max("before").alias("before"), F.max("last").alias("last"))
        return summed.select(
            "node", "x", (F.col("x") - F.coalesce("before", F.lit(1.0))).alias("delta"),
            F.coalesce("last", F.lit(0.0)).alias("delta_prev"))

    # Sources start at x = 1, the value of every node with no in-edges.
    state = checkpointed(out_deg.select(F.col("src").alias("node"), F.lit(1.0).alias("x"),
                                       F.lit(0.0).alias("delta"), F.lit(0.0).alias("delta_prev")))
    shrink = damping * damping / (1.0 - damping * damping)
    groups = 0
    while True:
        for _ in range(rounds_per_check):
            state = step(state, core_edges)
        state = checkpointed(state)
        groups += 1
        worst = state.agg(F.max(F.abs(F.col("delta")) / F.col("x"))).first()[0]
        if worst is None or worst <= tolerance:
            break
        if groups % 2 == 0:
            state = state.select(
                "node", (F.col("x") + (F.col("delta_prev") + F.col("delta")) * F.lit(shrink)).alias("x"),
                F.lit(0.0).alias("delta"), F.lit(0.0).alias("delta_prev"))
    core_edges.unpersist()
    settled = step(state, all_edges).select("node", "x")
    x_all = (nodes.join(settled, "node", "left")
             .select("user_id", F.coalesce("x", F.lit(1.0)).alias("x")))
    total = x_all.agg(F.sum("x"))
    return x_all.select("user_id", (F.col("x") / total.scalar()).alias("pagerank"))


def label_propagation_communities(friendships: DataFrame) -> DataFrame:
    """Communities by label propagation on the undirected simple graph.

    Every node starts with its own id and moves to the label with the largest
    vote among its neighbours, where a neighbour's vote weighs 1 / its degree,
    so a hub befriending thousands of users does not pull all of them into one
    label.  A node moves only for a strictly larger vote; other ties go to the
    smallest label.  Nodes without neighbours keep their id.

    Of two neighbours that both want to move in a round only one does, the one
    with the higher hash for that round.  So every move raises the total
    weight of the edges inside communities (votes are whole numbers, so it
    rises exactly), no labelling comes back, and the rounds end by themselves
    when no node wants to move.

    Votes are a keyed sum over (node, label) pairs, combined inside the map
    tasks, so a hub's neighbourhood costs one row per task.  Users are numbered
    in the order of their ids, and the edges stay in the partitions of the voters.
    """
    nodes = checkpointed(graph_nodes(friendships).orderBy("user_id").withColumn("node", F.monotonically_increasing_id()))
    number = lambda end: nodes.select(F.col("user_id").alias(end), F.col("node").alias(f"n_{end}"))
    adjacency = _both_ways(undirected_edges(friendships).join(number("a"), "a").join(number("b"), "b")
                           .select(F.col("n_a").alias("a"), F.col("n_b").alias("b")))
    degree = adjacency.groupBy("src").agg(
        F.greatest(F.lit(1), F.floor((1 << 32) / F.count(F.lit(1)))).cast("long").alias("vote"))
    weighted = _stay_with(adjacency.join(degree, "src"), "src")
    names = _stay_with(nodes, "node")
    labels = nodes.select("node", F.col("node").alias("label"))
    turn = 0
    while True:
        # Every node also casts an empty vote for its own label, so that label is among the choices.
        from_neighbours = (weighted.join(labels.withColumnRenamed("node", "src"), "src")
                           .select(F.col("dst").alias("node"), "label", "vote", F.lit(False).alias("own")))
        own = labels.select("node", "label", F.lit(0).cast("long").alias("vote"), F.lit(True).alias("own"))
        votes = from_neighbours.unionByName(own).groupBy("node", "label").agg(
            F.sum("vote").alias("w"), F.max("own").alias("own"))
        choice = F.struct((-F.col("w")).alias("least"), (~F.col("own")).alias("moves"), "label")
        wishes = checkpointed(votes.groupBy("node").agg(F.min(choice).alias("c")).where("c.moves").join(names, "node").select(
            "node", F.col("c.label").alias("to"), F.struct(F.xxhash64("user_id", F.lit(turn)), "node").alias("priority")))
        if not wishes.take(1):
            break
        rivals = (weighted.join(wishes.select(F.col("node").alias("src"), "priority"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.max("priority").alias("rival")))
        moves = (wishes.join(rivals, "node", "left")
                 .where(F.col("rival").isNull() | (F.col("priority") > F.col("rival"))).select("node", "to"))
        labels = checkpointed(labels.join(moves, "node", "left").select("node", F.coalesce("to", "label").alias("label")))
        turn += 1
    weighted.unpersist()
    names.unpersist()
    return (with_group_size(labels, "label", "node", "community_size").join(nodes, "node")
            .join(nodes.select(F.col("node").alias("label"), F.col("user_id").alias("community")), "label")
            .select("user_id", "community", "community_size"))
