"""Graph algorithms against plain-Python brute force on the real edge table."""

import itertools

import pytest
from pyspark.sql import functions as F
from review_analytics.operators import graph_algorithms as ga
from review_analytics.sources.tables import load_friendships

from .fixtures import tables
from .reference import components, pagerank


@pytest.fixture(scope="module")
def edges(spark, sf001):
    f = load_friendships(spark, sf001)
    raw = [(r.src_user_id, r.dst_user_id) for r in f.collect()]
    return f, raw


def _simple(raw):
    return {tuple(sorted((a, b))) for a, b in raw if a is not None and b is not None and a != b}


def _nodes(raw):
    return sorted({x for pair in raw for x in pair if x is not None})


def test_triangles_match_brute_force(edges):
    f, raw = edges
    und = _simple(raw)
    adj = {}
    for a, b in und:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    want = {}
    for a, b in und:
        for c in adj[a] & adj[b]:
            if b < c:
                for v in (a, b, c):
                    want[v] = want.get(v, 0) + 1
    # every triangle (a<b<c) is seen once from edge (a,b) with c > b
    got = {r.user_id: r.n_triangles for r in ga.triangle_count(f).collect()}
    assert got == want
    assert sum(got.values()) % 3 == 0


def test_triangles_on_a_clique(spark):
    four = [(a, b) for a, b in itertools.combinations("pqrs", 2)] + [("p", "q"), ("q", "p"), ("s", "s")]
    df = spark.createDataFrame(four, "src_user_id string, dst_user_id string")
    assert {r.user_id: r.n_triangles for r in ga.triangle_count(df).collect()} == {
        "p": 3, "q": 3, "r": 3, "s": 3}


def test_components_match_union_find(edges):
    f, raw = edges
    nodes = _nodes(raw)
    want = components(sorted(_simple(raw)), nodes)
    got = {r.user_id: (r.component, r.component_size) for r in ga.connected_components(f).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[c] for c, size in got.values())


def test_components_of_a_chain_and_self_loops(spark):
    chain = [(str(i), str(i + 1)) for i in range(9, 0, -1)] + [("x", "x"), ("y", None)]
    df = spark.createDataFrame(chain, "src_user_id string, dst_user_id string")
    got = {r.user_id: (r.component, r.component_size) for r in ga.connected_components(df).collect()}
    assert got["9"] == ("1", 10) and got["x"] == ("x", 1) and got["y"] == ("y", 1)


def test_components_of_a_long_path_with_falling_ids(spark):
    path = [(f"{i:04d}", f"{i + 1:04d}") for i in range(399, 0, -1)]
    df = spark.createDataFrame(path, "src_user_id string, dst_user_id string")
    got = {(r.component, r.component_size) for r in ga.connected_components(df).collect()}
    assert got == {("0001", 400)}


def test_pagerank_matches_power_iteration(spark):
    _, _, f = tables(spark)
    raw = [(r.src_user_id, r.dst_user_id) for r in f.collect()]
    simple = sorted({(a, b) for a, b in raw if a and b and a != b})
    want = pagerank(simple, _nodes(raw))
    got = {r.user_id: r.pagerank for r in ga.user_pagerank(f).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_label_propagation_labels_every_node(spark, edges):
    f, raw = edges
    out = ga.label_propagation_communities(f)
    assert out.count() == len(_nodes(raw))
    assert out.where(F.col("community").isNull()).count() == 0


def test_label_propagation_separates_two_cliques_joined_by_one_edge(spark):
    left = [(a, b) for a, b in itertools.combinations(["a1", "a2", "a3", "a4", "a5"], 2)]
    right = [(a, b) for a, b in itertools.combinations(["b1", "b2", "b3", "b4", "b5"], 2)]
    df = spark.createDataFrame(left + right + [("a1", "b1")], "src_user_id string, dst_user_id string")
    got = {r.user_id: r.community for r in ga.label_propagation_communities(df).collect()}
    assert len({got[f"a{i}"] for i in range(1, 6)}) == 1
    assert len({got[f"b{i}"] for i in range(1, 6)}) == 1
    assert got["a2"] != got["b2"]


def test_label_propagation_ends_where_no_user_prefers_another_label(edges):
    f, raw = edges
    label = {r.user_id: r.community for r in ga.label_propagation_communities(f).collect()}
    friends = {}
    for a, b in _simple(raw):
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    for user, near in friends.items():
        votes = {label[user]: 0}
        for other in near:
            votes[label[other]] = votes.get(label[other], 0) + max(1, (1 << 32) // len(friends[other]))
        assert votes[label[user]] == max(votes.values())


def test_rounds_do_not_shuffle_the_edges_again(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = ga._stay_with(spark.range(1000).select((F.col("id") % 70).alias("src"), F.col("id").alias("dst")), "src")
    try:
        edges.count()
        state = spark.range(1000).groupBy((F.col("id") % 70).alias("src")).agg(F.count(F.lit(1)).alias("x"))
        joined = edges.join(state, "src")
        assert joined.agg(F.sum("x")).first()[0] == sum((1000 - i + 69) // 70 for i in range(70) for _ in range(i, 1000, 70))
        above_edges, *below = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")
        assert below and "Exchange" not in above_edges
    finally:
        edges.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_label_rounds_shuffle_no_names(spark, edges, monkeypatch):
    written = []
    monkeypatch.setattr(ga, "checkpointed", lambda df, keep=ga.checkpointed: written.append(df) or keep(df))
    ga.label_propagation_communities(edges[0])
    rounds = [df for df in written if "label" in df.columns or "to" in df.columns]
    assert rounds and all(kind != "string" for df in rounds for _, kind in df.dtypes)
