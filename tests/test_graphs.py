"""Test graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    query_with_shared_terms,
    assert_same_rows,
    make_events_df,
    get_executed_plan,
    make_df,
    rows,
)
from viewmart.analytics import navigation
from viewmart.enrichment.views import with_event_time
from viewmart.operators import graphs, joins
from viewmart.plans import analyses
from viewmart.storage.scratch import ScratchTable, materialize

EDGE_SCHEMA = "node STRING, peer STRING"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def broadcasting_passes(monkeypatch):
    """Capture the plans of scratch writes that broadcast, with lookup sizes stubbed to 1 MiB."""
    plans, original_add = [], ScratchTable.add

    def add_spy(table, df):
        if "BroadcastExchange" in (plan := get_executed_plan(df)):
            plans.append(plan)
        return original_add(table, df)

    monkeypatch.setattr(joins, "size_in_bytes", lambda _df: 2**20)
    monkeypatch.setattr(ScratchTable, "add", add_spy)
    return plans


def group_nodes(pairs):
    groups = defaultdict(set)
    for member, group in pairs:
        groups[group].add(member)
    return groups


def reference_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for node, _, weight in edges:
        out_weights[node] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for node, peer, weight in edges:
            contributions[peer] += scores[node] * weight / out_weights[node]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores.items()


def test_connected_components_handles_long_chain_and_hub(spark, either_join):
    chain = [f"c{n}" for n in range(200)]
    random.Random(2).shuffle(chain)
    spokes = [f"s{n}" for n in range(100)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((spoke, "hub") for spoke in spokes),
    ]
    edges += [("a", "b"), ("b", "a"), ("loop", "loop")]
    components = group_nodes(
        rows(graphs.connected_components(make_df(spark, edges, EDGE_SCHEMA)))
    )
    assert sorted(components.values(), key=len) == [
        {"a", "b"},
        {"hub", *spokes},
        set(chain),
    ]
    assert all(label in members for label, members in components.items())


def test_hop_distances_returns_shortest_path_lengths(spark, either_join):
    local_edges = [
        (f"n{n}", f"n{n + step}") for n in range(1, 19) for step in (-1, 0, 1, 2)
    ]
    edges = [("n0", "n1"), *local_edges, ("island", "n3"), ("island", "cove")]
    sources = make_df(spark, [("n0",), ("n0",), ("alone",)], "node STRING")
    distances = dict(
        rows(graphs.hop_distances(make_df(spark, edges, EDGE_SCHEMA), sources))
    )
    assert distances == {
        "n0": 0,
        "alone": 0,
        **{f"n{n}": 1 + n // 2 for n in range(1, 21)},
    }


def test_hop_distances_runs_few_jobs_on_long_chain(spark):
    forward = [(f"n{n}", f"n{n + 1}") for n in range(1_000)]
    edges = [
        *forward,
        *((b, a) for a, b in forward[:500]),
        *((a, "home") for a, _ in forward),
    ]
    edges += [
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("ring3", "n700"),
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "chain")
    distances = graphs.hop_distances(
        make_df(spark, edges, EDGE_SCHEMA), make_df(spark, [("n0",)], "node STRING")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert dict(rows(distances)) == {"home": 1, **{f"n{n}": n for n in range(1_001)}}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 100


def test_shortest_path_can_cross_more_branch_nodes(spark):
    rng = random.Random(4)
    edges = [(f"n{n}", f"n{n + 1}") for n in range(120)]
    edges += [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(12)]
    expected, frontier = {}, {"n0"}
    for hops in range(121):
        expected |= dict.fromkeys(frontier, hops)
        frontier = {peer for node, peer in edges if node in frontier} - expected.keys()
    distances = graphs.hop_distances(
        make_df(spark, edges, EDGE_SCHEMA), make_df(spark, [("n0",)], "node STRING")
    )
    assert dict(rows(distances)) == expected


def test_community_detection_stops_when_modularity_converges(spark, monkeypatch):
    gains = []
    original_raise_modularity = graphs._raise_modularity

    def raise_modularity_spy(edges, tolerance):
        level, gain = original_raise_modularity(edges, tolerance)
        gains.append(gain)
        return level, gain

    monkeypatch.setattr(graphs, "_raise_modularity", raise_modularity_spy)
    edges = [
        (f"{prefix}{n}", f"{prefix}{(n + 1) % 3}", 1)
        for prefix in "ab"
        for n in range(3)
    ]
    communities = graphs.detect_communities(
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight INT")
    )
    assert set(rows(communities, "community", "size")) == {("a0", 3), ("b0", 3)}
    # Modularity rises from -1/6 for six singleton communities to 1/2 for the two triangles.
    assert sum(gains) == pytest.approx(2 / 3) and gains[-1] == 0


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "a", 2), ("b", "sink", 1)],
        [("a", "b", 1), ("b", "sink", 1)],
    ],
    ids=["cycle", "dead end"],
)
def test_page_rank_handles_dangling_nodes(spark, edges, no_broadcast):
    result = graphs.page_rank(
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight INT"), iterations=6
    )
    assert_same_rows(rows(result), reference_page_rank(edges, 6))


def test_product_rank_matches_reference_on_edge_case_data(spark, odd_dir):
    expected = reference_page_rank(
        query_with_shared_terms(odd_dir, "FROM product_moves"), 20
    )
    assert_same_rows(rows(analyses.product_rank(spark, odd_dir)), expected)


def test_detects_planted_communities_despite_hub(spark, no_broadcast):
    rng = random.Random(3)
    communities = [[f"f{community}-{n}" for n in range(10)] for community in range(6)]
    edges = [
        (*rng.sample(community, 2), 1) for community in communities for _ in range(80)
    ]
    edges += [(node, "hub", 2) for community in communities for node in community]
    edges += [
        (a[0], b[0], 1) for a, b in zip(communities, communities[1:], strict=False)
    ]
    result = graphs.detect_communities(
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight INT")
    )
    actual = group_nodes(rows(result, "node", "community")).values()
    assert (
        sorted(sorted(group - {"hub"}) for group in actual if group != {"hub"})
        == communities
    )


def test_product_communities_do_not_broadcast_product_tables(
    spark, broadcasting_passes
):
    events = [
        {
            "device_id": path,
            "product_id": product,
            "local_time": f"2024-05-28 12:00:0{second}",
        }
        for path in ("abca", "xyzx", "m")
        for second, product in enumerate(path)
    ]
    result = materialize(
        navigation.detect_product_communities(
            with_event_time(make_events_df(spark, events))
        )
    )
    communities = ["abc", "m", "xyz"]
    assert rows(result) == [
        (p, members[0], len(members)) for members in communities for p in members
    ]
    assert len(broadcasting_passes) == 0


def test_page_rank_hops_and_components_do_not_broadcast_node_tables(
    spark, broadcasting_passes
):
    edges = [("a", "b", 1), ("b", "c", 2), ("c", "d", 1), ("x", "y", 1)]
    weighted = make_df(spark, edges, f"{EDGE_SCHEMA}, weight INT")
    unweighted = weighted.drop("weight")
    sources = make_df(spark, [("a",)], "node STRING")
    scores = materialize(graphs.page_rank(weighted, iterations=2))
    hops = materialize(graphs.hop_distances(unweighted, sources))
    components = group_nodes(rows(materialize(graphs.connected_components(unweighted))))
    assert_same_rows(rows(scores), reference_page_rank(edges, 2))
    assert dict(rows(hops)) == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert sorted(components.values(), key=len) == [set("xy"), set("abcd")]
    assert len(broadcasting_passes) == 0


def test_product_communities_have_high_modularity(spark, shop_dir):
    result = rows(analyses.product_communities(spark, shop_dir))
    viewed_products = set(
        query_with_shared_terms(shop_dir, "SELECT product_id FROM archived_views")
    ) - {(None,)}
    assert [row[:1] for row in result] == sorted(viewed_products)
    community_by_product = {product: community for product, community, _ in result}
    groups = group_nodes(community_by_product.items())
    assert all(
        label == min(groups[label]) and size == len(groups[label])
        for _, label, size in result
    )

    internal_weight, volumes = 0, Counter()
    for source, target, weight in query_with_shared_terms(
        shop_dir, "FROM product_moves"
    ):
        internal_weight += (
            2 * weight * (community_by_product[source] == community_by_product[target])
        )
        volumes[community_by_product[source]] += weight
        volumes[community_by_product[target]] += weight
    total = sum(volumes.values())
    modularity = internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.3
