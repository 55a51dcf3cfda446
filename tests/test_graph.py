"""Check components and hop counts against brute force, including graphs too large for one task."""

import random
from collections import defaultdict

import pytest

from milkrun.analytics import networks
from milkrun.operators.graph import EDGES_PER_TASK, connected_components, hop_counts
from milkrun.schemas import LOTS, PICKUPS
from milkrun.sources.warehouse import summary_table
from tests.rows import lot, pickup, collect_sorted_tuples


def brute_force_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {members for members in components if members & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def brute_force_hops(edges, sources) -> list[tuple]:
    hops, hubs, depth = {}, set(sources), 1
    while frontier := {(s, m) for s, m, h in edges if (s, h) in hubs} - hops.keys():
        hops.update(dict.fromkeys(frontier, depth))
        hubs, depth = {(s, h) for s, m, h in edges if (s, m) in frontier}, depth + 1
    return sorted((*member, count) for member, count in hops.items())


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 5])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(2**62, 2**62 + 1000), 400)
    edges = list(zip(chain, chain[1:]))
    edges += [(-1, -leaf) for leaf in range(1, 100)] + [(999, 999)]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(80)]
    rng.shuffle(edges)

    labels_df = connected_components(
        summary_table(spark, edges, "a long, b long"), edges_per_task
    )

    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(labels_df):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        edges
    )


def test_hop_counts_per_scope(spark):
    rng = random.Random(5)
    edges = {
        (scope, rng.randrange(50), rng.randrange(30))
        for scope in "abc"
        for _ in range(110)
    }
    edges |= {("chain", n, hub) for n in range(32) for hub in (n, n + 1)}
    sources = [("a", 1), ("a", 2), ("b", 3), ("b", 3), ("chain", 0), ("no links", 1)]

    hops_df = hop_counts(
        summary_table(spark, edges, "scope string, member long, hub long"),
        summary_table(spark, sources, "scope string, hub long"),
    )

    assert collect_sorted_tuples(hops_df) == brute_force_hops(edges, sources)


def test_co_rejected_pairs_avoids_pair_explosion_on_skewed_truck_day(spark, table):
    skewed_pickups_df = spark.range(1, 100_001).selectExpr(
        "'id' AS id_coleta",
        "id AS id_cooperado",
        "1L AS id_veiculo",
        "TIMESTAMP_NTZ '2025-01-01 06:00' AS data_hora_coleta",
    )
    repeat_pair_df = table(
        PICKUPS, [pickup(farm=producer_id, truck=2) for producer_id in (7, 8)]
    ).select(skewed_pickups_df.columns)
    lots_df = table(
        LOTS, [lot(truck=vehicle_id, status="Rejeitado") for vehicle_id in (1, 2)]
    )

    assert collect_sorted_tuples(
        networks.co_rejected_pairs(skewed_pickups_df.union(repeat_pair_df), lots_df)
    ) == [(7, 8, 2, 2, 0, 0)]
