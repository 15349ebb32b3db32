"""Tests for connected components against a pure Python reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from caretrail.operators.components import EDGES_PER_CHUNK, connected_components
from caretrail.operators.identities import link_identities
from tests.support import assert_rows, table


def compute_expected_components(edges):
    components = []
    for edge in (
        set(edge) for edge in edges if None not in edge and edge[0] != edge[1]
    ):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(component) for component in components}


@pytest.mark.parametrize("edges_per_chunk", [20, EDGES_PER_CHUNK])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, edges_per_chunk
):
    rng = random.Random(3)
    chain = [(f"c{step:03d}", f"c{step + 1:03d}") for step in range(400)]
    star = [("hub", f"s{spoke}") for spoke in range(200)]
    random_edges = [
        (f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(170)
    ]
    edges = [
        *chain,
        *star,
        *random_edges,
        ("", "é"),
        ("é", ""),
        ("alone", "alone"),
        ("x", None),
    ]

    members = defaultdict(list)
    for node, label in connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_per_chunk
    ).collect():
        members[label].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, compute_expected_components(edges))
    )


def test_identities_link_transitively_via_npis_and_devices_but_not_unknown_visitors(
    shuffling_spark,
):
    npis = {"A": 1, "B": 1, "C": 2, "D": None, "E": 7, "F": None}
    devices = [
        ("B", "x"),
        ("C", "x"),
        ("C", "y"),
        ("stranger", "y"),
        ("stranger", "z"),
        ("D", "z"),
        ("F", "7"),
    ]
    visitors = table(
        shuffling_spark,
        "visitors",
        [{"dg_id": dg_id, "npi_number": npi} for dg_id, npi in npis.items()],
    )
    events = table(
        shuffling_spark,
        "web_events",
        [{"dg_id": dg_id, "machine_fingerprint": f} for dg_id, f in devices],
    )
    expected = [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2)]
    expected += [("D", "D", 1, 0), ("E", "E", 1, 1), ("F", "F", 1, 0)]
    assert_rows(link_identities(visitors, events), expected)
