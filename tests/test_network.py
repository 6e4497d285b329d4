"""Test graph algorithms on long paths, high-degree nodes and disconnected components."""

import random

import numpy as np
import pytest

from silverreel.operators.graph import (
    ConvergenceError,
    connected_components,
    distances_from_hub,
    pagerank,
    propagate_labels,
)
from silverreel.plans.network.people import crew_communities
from silverreel.workspace import create_local_df
from tests.catalogue import credit, with_ids, write_catalogue
from tests.comparing import assert_same_rows


def make_groups_df(spark, groups):
    return create_local_df(
        spark, list(enumerate(groups)), "group bigint, nodes array<int>"
    )


def test_connected_components_on_long_path_star_and_isolated_groups(spark):
    path_nodes = random.Random(1).sample(range(1, 400), 300)
    star_edges = [[5000, leaf] for leaf in range(1000, 3500)]
    groups = [
        *map(list, zip(path_nodes, path_nodes[1:])),
        *star_edges,
        [-7],
        [9000, 9001, 9002],
        [],
    ]
    components = [path_nodes, [5000, *range(1000, 3500)], [-7], [9000, 9001, 9002]]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert_same_rows(connected_components(make_groups_df(spark, groups)), expected)


def test_distances_from_hub_on_long_path(spark):
    groups = [
        *([i, i + 1] for i in range(35)),
        *([0, leaf] for leaf in range(100, 1300)),
        [-1, -2],
    ]
    expected = {
        **{i: i for i in range(36)},
        **dict.fromkeys(range(100, 1300), 1),
        -1: None,
        -2: None,
    }
    assert_same_rows(
        distances_from_hub(make_groups_df(spark, groups)),
        [(node, 0, distance) for node, distance in expected.items()],
    )


def test_distances_from_explicit_source_use_shortest_path(spark):
    cycle_df = make_groups_df(spark, [[1, 2], [2, 3], [3, 4], [4, 5], [5, 1]])
    assert_same_rows(
        distances_from_hub(cycle_df, 5).drop("source"),
        [(5, 0), (1, 1), (4, 1), (2, 2), (3, 2)],
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(2)
    groups = [[0, *rng.sample(range(1, 200), rng.randrange(3))] for _ in range(1200)]
    groups += [[i, i + 1] for i in range(199, 230)] + [
        [231],
        list(range(232, 260)),
        [259, 260],
    ]
    incidence = np.zeros((261, len(groups)))
    for group_id, nodes in enumerate(groups):
        incidence[nodes, group_id] = 1
    incidence = incidence[node_mask := incidence.any(axis=1)]
    transition = (incidence / incidence.sum(axis=0)) @ (
        incidence.T / incidence.sum(axis=1)
    )
    exact = np.linalg.solve(
        np.eye(len(incidence)) - 0.85 * transition, np.full(len(incidence), 0.15)
    )

    actual = sorted(pagerank(make_groups_df(spark, groups)).collect())
    assert [row[:2] for row in actual] == list(
        zip(np.flatnonzero(node_mask), incidence.sum(axis=1))
    )
    assert [row.score for row in actual] == pytest.approx(exact, rel=0.01)
    assert np.mean([row.score for row in actual]) == pytest.approx(1)


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        pagerank(
            make_groups_df(spark, [[0, 1], [1, 2], [2, 3, 4]]),
            tolerance=1e-9,
            max_steps=4,
        )


def test_communities_are_separated_despite_shared_crew(spark, tmp_path):
    communities = [{*range(start, start + 7)} for start in (100, 200, 300)]
    credit_rows = []
    for community_index, community in enumerate(communities):
        first_director, second_director, *core_crew = sorted(community)
        for film_index, director in enumerate(
            [first_director] * 3 + [second_director] * 2
        ):
            guest = min(communities[community_index - 1]) + 2 + film_index
            shared_member = 1
            crew = with_ids(director, job="Director") + with_ids(
                *core_crew, guest, shared_member, 1000 + len(credit_rows)
            )
            credit_rows.append(credit(len(credit_rows), len(credit_rows), crew=crew))
    catalogue = write_catalogue(
        tmp_path, credits=[*credit_rows, credit(None, 99), credit(99, 100)]
    )
    people = crew_communities(spark, catalogue).collect()

    actual = {
        row.troupe_id: {
            other.person_id for other in people if other.troupe_id == row.troupe_id
        }
        for row in people
    }
    assert (
        sorted((members - {1} for members in actual.values()), key=min) == communities
    )
    assert all(row.troupe_size == len(actual[row.troupe_id]) for row in people)
    assert {row.person_id for row in people if row.leads} == {
        100,
        101,
        200,
        201,
        300,
        301,
    }
    assert min(people, key=lambda row: row.attachment).person_id == 1


def test_label_propagation_converges_on_long_path(spark):
    edges = [
        (director, 100 + director + offset, 2)
        for director in range(26)
        for offset in (0, 1)
    ]
    labels_df = propagate_labels(
        create_local_df(spark, edges, "left int, right int, weight long")
    )
    assert_same_rows(labels_df.groupBy("label").count(), [(0, 26 + 27)])
