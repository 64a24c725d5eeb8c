"""Compare spatial joins and connected components with brute-force pairwise results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.config import Box, Selection
from airtally.operators import spatial
from airtally.operators.components import connected_components
from airtally.operators.sites import select_sensor_ids
from tests.builders import make_df, collect_rows, site, sites, collect_values

DEGREES_PER_METRE = 1 / 111_195


def generate_point_cloud(rng, size, lat, lon, spread_metres):
    return [lat, lon] + rng.uniform(
        -1, 1, (size, 2)
    ) * spread_metres * DEGREES_PER_METRE


@pytest.fixture(scope="module")
def places():
    """Coordinates in nested clusters of increasing density, plus points on the antimeridian and around a pole."""
    rng = np.random.default_rng(4)
    polar_coords = np.column_stack(
        [90 - rng.uniform(0, 400 * DEGREES_PER_METRE, 30), rng.uniform(-180, 180, 30)]
    )
    clusters = [
        generate_point_cloud(rng, 200, 35, -120, 9000),
        generate_point_cloud(rng, 150, 35, -120, 700),
        generate_point_cloud(rng, 200, 35, -120, 10),
    ]
    coords = np.vstack(
        [
            *clusters,
            generate_point_cloud(rng, 40, 35.001, -120, 0),
            generate_point_cloud(rng, 40, -17, 180, 300),
            polar_coords,
            [[1.0, 1.0]],
        ]
    )
    coords[:, 1] = (coords[:, 1] + 180) % 360 - 180
    return rng.permutation(coords)


def make_points_df(spark, coords):
    return make_df(
        spark,
        "id bigint, lat double, lon double",
        [(n, *point) for n, point in enumerate(coords.tolist())],
    )


def pairwise_distances_km(coords):
    lat, lon = np.radians(coords).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return (
        2
        * 6371
        * np.arcsin(np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) / 2)
    )


def group_by_label(labelled_members):
    groups = {}
    for member, label in labelled_members:
        groups.setdefault(label, []).append(member)
    return sorted(map(sorted, groups.values()))


def find_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = min_labels
    return group_by_label(enumerate(labels))


def test_pairs_within_distance_match_brute_force(spark, places):
    pairs_df = spatial.find_pairs_within_distance(
        make_points_df(spark, places), "id", 0.3
    )
    expected = np.argwhere(np.triu(pairwise_distances_km(places) <= 0.3, 1))
    assert collect_rows(
        pairs_df.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    ) == list(map(tuple, expected))


def test_nearest_neighbours_match_brute_force(spark, places):
    expected = []
    for point_id, distances in enumerate(pairwise_distances_km(places).round(6)):
        neighbour_ids = [
            other_id
            for other_id in np.argsort(distances, kind="stable")[:4]
            if other_id != point_id and distances[other_id] <= 1.5
        ]
        expected += [
            (point_id, position, other_id)
            for position, other_id in enumerate(neighbour_ids[:3], 1)
        ]
    nearest_df = spatial.find_nearest_neighbours(
        make_points_df(spark, places), "id", 3, 1.5
    )
    assert collect_rows(nearest_df, "id", "position", "neighbour_id") == expected


def test_distance_clustering_matches_brute_force(spark, places):
    clustered_df = spatial.cluster_points_by_distance(
        make_points_df(spark, places), "id", 0.1
    )
    assert group_by_label(collect_rows(clustered_df)) == find_connected_components(
        pairwise_distances_km(places) <= 0.1
    )


def test_distance_clustering_handles_dense_clusters_near_threshold(spark):
    rng = np.random.default_rng(5)
    clusters = [
        generate_point_cloud(
            rng,
            60,
            1 + side * offset_metres * DEGREES_PER_METRE,
            10 + offset_metres,
            10,
        )
        for offset_metres in range(112, 124)
        for side in range(2)
    ]
    coords = np.vstack(clusters)
    expected = find_connected_components(pairwise_distances_km(coords) <= 0.1)
    assert 12 < len(expected) < 24
    assert (
        group_by_label(
            collect_rows(
                spatial.cluster_points_by_distance(
                    make_points_df(spark, coords), "id", 0.1
                )
            )
        )
        == expected
    )


def test_connected_components_handles_long_chain_and_hub_across_partitions(spark):
    chain_edges_df = spark.range(2000).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    hub_edges_df = spark.range(5000, 6000).select(
        F.lit(-1).cast("bigint").alias("a"), F.col("id").alias("b")
    )
    labels_df = connected_components(chain_edges_df.union(hub_edges_df).repartition(8))
    assert group_by_label(collect_rows(labels_df)) == [
        [-1, *range(5000, 6000)],
        list(range(2001)),
    ]


def test_zero_coordinate_is_treated_as_missing_unless_drop_zero_is_disabled(spark):
    corner_site = site(2, 1.0, -1.0, 20, country={"code": "GH"})
    sites_df = sites(spark, site(1, 0.0, 0.5, 10), corner_site, site(3, 1.1, 0.5, 30))
    bbox = Box(south=-1, north=1, west=-1, east=1)
    assert collect_values(
        select_sensor_ids(sites_df, Selection(None, box=bbox)), "sensor_id"
    ) == [20]
    assert collect_values(
        select_sensor_ids(sites_df, Selection("US", box=bbox, drop_zero=False)),
        "sensor_id",
    ) == [10]
