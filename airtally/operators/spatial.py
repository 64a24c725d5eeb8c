"""Spatial joins, implemented as an equi-join on grid cells followed by an exact spatial filter.

Points are rows with ``lat`` and ``lon`` in degrees.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small, lookup_join, salted_join
from airtally.functions.geo import EARTH_RADIUS_KM, to_ecef_km, haversine_km, z_order
from airtally.functions.numbers import round_for_comparison
from airtally.operators.arrivals import union_by_name
from airtally.operators.components import with_component
from airtally.operators.ranking import top_n_per_group, with_global_row_number
from airtally.scratch import checkpoint

TILE_DEGREES = 5

_AXES = ("x", "y", "z")
_CELL_COLUMNS = ["cell_x", "cell_y", "cell_z"]

# Tolerance added to search radii, because distances are rounded to six decimal places.
_MARGIN_KM = 2e-6

# Each grid level divides the cell size by four.
_SEARCH_LEVELS = 10
_REFINEMENT_LEVELS = 16

# Points per window partition of the Z-order curve. Points at a partition boundary just get a wider search radius.
_CURVE_SECTION_SIZE = 4096

# Maximum points sampled per cell for pairwise comparison. Cells with more points may need to be subdivided.
_POINTS_PER_CELL = 16


def join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to every bounding box that contains it (bounds inclusive), adding ``region_code``."""

    def tile_index(degrees: str) -> Column:
        return F.floor(
            F.greatest(F.least(degrees, F.lit(180.0)), F.lit(-180.0)) / TILE_DEGREES
        )

    tiles = boxes.withColumn(
        "_row", F.explode(F.sequence(tile_index("south"), tile_index("north")))
    ).withColumn(
        "_column", F.explode(F.sequence(tile_index("west"), tile_index("east")))
    )
    return (
        points.withColumns({"_row": tile_index("lat"), "_column": tile_index("lon")})
        .join(broadcast_if_small(tiles, row_weight=2), ["_row", "_column"])
        .filter("lat between south and north and lon between west and east")
        .select("region_code", *points.columns)
    )


def explode_to_grid_points(
    points: DataFrame, max_km: float, per_degree: int
) -> DataFrame:
    """Explode each point into one row per lat/lon grid node within ``max_km``, with the distance in ``km``.

    A node's coordinates are ``grid_y`` and ``grid_x`` divided by ``per_degree``. Candidates come from the bounding
    box of the search circle, which wraps at the antimeridian and spans all longitudes near a pole.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    n_grid_columns = 360 * per_degree
    radius_rad = (max_km + _MARGIN_KM) / EARTH_RADIUS_KM
    radius_deg = math.degrees(radius_rad)
    max_lon_delta = F.degrees(F.asin(math.sin(radius_rad) / F.cos(F.radians(lat))))
    half_width = F.when(F.abs(lat) + radius_deg < 90, max_lon_delta).otherwise(180.0)

    min_x = F.floor((lon - half_width) * per_degree)
    x_indices = F.sequence(
        min_x,
        F.least(F.ceil((lon + half_width) * per_degree), min_x + n_grid_columns - 1),
    )
    y_indices = F.sequence(
        F.floor((lat - radius_deg) * per_degree),
        F.ceil((lat + radius_deg) * per_degree),
    )
    grid_y, grid_x = F.col("grid_y"), F.col("grid_x")
    return (
        points.withColumn("grid_y", F.explode(y_indices.cast("array<int>")))
        .filter(F.abs(grid_y) <= 90 * per_degree)
        .withColumn("grid_x", F.explode(x_indices.cast("array<int>")))
        .withColumn(
            "grid_x",
            F.pmod(grid_x + n_grid_columns // 2, n_grid_columns) - n_grid_columns // 2,
        )
        .withColumn(
            "km", haversine_km(lat, lon, grid_y / per_degree, grid_x / per_degree)
        )
        .filter(F.col("km") <= max_km)
    )


def find_pairs_within_distance(
    points: DataFrame, point_id: str, max_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs of points at most ``max_km`` apart that also match on the join keys ``on``.

    Each pair appears once, with its two rows as the structs ``a`` and ``b`` and the lower ID in ``a``.
    """
    cell_size = F.lit(2 * max_km + _MARGIN_KM)
    ecef_points = _with_cartesian_coordinates(
        points.withColumn("_point", F.struct(*points.columns))
    )
    probes = _explode_to_nearby_cells(
        ecef_points, cell_size, F.lit(max_km + _MARGIN_KM)
    )
    return (
        salted_join(
            probes.select(*_CELL_COLUMNS, *on, F.col("_point").alias("a")),
            _with_grid_cell(ecef_points, cell_size).select(
                *_CELL_COLUMNS, *on, F.col("_point").alias("b")
            ),
            [*_CELL_COLUMNS, *on],
            f"b.{point_id}",
        )
        .filter(F.col(f"a.{point_id}") < F.col(f"b.{point_id}"))
        .filter(_distance_km(F.col("a"), F.col("b")) <= max_km)
        .select("a", "b")
    )


def find_nearest_neighbours(
    points: DataFrame, point_id: str, k: int, max_km: float
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``max_km``: ``position``, ``neighbour_id``, ``distance_km``.

    Distances are compared to six decimal places, with ties broken by the lower ID. The result is exact, and
    the cost stays near-linear even under heavy spatial skew:

    * Points with identical coordinates share one search, and only their ``k + 1`` lowest IDs are candidates.
    * Adjacent points on a Z-order curve give an upper bound on the distance to the ``k``-th neighbour.
    * Each location is searched in a grid whose cell size matches that radius, so dense areas use small cells.
    """
    points = points.select(F.col(point_id).alias("id"), "lat", "lon")
    eligible_points = top_n_per_group(points, ["lat", "lon"], ["id"], k + 1, "at_spot")
    z_ordered = with_global_row_number(
        eligible_points, [z_order(F.col("lat"), F.col("lon")), "id"]
    )
    candidates = _search_within_radius(
        _estimate_search_radii(z_ordered, k, max_km), z_ordered, max_km
    )
    nearest_by_location = (
        top_n_per_group(
            candidates, ["lat", "lon"], [round_for_comparison("km"), "id"], k + 1
        )
        .filter(round_for_comparison("km") <= max_km)
        .groupBy("lat", "lon")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "id", "km"))).alias(
                "found"
            )
        )
    )

    neighbours = F.slice(
        F.filter("found", lambda candidate: candidate["id"] != F.col("id")), 1, k
    )
    return (
        lookup_join(points, nearest_by_location, ["lat", "lon"], "id", row_weight=k + 2)
        .select("id", F.posexplode(neighbours).alias("index", "other"))
        .select(
            F.col("id").alias(point_id),
            (F.col("index") + 1).alias("position"),
            F.col("other.id").alias("neighbour_id"),
            F.col("other.km").alias("distance_km"),
        )
    )


def cluster_points_by_distance(
    points: DataFrame, point_id: str, link_km: float
) -> DataFrame:
    """Assign each point a ``component`` using single-linkage clustering with a threshold of ``link_km``.

    Cells are small enough that all points within a cell are connected. The graph therefore needs only one node
    per cell, and additional points within a dense cell add no edges.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    cell_size_km = 0.99 * chord_km / math.sqrt(3)
    gridded = _with_grid_cell(_with_cartesian_coordinates(points), F.lit(cell_size_km))
    nodes = gridded.groupBy(*_CELL_COLUMNS).agg(F.min(point_id).alias("node"))
    gridded = checkpoint(
        lookup_join(gridded, nodes, _CELL_COLUMNS, point_id, row_weight=2).select(
            point_id, "node", *_AXES
        )
    )
    return with_component(
        gridded, _find_cell_edges(gridded, cell_size_km, chord_km)
    ).select(point_id, "component")


def _estimate_search_radii(z_ordered: DataFrame, k: int, max_km: float) -> DataFrame:
    """Estimate a ``radius`` per location that covers ``k`` adjacent points in Z-order, capped at ``max_km``."""
    location = F.struct("lat", "lon")
    window = Window.partitionBy(
        F.floor(F.col("position") / _CURVE_SECTION_SIZE)
    ).orderBy("position")
    adjacent = F.array_compact(
        F.array(
            *(
                F.lag(location, offset).over(window)
                for offset in range(-k, k + 1)
                if offset
            )
        )
    )
    kth_km = F.get(
        F.sort_array(
            F.transform("beside", lambda other: _distance_km(location, other))
        ),
        k - 1,
    )
    locations = z_ordered.withColumn("beside", adjacent).filter("at_spot = 1")
    return locations.select(
        "lat", "lon", (F.least(kth_km, F.lit(max_km)) + _MARGIN_KM).alias("radius")
    )


def _search_within_radius(
    locations: DataFrame, points: DataFrame, max_km: float
) -> DataFrame:
    """Return the ``id`` and ``km`` of all points within each location's radius, using the matching grid level."""
    max_radius_km = max_km + _MARGIN_KM
    cell_size = 2 * max_radius_km / F.pow(4.0, "level")
    search_level = F.least(
        F.log(4.0, max_radius_km / F.col("radius")).cast("int"), F.lit(_SEARCH_LEVELS)
    )
    all_levels = F.explode(F.sequence(F.lit(0), F.lit(_SEARCH_LEVELS)))
    probes = _explode_to_nearby_cells(
        _with_cartesian_coordinates(locations).withColumn("level", search_level),
        cell_size,
        F.col("radius"),
    )
    indexed_points = _with_grid_cell(
        _with_cartesian_coordinates(points).withColumn("level", all_levels), cell_size
    )
    pairs = salted_join(
        probes.select(
            "level", *_CELL_COLUMNS, "radius", F.struct("lat", "lon", *_AXES).alias("a")
        ),
        indexed_points.select(
            "level", *_CELL_COLUMNS, "id", F.struct("lat", "lon", *_AXES).alias("b")
        ),
        ["level", *_CELL_COLUMNS],
        "id",
    )
    a, b = F.col("a"), F.col("b")
    within_radius = pairs.filter(
        _squared_chord_distance(a, b) <= F.col("radius") * F.col("radius")
    )
    return within_radius.select("a.lat", "a.lon", "id", _distance_km(a, b).alias("km"))


def _find_cell_edges(
    points: DataFrame, cell_size_km: float, chord_km: float
) -> DataFrame:
    """Return the edges (``a``, ``b``) between cells that contain points within ``chord_km`` of each other.

    A cell pair is pruned if its bounding boxes are too far apart, and linked if two of its sampled points
    (``witnesses``) are in range. Unresolved pairs are subdivided and rechecked until the samples cover all
    their points. The result is exact, since cells at the last level are a few nanometres wide.
    """
    locations = points.select("node", *_AXES).distinct()
    cells = checkpoint(_summarise_cells(locations, cell_size_km))
    block_size = F.lit(4 * chord_km)
    probes = _explode_to_nearby_cells(cells, block_size, F.lit(2 * chord_km)).select(
        *_CELL_COLUMNS, F.col("cell").alias("a")
    )
    indexed_cells = _with_grid_cell(cells, block_size).select(
        *_CELL_COLUMNS, F.col("cell").alias("b")
    )
    pairs = probes.join(indexed_cells, _CELL_COLUMNS).filter("a.node < b.node")

    gaps = (
        F.expr(
            f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0)"
        )
        for axis in _AXES
    )
    bounds_in_range = sum(gap * gap for gap in gaps) <= chord_km**2
    samples_in_range = F.exists(
        "a.witnesses",
        lambda p: F.exists(
            "b.witnesses", lambda q: _squared_chord_distance(p, q) <= chord_km**2
        ),
    )

    edges = []
    for level in range(1, _REFINEMENT_LEVELS + 1):
        checked_pairs = checkpoint(
            pairs.filter(bounds_in_range).select(
                F.col("a.node").alias("node_a"),
                F.col("b.node").alias("node_b"),
                F.col("a.id").alias("cell_a"),
                F.col("b.id").alias("cell_b"),
                samples_in_range.alias("linked"),
                (F.col("a.all_witness") & F.col("b.all_witness")).alias("decided"),
            )
        )
        edges.append(
            checked_pairs.filter("linked").select("node_a", "node_b").distinct()
        )
        unresolved = checked_pairs.filter("not linked and not decided").join(
            edges[-1], ["node_a", "node_b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        nodes_to_split = unresolved.select(
            F.explode(F.array("node_a", "node_b")).alias("node")
        ).distinct()
        subcells = checkpoint(
            _summarise_cells(
                locations.join(nodes_to_split, "node", "left_semi"),
                cell_size_km / 4**level,
            )
        )
        pairs = unresolved
        for side in "ab":
            pairs = pairs.join(
                subcells.select("parent", "cell").toDF(f"cell_{side}", side),
                f"cell_{side}",
            )
    return union_by_name(*edges).toDF("a", "b")


def _summarise_cells(locations: DataFrame, cell_size_km: float) -> DataFrame:
    """Return one row per non-empty cell: its minimum coordinates, ``parent`` in the next coarser grid, and summary."""
    gridded = _with_grid_cell(locations, F.lit(cell_size_km))
    sampled_points = top_n_per_group(
        gridded, _CELL_COLUMNS, [F.xxhash64(*_AXES)], _POINTS_PER_CELL
    )
    cell_samples = sampled_points.groupBy(*_CELL_COLUMNS).agg(
        F.collect_list(F.struct(*_AXES)).alias("witnesses")
    )
    bounds = gridded.groupBy(*_CELL_COLUMNS).agg(
        F.min("node").alias("node"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        (F.count("*") <= _POINTS_PER_CELL).alias("all_witness"),
    )
    return bounds.join(cell_samples, _CELL_COLUMNS).select(
        "low.*",
        F.struct(*(F.shiftright(name, 2).alias(name) for name in _CELL_COLUMNS)).alias(
            "parent"
        ),
        F.struct(
            F.struct(*_CELL_COLUMNS).alias("id"),
            "node",
            "low",
            "high",
            "witnesses",
            "all_witness",
        ).alias("cell"),
    )


def _distance_km(a: Column, b: Column) -> Column:
    return haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])


def _squared_chord_distance(a: Column, b: Column) -> Column:
    """Return the squared chord length. The chord is a lower bound on great-circle distance and needs no trigonometry."""
    return sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in _AXES)


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(to_ecef_km(F.col("lat"), F.col("lon")))


def _with_grid_cell(points: DataFrame, cell_size: Column) -> DataFrame:
    """Add the indices of the cubic grid cell that contains each point."""
    return points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / cell_size) for axis in _AXES}
    )


def _explode_to_nearby_cells(
    points: DataFrame, cell_size: Column, radius: Column
) -> DataFrame:
    """Explode each point into one row per cell within ``radius``: at most eight if ``cell_size`` is twice the radius."""
    for axis in _AXES:
        cell_indices = F.sequence(
            F.floor((F.col(axis) - radius) / cell_size),
            F.floor((F.col(axis) + radius) / cell_size),
        )
        points = points.withColumn(f"cell_{axis}", F.explode(cell_indices))
    return points
