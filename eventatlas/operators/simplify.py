"""Douglas-Peucker simplification that preserves the validity of each shape.

Spark distributes the shapes across tasks. Within a task, all rings in an Arrow batch are
simplified together on flat NumPy arrays. A *shortcut* is a segment between two retained points
that replaces the points between them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventatlas.functions.geometry import close_rings
from eventatlas.sources.workspace import distribute_package

MIN_RING_POINTS = 4

# Limits memory use when searching for points close to a shortcut.
PAIRS_PER_CHUNK = 1_000_000


def _distance_to_segment(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its segment. Points are complex numbers x + iy."""
    edge, offset = ends - starts, points - starts
    length_squared = np.maximum(edge.real**2 + edge.imag**2, np.finfo(float).tiny)
    projection = np.clip((offset * edge.conj()).real / length_squared, 0, 1)
    return np.abs(offset - projection * edge)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges [start, stop) into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(sizes.sum()) + (starts - (np.cumsum(sizes) - sizes))[range_ids],
    )


def _find_farthest_points(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the farthest dropped point for each shortcut."""
    shortcut_ids, dropped_idx = _expand_ranges(first + 1, last)
    distance = _distance_to_segment(
        points[dropped_idx], points[first][shortcut_ids], points[last][shortcut_ids]
    )
    deviation = np.maximum.reduceat(
        distance, np.flatnonzero(np.diff(shortcut_ids, prepend=-1))
    )
    max_idx = np.flatnonzero(distance >= deviation[shortcut_ids])
    return (
        dropped_idx[max_idx[np.diff(shortcut_ids[max_idx], prepend=-1) > 0]],
        deviation,
    )


def _flag_unsafe_shortcuts(
    points: np.ndarray,
    shape_ids: np.ndarray,
    retained_idx: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    deviation: np.ndarray,
    canonical_idx: np.ndarray,
) -> np.ndarray:
    """Flag shortcuts that have another retained point of the same shape within their deviation.

    A shortcut can only cross an edge or cut off a hole if a retained point lies between it and the
    points it replaces (Saalfeld, "Topologically consistent line simplification", 1999). Such a
    point is within the deviation, so a shape with no flagged shortcuts is as valid as its source.
    """
    # Complex numbers sort by real and then imaginary part: here by shape and then by x.
    sort_keys = shape_ids[retained_idx] + 1j * points[retained_idx].real
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    retained_idx = retained_idx[order]
    min_x = np.minimum(points[first].real, points[last].real) - deviation
    max_x = np.maximum(points[first].real, points[last].real) + deviation
    starts = np.searchsorted(sort_keys, shape_ids[first] + 1j * min_x, "left")
    stops = np.searchsorted(sort_keys, shape_ids[first] + 1j * max_x, "right")

    is_unsafe = np.zeros(len(first), bool)
    chunk_ids = np.cumsum(stops - starts) // PAIRS_PER_CHUNK
    for chunk in np.split(
        np.arange(len(first)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        range_ids, positions = _expand_ranges(starts[chunk], stops[chunk])
        shortcut_ids = chunk[range_ids]
        candidates = retained_idx[positions]
        start = first[shortcut_ids]
        end = last[shortcut_ids]
        not_endpoint = (canonical_idx[candidates] != canonical_idx[start]) & (
            canonical_idx[candidates] != canonical_idx[end]
        )
        is_close = (
            _distance_to_segment(points[candidates], points[start], points[end])
            <= deviation[shortcut_ids]
        )
        is_unsafe[shortcut_ids[not_endpoint & is_close]] = True
    return is_unsafe & (deviation > 0)


def compute_keep_mask(
    points: np.ndarray,
    ring_offsets: np.ndarray,
    ring_shape_ids: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of the points to retain. Ring i is closed and spans offsets i to i + 1."""
    ring_ids = np.repeat(np.arange(len(ring_shape_ids)), np.diff(ring_offsets))
    ring_start = ring_offsets[:-1][ring_ids]
    ring_end = ring_offsets[1:][ring_ids] - 1
    point_idx = np.arange(len(points))
    canonical_idx = np.where(point_idx == ring_end, ring_start, point_idx)
    keep_mask = canonical_idx == ring_start

    while True:
        retained_idx = np.flatnonzero(keep_mask)
        has_gap = np.diff(retained_idx) > 1
        first = retained_idx[:-1][has_gap]
        last = retained_idx[1:][has_gap]
        if len(first) == 0:
            return keep_mask
        farthest_idx, deviation = _find_farthest_points(points, first, last)

        shortcut_rings = ring_ids[first]
        max_ring_deviation = np.zeros(len(ring_shape_ids))
        np.maximum.at(max_ring_deviation, shortcut_rings, deviation)
        too_few_points = (
            np.bincount(ring_ids[retained_idx])[shortcut_rings] < MIN_RING_POINTS
        )
        split_mask = (deviation > tolerance) | too_few_points & (
            deviation == max_ring_deviation[shortcut_rings]
        )
        if not split_mask.any():
            split_mask = _flag_unsafe_shortcuts(
                points,
                ring_shape_ids[ring_ids],
                retained_idx,
                first,
                last,
                deviation,
                canonical_idx,
            )
        if not split_mask.any():
            return keep_mask
        keep_mask[farthest_idx[split_mask]] = True


def _offsets(lists: pa.ListArray) -> np.ndarray:
    return np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))


def _simplify_column(shapes: pa.ListArray, tolerance: float) -> pa.ListArray:
    polygons = shapes.flatten()
    rings = polygons.flatten()
    points = rings.flatten()
    shape_offsets, polygon_offsets, ring_offsets = map(
        _offsets, (shapes, polygons, rings)
    )
    ring_shape_ids = np.repeat(
        np.arange(len(shapes)), np.diff(polygon_offsets[shape_offsets])
    )
    coordinates = points.flatten().to_numpy().view(complex)
    keep_mask = compute_keep_mask(coordinates, ring_offsets, ring_shape_ids, tolerance)

    new_ring_offsets = np.append(0, np.cumsum(keep_mask))[ring_offsets]
    rings = pa.ListArray.from_arrays(new_ring_offsets, points.filter(keep_mask))
    polygons = pa.ListArray.from_arrays(polygon_offsets, rings)
    return pa.ListArray.from_arrays(shape_offsets, polygons, mask=shapes.is_null())


def simplify_shapes(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Simplify the `geom` column so every dropped point is within `tolerance` of the new outline.

    Every ring is preserved, with its orientation, its first point and at least four points. Shapes
    are simplified independently, so shared borders may no longer line up.
    """
    geom_idx = shapes.columns.index("geom")

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                geom_idx, "geom", _simplify_column(batch[geom_idx], tolerance)
            )

    distribute_package(shapes.sparkSession)
    closed_shapes = shapes.withColumn("geom", close_rings("geom"))
    return closed_shapes.mapInArrow(simplify_batches, shapes.schema)
