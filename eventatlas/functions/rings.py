"""Executor-side helpers for the rings of a single geometry, stored as NumPy point arrays."""

import numpy as np


def signed_area(ring: np.ndarray) -> float:
    """Return the area, negative if clockwise. Offset by the first point for small-area accuracy."""
    x, y = (ring - ring[:1]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def _encloses(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Test containment by ray casting from the hole's first point not on the shell boundary."""
    for point in hole:
        (x1, y1), (x2, y2) = (shell - point).T, (np.roll(shell, -1, axis=0) - point).T
        cross_product = x1 * y2 - x2 * y1
        if not ((cross_product == 0) & (x1 * x2 <= 0) & (y1 * y2 <= 0)).any():
            return bool(
                (((y1 > 0) != (y2 > 0)) & ((cross_product > 0) == (y2 > y1))).sum() % 2
            )
    return True


def group_rings(rings: list[np.ndarray], areas: list[float]) -> list[list[np.ndarray]]:
    """Group rings into polygons, assigning each hole to its smallest enclosing shell.

    Shells are the rings with a positive area. A hole with no enclosing shell becomes a separate
    polygon, which covers the same points.
    """
    shell_ids = sorted(
        (i for i, area in enumerate(areas) if area > 0), key=areas.__getitem__
    )
    polygons = {i: [rings[i]] for i in shell_ids}
    bbox_min = np.array([rings[i].min(axis=0) for i in shell_ids]).reshape(-1, 2)
    bbox_max = np.array([rings[i].max(axis=0) for i in shell_ids]).reshape(-1, 2)
    for i, ring in enumerate(rings):
        if areas[i] <= 0:
            candidates = np.flatnonzero(
                ((bbox_min <= ring[0]) & (ring[0] <= bbox_max)).all(axis=1)
            )
            parent_id = next(
                (
                    shell_ids[j]
                    for j in candidates
                    if _encloses(rings[shell_ids[j]], ring)
                ),
                i,
            )
            polygons.setdefault(parent_id, []).append(ring)
    return [polygons[i] for i in sorted(polygons)]
