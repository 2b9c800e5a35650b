"""Planar geometry on nested arrays: a geometry holds polygons made of rings of [x, y] points.

The first ring of a polygon is its shell and the others are its holes. The functions take column
names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, expr, flatten, lit


def close_rings(geom: str) -> Column:
    """Close each non-empty ring and pad it to at least four points by repeating its first point."""
    pad_count_sql = (
        "greatest(4 - size(ring), if(get(ring, 0) = get(ring, size(ring) - 1), 0, 1))"
    )
    return expr(f"""
        transform({geom}, polygon -> transform(polygon, ring ->
            if(size(ring) = 0 OR {pad_count_sql} = 0,
               ring,
               concat(ring, array_repeat(ring[0], {pad_count_sql})))))
    """)


def rms_edge_length(geom: str) -> Column:
    """Return the root mean square edge length, or null if it is zero or there are no edges.

    With this as the grid cell size, each edge's bounding box covers only a few cells on average,
    even when some edges are much longer than the rest.
    """
    return expr(f"""
        aggregate(
            filter(flatten({geom}), ring -> size(ring) > 1),
            named_struct('squares', 0D, 'edges', 0),
            (seen, ring) -> named_struct(
                'squares', aggregate(sequence(1, size(ring) - 1), seen.squares, (squares, i) ->
                    squares + pow(ring[i][0] - ring[i - 1][0], 2)
                            + pow(ring[i][1] - ring[i - 1][1], 2)),
                'edges', seen.edges + size(ring) - 1),
            seen -> nullif(sqrt(try_divide(seen.squares, seen.edges)), 0D))
    """)


def ring_counts(geom: str) -> list[Column]:
    """Return the `shells`, `holes` and `vertices` count columns, all zero for a null geometry."""
    rings = flatten(geom)
    counts = {
        "shells": array_size(geom),
        "holes": array_size(rings) - array_size(geom),
        "vertices": array_size(flatten(rings)),
    }
    return [coalesce(count, lit(0)).alias(name) for name, count in counts.items()]
