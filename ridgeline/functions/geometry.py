"""Planar geometry on polygon rings.

A ring is an array of edges. Each edge runs from its `start` to the start of the next, and the last
edge closes the ring. x points east and y north.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    concat,
    exists,
    flatten,
    forall,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from ridgeline.functions.lists import bind_once, count_where, length, sum_values
from ridgeline.functions.values import holds, is_finite

# A ring enclosing less than this many square feet has no winding direction.
_AREA_TOLERANCE = 1e-6
# A point within this many feet of an edge counts as on the boundary.
_BOUNDARY_TOLERANCE = 1e-9
_MIN_REGIONS_PER_STRIP = 8


def point(x: Column, y: Column) -> Column:
    """Build a point struct with fields `x` and `y`."""
    return struct(x.alias("x"), y.alias("y"))


def is_sound(ring: Column) -> Column:
    """Return whether a ring is valid: at least three vertices, all with finite coordinates."""
    return (length(ring) >= 3) & forall(
        ring["start"],
        lambda vertex: holds(is_finite(vertex["x"]) & is_finite(vertex["y"])),
    )


def sides(ring: Column) -> Column:
    """Return the ring's edges as structs of their endpoints `a` and `b`."""
    vertices = ring["start"]
    next_vertices = concat(F.slice(vertices, 2, length(ring)), F.slice(vertices, 1, 1))
    return zip_with(
        vertices, next_vertices, lambda a, b: struct(a.alias("a"), b.alias("b"))
    )


def _edge_endpoints(edge: Column) -> tuple[Column, Column, Column, Column]:
    a, b = edge["a"], edge["b"]
    return a["x"], a["y"], b["x"], b["y"]


def signed_area(ring: Column) -> Column:
    """Return the signed area (positive if counterclockwise), or null for an invalid ring."""

    def shoelace_term(edge: Column) -> Column:
        ax, ay, bx, by = _edge_endpoints(edge)
        return (ax - bx) * (ay + by)

    return when(is_sound(ring), sum_values(sides(ring), shoelace_term) / 2)


def enclosed_area(ring: Column) -> Column:
    """Return the area regardless of winding direction, or null for an invalid ring."""
    return F.abs(signed_area(ring))


def perimeter(ring: Column) -> Column:
    """Return the perimeter, or null for an invalid ring."""

    def edge_length(edge: Column) -> Column:
        ax, ay, bx, by = _edge_endpoints(edge)
        return hypot(bx - ax, by - ay)

    return when(is_sound(ring), sum_values(sides(ring), edge_length))


def winding_direction(area: Column) -> Column:
    """Map a signed area to the winding direction label used in site documents."""
    return when(area > _AREA_TOLERANCE, "CounterClockwise").when(
        area < -_AREA_TOLERANCE, "Clockwise"
    )


def vertex_centroid(ring: Column) -> Column:
    """Return the mean of the vertices, or null for an invalid ring."""
    vertices = ring["start"]
    sum_x = sum_values(vertices, lambda vertex: vertex["x"])
    sum_y = sum_values(vertices, lambda vertex: vertex["y"])
    return when(is_sound(ring), point(sum_x / length(ring), sum_y / length(ring)))


def prepare_region(ring: Column, label: Column) -> Column:
    """Return a ring's bounding box, label and edges for point-in-polygon tests; null if invalid."""
    xs, ys = ring["start"]["x"], ring["start"]["y"]
    return when(
        is_sound(ring),
        struct(
            (array_min(xs) - _BOUNDARY_TOLERANCE).alias("west"),
            (array_max(xs) + _BOUNDARY_TOLERANCE).alias("east"),
            (array_min(ys) - _BOUNDARY_TOLERANCE).alias("south"),
            (array_max(ys) + _BOUNDARY_TOLERANCE).alias("north"),
            label.alias("label"),
            sides(ring).alias("sides"),
        ),
    )


def build_strip_index(regions: Column) -> Column:
    """Build a spatial index that groups n regions into about sqrt(n) strips, west to east.

    A lookup checks the strip bounds, then the regions in one or two strips, instead of all n.
    """

    def build_strip(chunk: Column) -> Column:
        west = array_min(chunk["west"])
        east = array_max(chunk["east"])
        return struct(west.alias("west"), east.alias("east"), chunk.alias("regions"))

    def split_into_chunks(sorted_regions: Column) -> Column:
        count = greatest(length(sorted_regions), lit(1))
        chunk_size = greatest(
            ceil(sqrt(count)).cast("int"), lit(_MIN_REGIONS_PER_STRIP)
        )
        starts = sequence(lit(1), count, chunk_size)
        return transform(
            starts, lambda start: F.slice(sorted_regions, start, chunk_size)
        )

    return transform(
        bind_once(sort_array(array_compact(regions)), split_into_chunks), build_strip
    )


def find_covering_labels(strips: Column, x: Column, y: Column) -> Column:
    """Return the labels of the regions that cover a point, using a `build_strip_index` result."""
    candidates = F.filter(strips, lambda strip: x.between(strip["west"], strip["east"]))
    return F.filter(
        flatten(candidates["regions"]), lambda region: _covers_point(region, x, y)
    )["label"]


def _covers_point(region: Column, x: Column, y: Column) -> Column:
    """Return whether a point is inside a prepared region (even-odd rule) or on its boundary."""

    def crosses_ray_east(edge: Column) -> Column:
        ax, ay, bx, by = _edge_endpoints(edge)
        return ((ay > y) != (by > y)) & (
            x < ax + try_divide((y - ay) * (bx - ax), by - ay)
        )

    def is_on_edge(edge: Column) -> Column:
        ax, ay, bx, by = _edge_endpoints(edge)
        dx, dy, px, py = bx - ax, by - ay, x - ax, y - ay
        projection = try_divide(px * dx + py * dy, dx * dx + dy * dy)
        clamped = least(greatest(projection, lit(0.0)), lit(1.0))
        return hypot(px - clamped * dx, py - clamped * dy) <= _BOUNDARY_TOLERANCE

    in_bbox = x.between(region["west"], region["east"]) & y.between(
        region["south"], region["north"]
    )
    is_inside = count_where(region["sides"], crosses_ray_east) % 2 == 1
    return holds(in_bbox) & (is_inside | exists(region["sides"], is_on_edge))
