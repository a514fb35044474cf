"""Geometry on lon/lat columns: WKT points, projections, distances, point-in-polygon.

Geometry is kept as plain doubles and arrays of ``struct<lon, lat>`` so every test
is a built-in expression (higher-order array functions), evaluated inside
whole-stage code generation. Poles and the antimeridian are not supported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MERCATOR = 6378137.0     # Web Mercator sphere radius, metres
EARTH_RADIUS_MEAN = 6371008.8         # mean Earth radius for great-circle distances, metres

_NUMBER = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
# WKT point text: POINT (lon lat), spaces optional around the parentheses.
POINT_PATTERN = r"^POINT *\( *" + _NUMBER + r" +" + _NUMBER + r" *\) *$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_lon(c) -> Column:
    """Longitude of a WKT point; NULL for NULL, blank or malformed text."""
    c = _col(c)
    return F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 1).try_cast("double"))


def point_lat(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 2).try_cast("double"))


def format_point(lon, lat) -> Column:
    """WKT ``POINT (lon lat)`` with each number in round-trip decimal form, without exponent."""
    def number(value: Column) -> Column:
        text = value.cast("string")
        plain = F.regexp_replace(value.cast("decimal(38,28)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
        return F.when(text.contains("E"), plain).otherwise(text)

    return F.concat(F.lit("POINT ("), number(_col(lon)), F.lit(" "), number(_col(lat)), F.lit(")"))


def mercator_x(lon, radius: float = EARTH_RADIUS_MERCATOR) -> Column:
    return F.lit(radius) * F.radians(_col(lon))


def mercator_y(lat, radius: float = EARTH_RADIUS_MERCATOR) -> Column:
    return F.lit(radius) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))


def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_MEAN) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _edge_at(ring: Column, i: Column):
    """Start and end vertex of edge i (0-based) of a closed ring."""
    a = F.element_at(ring, i + 1)
    b = F.element_at(ring, i + 2)
    return a, b


def ring_edges(ring: Column) -> Column:
    """Indexes 0..n-2 of the edges of a closed ring (empty for fewer than 2 vertices)."""
    n = F.size(ring)
    return F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))


def on_edge(a: Column, b: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on the edge (zero cross product, inside the segment's box)."""
    ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
    cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    return ((cross == 0) & (x >= F.least(ax, bx)) & (x <= F.greatest(ax, bx))
            & (y >= F.least(ay, by)) & (y <= F.greatest(ay, by)))


def crosses_ray(a: Column, b: Column, x: Column, y: Column) -> Column:
    """True when the edge crosses the ray from (x, y) towards larger x."""
    ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
    straddles = (ay > y) != (by > y)
    x_at = (bx - ax) * (y - ay) / F.when(by != ay, by - ay) + ax
    return straddles & (x < x_at)


def on_ring(ring: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on an edge of the ring."""
    return F.exists(ring_edges(ring), lambda i: on_edge(*_edge_at(ring, i), x, y))


def on_polygon_border(rings: Column, x: Column, y: Column) -> Column:
    """On the outer ring of a polygon or on the ring of one of its holes."""
    return F.coalesce(F.exists(rings, lambda ring: on_ring(ring, x, y)), F.lit(False))


def ring_bbox(rings: Column):
    """Bounding box (min lon, max lon, min lat, max lat) of a polygon's outer ring."""
    outer = F.element_at(rings, 1)
    return (F.array_min(F.transform(outer, lambda v: v["lon"])),
            F.array_max(F.transform(outer, lambda v: v["lon"])),
            F.array_min(F.transform(outer, lambda v: v["lat"])),
            F.array_max(F.transform(outer, lambda v: v["lat"])))


def ring_area_centroid(ring: Column):
    """Signed shoelace area and area-weighted centroid sums of a closed ring.

    Returns (area2, cx6, cy6): twice the signed area, and the centroid numerators
    sum((xi + xj) * cross) and sum((yi + yj) * cross), so that the centroid is
    (cx6 / (3 area2), cy6 / (3 area2)).
    """
    def term(i, which):
        a, b = _edge_at(ring, i)
        cross = a["lon"] * b["lat"] - b["lon"] * a["lat"]
        if which == "a":
            return cross
        if which == "x":
            return (a["lon"] + b["lon"]) * cross
        return (a["lat"] + b["lat"]) * cross
    edges = ring_edges(ring)
    zero = F.lit(0.0)
    area2 = F.aggregate(F.transform(edges, lambda i: term(i, "a")), zero, lambda acc, v: acc + v)
    cx6 = F.aggregate(F.transform(edges, lambda i: term(i, "x")), zero, lambda acc, v: acc + v)
    cy6 = F.aggregate(F.transform(edges, lambda i: term(i, "y")), zero, lambda acc, v: acc + v)
    return area2, cx6, cy6
