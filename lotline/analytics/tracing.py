"""Polygonization of the boundary edges on one map sheet, using exact arithmetic.

An edge is a pair of points in lexicographic order. Its *winding* is the winding number (the number of overlapping
polygons) on its left (above it) minus the winding number on its right.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import cmp_to_key

import numpy as np

from lotline.operators.graphs import merge_labels

Point = tuple[int | Fraction, int | Fraction]
Edge = tuple[Point, Point]


def trace_polygons(windings: Mapping[Edge, int]) -> list[list[list[Point]]]:
    """Return the polygons enclosed by the edges as closed rings, with the counter-clockwise exterior ring first."""
    boundary_edges, same_face_pairs = _sweep_boundary_edges(
        _split_at_intersections(windings)
    )
    faces = defaultdict(list)
    for edge, face_id in zip(
        boundary_edges,
        merge_labels(
            np.arange(len(boundary_edges)),
            *np.array(same_face_pairs, int).reshape(-1, 2).T
        ),
    ):
        faces[face_id].append(edge)
    return [
        sorted(_trace_rings(face_edges), key=twice_area, reverse=True)
        for face_edges in faces.values()
    ]


def twice_area(ring: list[Point]) -> int | Fraction:
    """Return twice the ring's signed area, which is positive if the ring is counter-clockwise."""
    return sum(_orientation(ring[0], a, b) for a, b in zip(ring, ring[1:]))


def _orientation(a: Point, b: Point, point: Point) -> int | Fraction:
    """Return the cross product: positive if ``point`` is left of the line from ``a`` to ``b``, 0 if collinear."""
    return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])


def _split_at_intersections(windings: Mapping[Edge, int]) -> dict[Edge, int]:
    """Split edges so they intersect only at endpoints, summing the windings of coincident segments."""
    edges = sorted(windings)
    split_points = [set(edge) for edge in edges]
    (min_x, y1), (max_x, y2) = np.array(edges).reshape(-1, 2, 2).transpose(1, 2, 0)
    min_y = np.minimum(y1, y2)
    max_y = np.maximum(y1, y2)
    for i, stop in enumerate(np.searchsorted(min_x, max_x, "right")):
        candidates = slice(i + 1, stop)
        for j in (
            i
            + 1
            + np.flatnonzero(
                (min_y[candidates] <= max_y[i]) & (max_y[candidates] >= min_y[i])
            )
        ):
            for point in _find_intersections(*edges[i], *edges[j]):
                split_points[i].add(point)
                split_points[j].add(point)
    segment_windings = Counter()
    for edge, points in zip(edges, map(sorted, split_points)):
        for segment in zip(points, points[1:]):
            segment_windings[segment] += windings[edge]
    return {
        segment: winding for segment, winding in segment_windings.items() if winding
    }


def _find_intersections(a: Point, b: Point, c: Point, d: Point) -> list[Point]:
    side_a = _orientation(c, d, a)
    side_b = _orientation(c, d, b)
    side_c = _orientation(a, b, c)
    side_d = _orientation(a, b, d)
    if side_a * side_b < 0 and side_c * side_d < 0:
        return [
            tuple(
                start + (end - start) * Fraction(side_a, side_a - side_b)
                for start, end in zip(a, b)
            )
        ]
    endpoints = zip((a, b, c, d), (side_a, side_b, side_c, side_d))
    return [
        point
        for point, side in endpoints
        if side == 0 and max(a, c) <= point <= min(b, d)
    ]


def _sweep_boundary_edges(
    windings: Mapping[Edge, int],
) -> tuple[list[Edge], list[tuple[int, int]]]:
    """Return the boundary edges, oriented with the interior on the left, and index pairs of edges that share a face.

    The sweep line visits points from west to east and keeps the active edges ordered from south to north.
    """
    edges_by_start = defaultdict(list)
    end_counts = Counter(end for _, end in windings)
    for edge in windings:
        edges_by_start[edge[0]].append(edge)
    # Per edge: the winding number above it, its boundary index, and that of the nearest boundary edge at or below it.
    winding_above = {None: 0}
    boundary_index = {}
    nearest_boundary = {None: None}
    active_edges = []
    boundary_edges = []
    same_face_pairs = []
    for point in sorted(edges_by_start.keys() | end_counts.keys()):
        position = bisect_left(
            active_edges, True, key=lambda edge: _orientation(*edge, point) <= 0
        )
        ending_edges = active_edges[position : position + end_counts[point]]
        starting_edges = sorted(
            edges_by_start[point], key=cmp_to_key(lambda a, b: _orientation(*b, a[1]))
        )
        active_edges[position : position + len(ending_edges)] = starting_edges
        for below, edge in zip(
            [active_edges[position - 1] if position else None, *starting_edges],
            starting_edges,
        ):
            winding_above[edge], nearest_boundary[edge] = (
                winding_above[below] + windings[edge],
                nearest_boundary[below],
            )
            if bool(winding_above[edge]) != bool(winding_above[below]):
                boundary_index[edge] = nearest_boundary[edge] = len(boundary_edges)
                boundary_edges.append(edge if winding_above[edge] else edge[::-1])
                if winding_above[below]:
                    same_face_pairs.append(
                        (boundary_index[edge], nearest_boundary[below])
                    )
        incident = [
            boundary_index[edge]
            for edge in (*starting_edges, *reversed(ending_edges))
            if edge in boundary_index
        ]
        same_face_pairs += [
            pair
            for pair in zip(incident, [*incident[1:], *incident[:1]])
            if boundary_edges[pair[0]][0] == point
        ]
    return boundary_edges, same_face_pairs


def _trace_rings(edges: list[Edge]) -> Iterator[list[Point]]:
    """Traverse one face's edges, yielding a ring whenever a vertex is revisited. Every path returns to its start."""
    successors = defaultdict(list)
    for start, end in edges:
        successors[start].append(end)
    for start in list(successors):
        path, path_index = [start], {start: 0}
        while len(path) > 1 or successors[start]:
            vertex = successors[path[-1]].pop()
            if vertex in path_index:
                yield [*path[path_index[vertex] :], vertex]
                while path[-1] != vertex:
                    del path_index[path.pop()]
            else:
                path_index[vertex] = len(path)
                path.append(vertex)
