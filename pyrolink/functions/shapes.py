"""Numpy kernels for shape measures that Spark SQL cannot express.

They run inside Arrow-batched pandas UDFs on rows that Spark has already
paired or grouped, one small shape (or one disc and its neighbours) per row:

* ``disc_union_moments``: the exact area and first moments of one disc's share
  of a union of discs, from the arcs of its circle no neighbour covers
  (Green's theorem), so a union's area and centroid are sums over discs.
* ``polygon_overlap_area``: area shared by two even-odd polygons, by a slab
  sweep between the abscissae of vertices and crossings; ``polygons_overlap``
  tells whether there is any.
* ``polygon_distance``, ``point_polygon_distance``: Euclidean distance between
  shapes, 0 when they touch or overlap.
* ``simplify_ring``: Douglas-Peucker with a validity guard.

Polygons arrive flattened: vertex arrays ``xs``, ``ys`` and ``sizes`` (points
per closed ring, outer ring first).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

TWO_PI = 2.0 * math.pi
# Edges that are compared at once: rows and columns of the largest matrix.
_BLOCK_EDGES = 256
_BLOCK_OTHERS = 4096
# Pairs of discs compared at once.
_DISC_PAIRS = 200_000


def _merge(intervals: list[tuple[float, float]]) -> list[tuple[float, float]]:
    out: list[tuple[float, float]] = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1]:
            if e > out[-1][1]:
                out[-1] = (out[-1][0], e)
        else:
            out.append((s, e))
    return out


def uncovered_arcs(r: float, dx, dy, rn) -> list[tuple[float, float]] | None:
    """Arcs (angle ranges) of a circle of radius ``r`` at the origin that no
    neighbour disc (centre dx, dy, radius rn) covers; None when fully covered."""
    covered: list[tuple[float, float]] = []
    for x, y, q in zip(dx, dy, rn):
        d = math.hypot(x, y)
        if d >= r + q:
            continue
        if d + r <= q:
            return None
        if d + q <= r:
            continue
        c = (r * r + d * d - q * q) / (2.0 * r * d)
        a = math.acos(max(-1.0, min(1.0, c)))
        phi = math.atan2(y, x) % TWO_PI
        s, e = phi - a, phi + a
        if s < 0:
            covered += [(s + TWO_PI, TWO_PI), (0.0, e)]
        elif e > TWO_PI:
            covered += [(s, TWO_PI), (0.0, e - TWO_PI)]
        else:
            covered.append((s, e))
    if not covered:
        return [(0.0, TWO_PI)]
    merged = _merge(covered)
    arcs, at = [], 0.0
    for s, e in merged:
        if s > at:
            arcs.append((at, s))
        at = max(at, e)
    if at < TWO_PI:
        arcs.append((at, TWO_PI))
    return arcs


def disc_union_moments(cx: float, cy: float, r: float, dx, dy, rn) -> tuple[float, float, float]:
    """(area, x-moment, y-moment) contributed by one disc's uncovered boundary arcs."""
    arcs = uncovered_arcs(r, dx, dy, rn)
    if not arcs:
        return 0.0, 0.0, 0.0
    area = mx = my = 0.0
    for t1, t2 in arcs:
        s1, s2, c1, c2 = math.sin(t1), math.sin(t2), math.cos(t1), math.cos(t2)
        dt = t2 - t1
        d2s = math.sin(2 * t2) - math.sin(2 * t1)
        area += 0.5 * (r * cx * (s2 - s1) - r * cy * (c2 - c1) + r * r * dt)
        mx += 0.5 * r * (
            cx * cx * (s2 - s1)
            + 2 * cx * r * (dt / 2 + d2s / 4)
            + r * r * ((s2 - s2**3 / 3) - (s1 - s1**3 / 3))
        )
        my += 0.5 * r * (
            -cy * cy * (c2 - c1)
            + 2 * cy * r * (dt / 2 - d2s / 4)
            + r * r * ((-c2 + c2**3 / 3) - (-c1 + c1**3 / 3))
        )
    return area, mx, my


def outline_moments(x, y, r, sizes, left, low, side: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(area, x-moment, y-moment) from the outline of discs in each of many square cells.

    Cell k has the next ``sizes[k]`` discs, its corner at ``left[k], low[k]`` and
    edges of length ``side``.  Only the outline inside a cell counts for it, so
    the sums over all cells that a union of discs meets are those of the union.
    """
    out = np.zeros((3, len(sizes)))
    cell = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    pairs = np.cumsum(sizes[cell])
    at = 0
    while at < len(x):  # so many discs at once that their pairs stay few
        end = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + _DISC_PAIRS, "right")))
        i = np.arange(at, end)
        k = cell[i]
        disc, t1, t2 = _free_arcs(x, y, r, i, first[k], sizes[k], left[k], low[k], side)
        for total, part in zip(out, _arc_moments(x[i][disc], y[i][disc], r[i][disc], t1, t2)):
            total += np.bincount(k[disc], part, len(sizes))
        at = end
    return tuple(out)


def _free_arcs(x, y, r, i, first, n, left, low, side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arcs (place in ``i``, from, to) of discs ``i`` inside their cell that none of the cell's discs covers."""
    a = np.repeat(np.arange(len(i)), n)
    b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first, n)
    dx, dy, ra, rb = x[b] - x[i][a], y[b] - y[i][a], r[i][a], r[b]
    d = np.hypot(dx, dy)
    meet = (d < ra + rb) & (d + rb > ra) & (b != i[a])
    a, dx, dy, ra, rb, d = (v[meet] for v in (a, dx, dy, ra, rb, d))
    inside = d + ra <= rb
    cosine = np.where(inside, -1.0, (ra * ra + d * d - rb * rb) / np.where(inside, 1.0, 2 * ra * d))
    discs, middle = [a], [np.arctan2(dy, dx)]
    # What lies beyond an edge of the cell counts as covered.
    mx, my, mr = x[i], y[i], r[i]
    beyond = [left + side - mx, low + side - my, mx - left, my - low]
    for quarter, away in enumerate(beyond):
        discs.append(np.arange(len(i)))
        middle.append(np.full(len(i), quarter * np.pi / 2))
        cosine = np.concatenate([cosine, away / np.where(mr > 0, mr, 1.0)])
    disc, half = np.concatenate(discs), np.arccos(np.clip(cosine, -1, 1))
    start = np.mod(np.concatenate(middle) - half, TWO_PI)
    start[half >= np.pi] = 0.0
    end = start + 2 * half
    around = end > TWO_PI
    every = np.arange(len(i))
    disc = np.concatenate([disc, disc[around], every, every])
    start = np.concatenate([start, np.zeros(around.sum() + len(i)), np.full(len(i), TWO_PI)])
    end = np.concatenate([np.minimum(end, TWO_PI), end[around] - TWO_PI, np.zeros(len(i)), np.full(len(i), TWO_PI)])
    order = np.lexsort((start, disc))
    disc, start, end = disc[order], start[order], end[order]
    # The farthest end so far, disc by disc: the greatest place in the order of discs and ends.
    by_end = np.lexsort((end, disc))
    place = np.empty(len(disc), dtype=np.int64)
    place[by_end] = np.arange(len(disc))
    reached = end[by_end][np.maximum.accumulate(place)]
    free = np.flatnonzero((disc[1:] == disc[:-1]) & (start[1:] > reached[:-1]))
    return disc[free], reached[free], start[free + 1]


def _arc_moments(cx, cy, r, t1, t2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What arcs add to the area and first moments of the shape that they bound."""
    s1, s2, c1, c2 = np.sin(t1), np.sin(t2), np.cos(t1), np.cos(t2)
    dt, d2s = t2 - t1, np.sin(2 * t2) - np.sin(2 * t1)
    area = 0.5 * (r * cx * (s2 - s1) - r * cy * (c2 - c1) + r * r * dt)
    mx = cx * cx * (s2 - s1) + 2 * cx * r * (dt / 2 + d2s / 4) + r * r * ((s2 - s2**3 / 3) - (s1 - s1**3 / 3))
    my = -cy * cy * (c2 - c1) + 2 * cy * r * (dt / 2 - d2s / 4) + r * r * ((-c2 + c2**3 / 3) - (-c1 + c1**3 / 3))
    return area, 0.5 * r * mx, 0.5 * r * my


def polygon_edges(xs, ys, sizes) -> np.ndarray:
    """Edges (ax, ay, bx, by) of closed rings given flattened vertices."""
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    out, at = [], 0
    for n in sizes:
        n = int(n)
        if n >= 2:
            rx, ry = xs[at : at + n], ys[at : at + n]
            out.append(np.column_stack([rx[:-1], ry[:-1], rx[1:], ry[1:]]))
        at += n
    return np.vstack(out) if out else np.zeros((0, 4))


def _near(ea: np.ndarray, eb: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks ``(i, j)`` of edge numbers that hold every pair of edges whose boxes meet.

    Edges are taken in order of x, so a block spans a narrow strip and meets
    few others; no matrix of all pairs is built.
    """
    if not len(ea) or not len(eb):
        return
    low = [np.minimum(e[:, :2], e[:, 2:]) for e in (ea, eb)]
    high = [np.maximum(e[:, :2], e[:, 2:]) for e in (ea, eb)]
    order = np.argsort(low[0][:, 0])
    for start in range(0, len(order), _BLOCK_EDGES):
        i = order[start : start + _BLOCK_EDGES]
        least, most = low[0][i].min(axis=0), high[0][i].max(axis=0)
        j = np.flatnonzero(((low[1] <= most) & (high[1] >= least)).all(axis=1))
        for part in range(0, len(j), _BLOCK_OTHERS):
            yield i, j[part : part + _BLOCK_OTHERS]


def _crossings(ea: np.ndarray, eb: np.ndarray, slack: float) -> np.ndarray:
    """Abscissae where edges cross with every end at least ``slack`` off the other edge's line."""
    found = [_block_crossings(ea[i], eb[j], slack) for i, j in _near(ea, eb)]
    return np.concatenate(found) if found else np.zeros(0)


def _block_crossings(ea: np.ndarray, eb: np.ndarray, slack: float) -> np.ndarray:
    ax, ay, bx, by = (ea[:, i][:, None] for i in range(4))
    cx, cy, dx, dy = (eb[:, i][None, :] for i in range(4))
    la, lb = np.hypot(bx - ax, by - ay), np.hypot(dx - cx, dy - cy)
    d1 = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    d2 = (bx - ax) * (dy - ay) - (by - ay) * (dx - ax)
    d3 = (dx - cx) * (ay - cy) - (dy - cy) * (ax - cx)
    d4 = (dx - cx) * (by - cy) - (dy - cy) * (bx - cx)
    clear = (np.minimum(abs(d1), abs(d2)) > slack * la) & (np.minimum(abs(d3), abs(d4)) > slack * lb)
    i, j = np.nonzero((d1 * d2 < 0) & (d3 * d4 < 0) & clear)
    t = d3[i, j] / (d3[i, j] - d4[i, j])
    return ea[i, 0] + t * (ea[i, 2] - ea[i, 0])


def _rounding(ea: np.ndarray, eb: np.ndarray) -> float:
    """Distance by which rounded coordinates of these edges may be off."""
    return 32 * np.finfo(float).eps * max(float(np.abs(ea).max()), float(np.abs(eb).max()))


def _touch_matrix(ea: np.ndarray, eb: np.ndarray) -> np.ndarray:
    """Matrix of edge pairs that meet (crossing, touching or overlapping)."""
    ax, ay, bx, by = (ea[:, i][:, None] for i in range(4))
    cx, cy, dx, dy = (eb[:, i][None, :] for i in range(4))
    d1 = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    d2 = (bx - ax) * (dy - ay) - (by - ay) * (dx - ax)
    d3 = (dx - cx) * (ay - cy) - (dy - cy) * (ax - cx)
    d4 = (dx - cx) * (by - cy) - (dy - cy) * (bx - cx)
    proper = (d1 * d2 <= 0) & (d3 * d4 <= 0)
    colinear = (d1 == 0) & (d2 == 0)
    # Collinear pairs meet only when their extents overlap.
    ox = (np.minimum(ax, bx) <= np.maximum(cx, dx)) & (np.minimum(cx, dx) <= np.maximum(ax, bx))
    oy = (np.minimum(ay, by) <= np.maximum(cy, dy)) & (np.minimum(cy, dy) <= np.maximum(ay, by))
    return np.where(colinear, ox & oy, proper)


def _any_touch(ea: np.ndarray, eb: np.ndarray) -> bool:
    """Whether some pair of edges meets (crossing, touching or overlapping)."""
    return any(_touch_matrix(ea[i], eb[j]).any() for i, j in _near(ea, eb))


def _inside(px: float, py: float, edges: np.ndarray) -> bool:
    """Even-odd containment (boundary counts as outside here)."""
    if len(edges) == 0:
        return False
    ax, ay, bx, by = edges.T
    straddle = (ay > py) != (by > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xat = (bx - ax) * (py - ay) / (by - ay) + ax
    return bool(np.count_nonzero(straddle & (px < xat)) % 2 == 1)


def _cover_at(x: float, edges: np.ndarray) -> np.ndarray:
    """Sorted y of the non-vertical edges spanning abscissa ``x``."""
    ax, ay, bx, by = edges.T
    lo, hi = np.minimum(ax, bx), np.maximum(ax, bx)
    m = (lo < x) & (x < hi)
    t = (x - ax[m]) / (bx[m] - ax[m])
    return np.sort(ay[m] + t * (by[m] - ay[m]))


def _in_strip(edges: np.ndarray, low: float, high: float) -> np.ndarray:
    """The edges that reach between two abscissae."""
    return edges[(np.minimum(edges[:, 0], edges[:, 2]) < high) & (np.maximum(edges[:, 0], edges[:, 2]) > low)]


def _shared_length(ya: np.ndarray, yb: np.ndarray) -> float:
    """Length of the intersection of two even-odd covers on a vertical line."""
    if len(ya) < 2 or len(yb) < 2:
        return 0.0
    ys = np.unique(np.concatenate([ya, yb]))
    if len(ys) < 2:
        return 0.0
    mid = (ys[:-1] + ys[1:]) / 2
    ina = np.searchsorted(ya, mid) % 2 == 1
    inb = np.searchsorted(yb, mid) % 2 == 1
    return float(np.sum(np.diff(ys)[ina & inb]))


def _shared_strips(ea: np.ndarray, eb: np.ndarray) -> Iterator[float]:
    """Areas that two even-odd polygons share, strip by strip along x."""
    x0 = max(min(ea[:, 0].min(), ea[:, 2].min()), min(eb[:, 0].min(), eb[:, 2].min()))
    x1 = min(max(ea[:, 0].max(), ea[:, 2].max()), max(eb[:, 0].max(), eb[:, 2].max()))
    if x1 <= x0:
        return
    # Between neighbouring vertices and crossings the shared height is linear in x.
    xs = np.unique(np.concatenate([
        ea[:, 0], eb[:, 0], [x0, x1], _crossings(ea, eb, 0.0), _crossings(ea, ea, 0.0), _crossings(eb, eb, 0.0)
    ]))
    xs = xs[(xs >= x0) & (xs <= x1)]
    for start in range(0, len(xs) - 1, _BLOCK_EDGES):
        strip = xs[start : start + _BLOCK_EDGES + 1]
        in_a, in_b = _in_strip(ea, strip[0], strip[-1]), _in_strip(eb, strip[0], strip[-1])
        for lo, hi in zip(strip[:-1], strip[1:]):
            xm = (lo + hi) / 2
            yield (hi - lo) * _shared_length(_cover_at(xm, in_a), _cover_at(xm, in_b))


def _rounded_area(ea: np.ndarray, eb: np.ndarray) -> float:
    """Shared area that rounding alone can cause."""
    return _rounding(ea, eb) * sum(float(np.hypot(e[:, 2] - e[:, 0], e[:, 3] - e[:, 1]).sum()) for e in (ea, eb))


def polygon_overlap_area(axs, ays, asizes, bxs, bys, bsizes) -> float:
    """Area shared by two even-odd polygons; 0 when it is within what rounding can cause."""
    ea, eb = polygon_edges(axs, ays, asizes), polygon_edges(bxs, bys, bsizes)
    if len(ea) == 0 or len(eb) == 0:
        return 0.0
    area = sum(_shared_strips(ea, eb), 0.0)
    return area if area > _rounded_area(ea, eb) else 0.0


def polygons_overlap(axs, ays, asizes, bxs, bys, bsizes) -> bool:
    """Whether two even-odd polygons share interior; touching ones do not.

    Boundaries that clearly cross share some; else the shared area decides,
    which is added up only until it exceeds what rounding can cause.
    """
    ea, eb = polygon_edges(axs, ays, asizes), polygon_edges(bxs, bys, bsizes)
    if len(ea) == 0 or len(eb) == 0:
        return False
    if len(_crossings(ea, eb, _rounding(ea, eb))):
        return True
    least = _rounded_area(ea, eb)
    return any(area > least for area in accumulate(_shared_strips(ea, eb)))


def ring_area(xs, ys, sizes) -> float:
    """Even-odd area of flattened rings (slab sweep, no nesting assumed)."""
    e = polygon_edges(xs, ys, sizes)
    if len(e) == 0:
        return 0.0
    xsu = np.unique(e[:, 0])
    area = 0.0
    for lo, hi in zip(xsu[:-1], xsu[1:]):
        ys_ = _cover_at((lo + hi) / 2, e)
        area += (hi - lo) * float(np.sum(ys_[1::2] - ys_[0::2]))
    return area


def _point_seg_dist(px, py, e: np.ndarray) -> np.ndarray:
    ax, ay, bx, by = e.T
    vx, vy = bx - ax, by - ay
    ll = vx * vx + vy * vy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(ll > 0, ((px - ax) * vx + (py - ay) * vy) / ll, 0.0)
    t = np.clip(t, 0.0, 1.0)
    qx, qy = ax + t * vx, ay + t * vy
    return np.hypot(px - qx, py - qy)


def point_polygon_distance(px: float, py: float, xs, ys, sizes) -> float:
    """Distance from a point to an even-odd polygon (0 inside or on it)."""
    e = polygon_edges(xs, ys, sizes)
    if len(e) == 0:
        return math.inf
    d = float(_point_seg_dist(px, py, e).min())
    if d == 0.0 or _inside(px, py, e):
        return 0.0
    return d


def polygon_distance(axs, ays, asizes, bxs, bys, bsizes) -> float:
    """Distance between two even-odd polygons (0 when they touch, overlap or nest)."""
    ea, eb = polygon_edges(axs, ays, asizes), polygon_edges(bxs, bys, bsizes)
    if len(ea) == 0 or len(eb) == 0:
        return math.inf
    if _any_touch(ea, eb):
        return 0.0
    if _inside(ea[0, 0], ea[0, 1], eb) or _inside(eb[0, 0], eb[0, 1], ea):
        return 0.0
    d = math.inf
    for px, py in ea[:, :2]:
        d = min(d, float(_point_seg_dist(px, py, eb).min()))
    for px, py in eb[:, :2]:
        d = min(d, float(_point_seg_dist(px, py, ea).min()))
    return d


def _dp_keep(pts: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker keep mask of an open polyline (iterative)."""
    n = len(pts)
    keep = np.zeros(n, bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        seg = np.array([[pts[i, 0], pts[i, 1], pts[j, 0], pts[j, 1]]])
        d = _point_seg_dist(pts[i + 1 : j, 0], pts[i + 1 : j, 1], seg)
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack += [(i, m), (m, j)]
    return keep


def _ring_simple(ring: np.ndarray) -> bool:
    """Whether a closed ring has no crossing or touching non-adjacent edges."""
    e = np.column_stack([ring[:-1], ring[1:]])
    n = len(e)
    for i, j in _near(e, e):
        apart = np.abs(i[:, None] - j[None, :])
        if np.any(_touch_matrix(e[i], e[j]) & (apart > 1) & (apart < n - 1)):
            return False
    return True


def simplify_ring(ring: np.ndarray, tol: float, others: list[np.ndarray]) -> np.ndarray:
    """Simplify a closed ring within ``tol``; keep the input when the result is invalid.

    The result keeps at least four points (three distinct), does not cross
    itself or the ``others`` rings; otherwise the ring is returned unchanged.
    """
    if len(ring) <= 4:
        return ring
    keep = _dp_keep(ring, tol)
    out = ring[keep]
    if len(out) < 4 or len({(float(x), float(y)) for x, y in out[:-1]}) < 3:
        return ring
    if not _ring_simple(out):
        return ring
    eo = np.column_stack([out[:-1], out[1:]])
    for other in others:
        if len(other) >= 2 and _any_touch(eo, np.column_stack([other[:-1], other[1:]])):
            return ring
    return out
