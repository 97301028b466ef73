"""Metric trees built from the middle out, and nearest entries found ball by ball.

Points are first dealt to about a square root of their number of anchors: each new anchor
is the point farthest from its own, and takes the points nearer to it. Anchors are then
merged upwards, the closest pair of balls first, and their points split downwards in the
same way. Every ball keeps the number and sum of its points. A search hands a list of
entries that may be nearest down the tree; once one is left, the ball is done as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SMALL = 48  # points of a ball that is not split further


@dataclass
class Tree:
    """Balls of one set of points; the first is the root. Ball b has the points
    start[b] to end[b] - 1, and the balls left[b] and right[b] inside (-1: none)."""

    order: np.ndarray  # where each point stood before
    points: np.ndarray  # whole numbers, in the order of the tree
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(axis=-1))


def anchors(points: np.ndarray) -> np.ndarray:
    """The anchor, from 0, that each point belongs to."""
    owner, pivots = np.zeros(len(points), dtype=np.int64), [points[0]]
    away = distances(points, points[0])
    while len(pivots) ** 2 < len(points) and away[far := int(away.argmax())] > 0:
        new = points[far]
        near = distances(np.array(pivots), new) / 2  # points this close to their anchor stay with it
        open_ = np.flatnonzero(away > near[owner])
        to_new = distances(points[open_], new)
        moved = to_new < away[open_]
        owner[open_[moved]], away[open_[moved]] = len(pivots), to_new[moved]
        pivots.append(new)
    return owner


def grow(points: np.ndarray) -> Tree:
    """The tree over the rows of `points`, which hold whole numbers."""
    exact = points.astype(np.float64)

    def split(members: np.ndarray) -> tuple:
        """A nested pair of balls, or the members of one that is not split."""
        owner = anchors(exact[members]) if len(members) > SMALL else np.zeros(1, dtype=np.int64)
        if not owner.any():
            return (members,)
        groups = [members[owner == a] for a in range(owner.max() + 1)]
        centre = np.array([exact[g].mean(axis=0) for g in groups])
        radius = np.array([distances(exact[g], c).max() for g, c in zip(groups, centre, strict=True)])
        count, balls = np.array([len(g) for g in groups], dtype=np.float64), [split(g) for g in groups]
        width = distances(centre[:, None], centre[None]) + radius[:, None] + radius[None]  # of the ball around two
        np.fill_diagonal(width, np.inf)
        for _ in range(len(groups) - 1):
            a, b = divmod(int(width.argmin()), len(groups))
            balls[a], balls[b] = (balls[a], balls[b]), None
            radius[a] = width[a, b] / 2
            centre[a] = (count[a] * centre[a] + count[b] * centre[b]) / (count[a] + count[b])
            count[a] += count[b]
            gone = np.isinf(width[a])
            gone[[a, b]] = True
            width[a] = np.where(gone, np.inf, distances(centre, centre[a]) + radius + radius[a])
            width[:, a] = width[a]
            width[b] = width[:, b] = np.inf
        return balls[a]

    inside, runs, order = [], [], []

    def lay(ball: tuple, at: int) -> int:
        """Number a ball and those inside; its points stand together from `at` on. Returns their end."""
        number = len(runs)
        runs.append(at)
        inside.append((-1, -1))
        if len(ball) == 1:
            order.append(ball[0])
            end = at + len(ball[0])
        else:
            middle = lay(ball[0], at)
            inside[number] = (number + 1, len(runs))
            end = lay(ball[1], middle)
        runs[number] = (at, end)
        return end

    lay(split(np.arange(len(points))), 0)
    order = np.concatenate(order)
    (start, end), (left, right) = np.array(runs).T, np.array(inside).T
    points, exact = points[order], exact[order]
    total = np.concatenate([np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points, axis=0, dtype=np.int64)])
    sums = total[end] - total[start]
    centre = sums / (end - start)[:, None]
    radius = np.array([distances(exact[a:b], c).max() for a, b, c in zip(start, end, centre, strict=True)])
    return Tree(order, points, start, end, left, right, radius, sums)


def owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The balls that lie wholly with one entry, and that entry; then the small balls that
    don't, and which entries may be nearest to some of their points.

    An entry leaves a ball's list when another one is nearer to every place in the ball.
    Of equal entries only the first is on the list.
    """
    exact = entries.astype(np.float64)
    apart = distances(exact[:, None], exact[None])
    lists = ((apart == 0).argmax(axis=1) == np.arange(len(entries)))[None]
    balls, done, open_ = np.zeros(1, dtype=np.int64), [], []
    while len(balls):
        centre = tree.sums[balls] / (tree.end - tree.start)[balls, None]
        away = np.where(lists, ((centre[:, None] - exact[None]) ** 2).sum(axis=-1), np.inf)
        best = away.argmin(axis=1)
        least = away[np.arange(len(balls)), best][:, None]
        reach = 2 * tree.radius[balls, None] * apart[best]
        lists = lists & (away - least <= reach + 1e-9 * (least + reach + 1))  # with room for rounding
        alone, leaf = lists.sum(axis=1) == 1, tree.left[balls] < 0
        done.append((balls[alone], best[alone]))
        open_.append((balls[~alone & leaf], lists[~alone & leaf]))
        deeper = ~alone & ~leaf
        balls = np.concatenate([tree.left[balls[deeper]], tree.right[balls[deeper]]])
        lists = np.concatenate([lists[deeper], lists[deeper]])
    owned, small = (tuple(map(np.concatenate, zip(*found, strict=True))) for found in (done, open_))
    return *owned, *small


def members(tree: Tree, balls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of several balls, and for each of them the place of its ball in `balls`."""
    sizes = (tree.end - tree.start)[balls]
    of = np.repeat(np.arange(len(balls)), sizes)
    return np.arange(len(of)) + (tree.start[balls] - np.cumsum(sizes) + sizes)[of], of


def nearest(points: np.ndarray, lists: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each point the nearest entry on its list, the first of equals; exact for whole numbers."""
    point, entry = np.nonzero(lists)
    first = np.flatnonzero(np.diff(point, prepend=-1))
    if not len(first):
        return point
    square = ((points[point] - entries[entry]) ** 2).sum(axis=1)
    least = np.minimum.reduceat(square, first)
    return np.minimum.reduceat(np.where(square == least[point], entry, len(entries)), first)


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point, in its place before the tree was built, its nearest entry and the
    squared distance to it."""
    balls, owner, small, lists = owners(tree, entries)
    codes = np.zeros(len(tree.points), dtype=np.int64)
    at, of = members(tree, balls)
    codes[at] = owner[of]
    at, of = members(tree, small)
    codes[at] = nearest(tree.points[at], lists[of], entries)
    away = ((tree.points - entries[codes]) ** 2).sum(axis=1)
    back = np.argsort(tree.order)
    return codes[back], away[back]


def totals(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry the number and the sum of the points that are nearest to it. Balls
    that lie with one entry give theirs without a look at their points."""
    balls, owner, small, lists = owners(tree, entries)
    at, of = members(tree, small)
    codes = np.concatenate([owner, nearest(tree.points[at], lists[of], entries)])
    count, sums = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
    np.add.at(count, codes, np.concatenate([(tree.end - tree.start)[balls], np.ones(len(at), dtype=np.int64)]))
    np.add.at(sums, codes, np.concatenate([tree.sums[balls], tree.points[at]]))
    return count, sums
