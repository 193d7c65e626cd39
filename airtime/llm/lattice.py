"""Cells of vectors by random projections onto the E8 lattice, in several tables.

Each table projects a unit vector to one or more blocks of eight numbers and rounds every block to the nearest point of
E8, the densest packing of eight dimensions. The points together name the vector's cell. As close vectors can fall on
either side of a border, each block also probes its second nearest point, one of the 240 neighbours of the nearest.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

#: Width of a lattice cell against the spread of projected unit vectors.
WIDTH = 1.6
#: One block brings two unrelated vectors into one cell with a chance of one in so many, measured on random vectors.
CELLS_PER_BLOCK = 1164
#: Chance that no table brings together two vectors exactly at the threshold.
MISS = 1e-3

#: The shortest vectors of E8: two entries of one, or eight of a half with an even number of minus signs.
_PAIRS = [(i, a, j, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
_HALVES = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
NEIGHBOURS = np.array([[a if k == i else b if k == j else 0 for k in range(8)] for i, a, j, b in _PAIRS] + _HALVES, np.float32)


def _even(points: np.ndarray) -> np.ndarray:
    """The nearest whole points with an even sum: if the rounded sum is odd, the entry nearest a half goes the other way."""
    near = np.rint(points)
    odd = near.sum(axis=-1) % 2 != 0
    rest = points[odd] - near[odd]
    at = np.abs(rest).argmax(axis=-1)[:, None]
    fixed = near[odd]
    np.put_along_axis(fixed, at, np.take_along_axis(fixed, at, -1) + np.where(np.take_along_axis(rest, at, -1) < 0, -1, 1), -1)
    near[odd] = fixed
    return near


def nearest(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: the better of the nearest even whole point and the nearest such point plus a half."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=-1) < ((points - whole) ** 2).sum(axis=-1)
    return np.where(closer[..., None], half, whole)


def two_nearest(points: np.ndarray) -> np.ndarray:
    """Codes of the nearest and the second nearest lattice point of each row, as two columns."""
    first = nearest(points)
    second = first + NEIGHBOURS[((points - first) @ NEIGHBOURS.T).argmax(axis=-1)]
    doubled = (2 * np.stack([first, second], axis=-2)).astype(np.int64).view(np.uint64)
    code = np.zeros(doubled.shape[:-1], np.uint64)
    for k in range(8):
        code = _mixed(code ^ doubled[..., k])
    return code


def _mixed(code: np.ndarray) -> np.ndarray:
    code = code * np.uint64(0x9E3779B97F4A7C15)
    return code ^ (code >> np.uint64(29))


def meeting_chance(similarity: float, blocks: int) -> float:
    """How often one table brings together two vectors of this cosine, from simulated projections."""
    random = np.random.default_rng(8)
    a, other = random.normal(size=(2, 20_000, 8))
    b = similarity * a + math.sqrt(1 - similarity ** 2) * other
    offset = random.uniform(0, 2, (20_000, 8))
    ours, theirs = (two_nearest((x / WIDTH + offset).astype(np.float32)) for x in (a, b))
    return float((ours[:, :, None] == theirs[:, None, :]).any(axis=(1, 2)).mean()) ** blocks


class LatticeTables:
    """Cells of unit vectors for a table of ``rows`` vectors.

    A table has so many blocks that its cells outnumber the vectors, and there are so many tables that two vectors at the
    threshold share a cell in one of them but for a chance of ``MISS``.
    """

    def __init__(self, rows: int, similarity: float):
        self.blocks = max(1, math.ceil(math.log(max(rows, 1)) / math.log(CELLS_PER_BLOCK)))
        chance = min(meeting_chance(similarity, self.blocks), 1 - 1e-9)
        self.tables = math.ceil(math.log(MISS) / math.log1p(-chance))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """A row of cell codes for each unit vector: in every table, each choice of the nearest or second nearest points."""
        random = np.random.default_rng(unit.shape[1])
        unit = unit.astype(np.float32)
        out = []
        for table in range(self.tables):
            code = np.full((len(unit), 1), unit.shape[1] << 16 | table, np.uint64)
            for _ in range(self.blocks):
                projection = random.normal(size=(unit.shape[1], 8)).astype(np.float32) / WIDTH
                points = two_nearest(unit @ projection + random.uniform(0, 2, 8).astype(np.float32))
                code = _mixed(code[:, :, None] ^ points[:, None, :]).reshape(len(unit), -1)
            out.append(code)
        return np.concatenate(out, axis=1).view(np.int64)
