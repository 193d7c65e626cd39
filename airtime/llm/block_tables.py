"""Cheapest edits that give a conversation a regular order of roles, by table lookup.

Allowed is nothing, or an optional system turn and then pairs of user and assistant. A turn may be kept (free), given the
role user or assistant (3) or deleted (4); an empty user or assistant turn may be inserted anywhere (3). Blank and repeated
turns must go, and a truncated turn that stays costs 3 more.

The costs of finishing from each state of the role pattern form a vector. Less its first entry, it takes only a few values
("shapes"), so all its changes can be worked out in advance: for every shape and every block of ``BLOCK`` turns, a table
holds the shape and the cost before the block (the method of the Four Russians). A conversation is read from its end,
one lookup for each block. The edits of a block are then read off forwards between its known shapes, which finds the
first in alphabetical order of equally cheap ones.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: An edit is written as its letter and the initial of the role that it leaves; a deletion leaves none.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLOCK = 4
#: A turn: its role (s, u, a, or x for any other) and how it stands: whole, truncated, or to be deleted.
ROLES, WHOLE, TRUNCATED = "suax", 0, 1
GONE = 2 * len(ROLES)
TURNS = GONE + 1
#: States of the pattern: at the start, after system, after user, after assistant. What a user or assistant turn leads to:
START = 0
STATES = 4
FOLLOWING = (2, 2, 3, 2)
#: The initial of the turn that leads to a state.
LEFT_BY = "-sua"


def turn_code(role: str, truncated: bool) -> int:
    return 2 * ROLES.index(role) + truncated


def _kept(state: int, role: str) -> int | None:
    """The state after keeping a turn of this role, or None where it does not fit."""
    if role == "s":
        return 1 if state == START else None
    return FOLLOWING[state] if role == LEFT_BY[FOLLOWING[state]] else None


def _edits(state: int, turn: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: letter, cost to the end, next state. Insertions before it are not among them."""
    out = [(DELETE, 4 + after[state], state)]
    if turn != GONE:
        extra, role = 3 * (turn % 2), ROLES[turn // 2]
        if (kept := _kept(state, role)) is not None:
            out.append((KEEP, extra + after[kept], kept))
        out.append((REROLE, 3 + extra + after[FOLLOWING[state]], FOLLOWING[state]))
    return out


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(STATES):
        costs = [min(c, 3 + costs[FOLLOWING[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from before a turn, given those from after it."""
    return _with_insertions([min(cost for _, cost, _ in _edits(state, turn, after)) for state in range(STATES)])


class BlockTables:
    """All shapes of cost vectors, and what each block of turns does to them."""

    def __init__(self):
        # With nothing left, the pattern may stop at the start or after an assistant turn.
        end = _with_insertions([0, 1000, 1000, 0])
        self.shapes, steps = [end], []
        for shape in self.shapes:
            row = []
            for turn in range(TURNS):
                costs = _before(turn, shape)
                earlier = tuple(c - costs[0] for c in costs)
                if earlier not in self.shapes:
                    self.shapes.append(earlier)
                row.append((self.shapes.index(earlier), costs[0]))
            steps.append(row)
        self.step = np.array(steps)
        shape, cost = np.arange(len(steps))[:, None], np.zeros((len(steps), 1), int)
        for _ in range(BLOCK):
            # One more turn in front of each block; its code becomes the leading digit.
            cost = (self.step[shape, :, 1] + cost[..., None]).swapaxes(1, 2).reshape(len(steps), -1)
            shape = self.step[shape, :, 0].swapaxes(1, 2).reshape(len(steps), -1)
        self.shape, self.cost = shape, cost

    def blocks(self, turns: np.ndarray) -> list[int]:
        """The codes of the whole blocks at the end of a run of turns, last first; what is left at its front has single steps."""
        whole = turns[len(turns) % BLOCK:].reshape(-1, BLOCK)
        return (whole @ TURNS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist()

    def shapes_before(self, turns: np.ndarray) -> np.ndarray:
        """For each shape after a run of turns, the shape before it."""
        shape = np.arange(len(self.shapes))
        for block in self.blocks(turns):
            shape = self.shape[shape, block]
        for turn in turns[:len(turns) % BLOCK][::-1]:
            shape = self.step[shape, turn, 0]
        return shape

    def edits(self, turns: np.ndarray, shape: int, state: int, last: bool) -> tuple[list[str], int, int]:
        """The edits of each turn with insertions before it, the state after the run, and the cost of the run.

        ``shape`` is the one after the run and ``state`` the one before it. Insertions at the end of the ``last`` run belong to
        its last turn.
        """
        after = [shape]
        for block in self.blocks(turns):
            after.append(int(self.shape[after[-1], block]))
        out, cost, front = [], 0, len(turns) % BLOCK
        runs = [tuple(turns[:front].tolist())] + [tuple(x) for x in turns[front:].reshape(-1, BLOCK).tolist()]
        for run, known in zip(runs, reversed(after)):
            found, state, paid = self._run(run, known, state)
            out += found
            cost += paid
        if last and state not in (START, 3):
            missing = ("Ia",) if state == 2 else ("Iu", "Ia")
            out[-1] += "".join(missing)
            state, cost = 3, cost + 3 * len(missing)
        return out, state, cost

    @cache
    def _run(self, turns: tuple[int, ...], shape: int, state: int) -> tuple[list[str], int, int]:
        """The first of the cheapest edits of at most ``BLOCK`` turns."""
        costs = [self.shapes[shape]]
        for turn in reversed(turns):
            costs.append(_before(turn, costs[-1]))
        out, begun = [], costs[-1][state]
        for turn, after in zip(turns, reversed(costs[:-1])):
            now, letters = _before(turn, after), ""
            while True:
                choices = _edits(state, turn, after)
                choices.append((INSERT, 3 + now[FOLLOWING[state]], FOLLOWING[state]))
                letter, _, state = min(c for c in choices if c[1] == now[state])
                letters += letter if letter == DELETE else letter + LEFT_BY[state]
                if letter != INSERT:
                    break
            out.append(letters)
        return out, state, begun - costs[0][state]


@cache
def tables() -> BlockTables:
    """The tables of this process, built on first use."""
    return BlockTables()
