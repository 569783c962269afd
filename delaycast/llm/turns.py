"""The cheapest edits that make the turns of a conversation alternate.

Turns are aligned to an alternating string of roles, user and assistant, that may
begin with system and ends with assistant (Wagner and Fischer).  Aligned from
the end, strings of all lengths share one table of costs.  Only cells near its
diagonal are computed (Ukkonen): the cost of a repair found in a narrow band
proves how wide the band has to be.  Of the equally cheap repairs, traced back
for each length, the first in alphabetical order wins.

Long conversations are aligned in segments, for each role that may stand at
their borders, and the cheapest segments are put together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
SEGMENT = 256
NEVER = 1 << 40
OTHER = {"u": "a", "a": "u"}


class _Table:
    """Costs of aligning the last turns to the last roles of a string that ends with ``end``.

    ``rows[i][band + d]`` is for turn i and all after it, and d more roles than turns.
    """

    def __init__(self, turns: str, end: str, closing: bool, band: int):
        n = len(turns)
        self.turns, self.end, self.band = turns, end, band
        more = np.arange(-band, band + 1)
        odd = more % 2 == 1
        row = np.where(more == 0, 0, np.where((more > 0) & closing, INSERT * more, NEVER))
        self.rows = [row]
        for left, turn in enumerate(reversed(turns), start=1):
            own = turn.lower()
            matches = (odd == (left % 2 == 0)) == (own == end) if own in OTHER else np.zeros(len(more), bool)
            kept = row + np.where(matches, 0, REROLE) + TRUNCATED * turn.isupper()
            kept[:max(0, band - left + 1)] = NEVER  # no role left to keep it for
            row = np.minimum(kept, np.append(row[1:], NEVER) + DELETE)
            row = np.minimum.accumulate(row - INSERT * more) + INSERT * more
            row[:max(0, band - left)] = NEVER
            self.rows.append(row)
        self.rows.reverse()

    def role(self, length: int) -> str:
        """The first role of a string of this length."""
        return self.end if length % 2 else OTHER[self.end]

    def cheapest(self, first: str, i: int = 0) -> tuple[int, list[int]]:
        """The least cost from turn i on for strings that begin with ``first``, and their lengths."""
        left = len(self.turns) - i
        lengths = [m for m in range(max(1, left - self.band), left + self.band + 1) if self.role(m) == first]
        costs = [int(self.rows[i][m - left + self.band]) for m in lengths]
        least = min(costs, default=NEVER)
        return least, [m for m, cost in zip(lengths, costs, strict=True) if cost == least < NEVER]

    def edits(self, length: int, i: int = 0) -> str:
        """The alphabetically first of the cheapest edits for a string of this length."""
        out, n = [], len(self.turns)
        while i < n or length:
            at = length - (n - i) + self.band
            cost = self.rows[i][at]
            if i < n and at < 2 * self.band and self.rows[i + 1][at + 1] + DELETE == cost:
                out.append("D")
                i += 1
            elif length and at and self.rows[i][at - 1] + INSERT == cost:
                out.append("I")
                length -= 1
            else:
                out.append("K" if self.turns[i].lower() == self.role(length) else "R")
                i, length = i + 1, length - 1
        return "".join(out)


def _ways(turns: str, before: str, tables: list[_Table]) -> dict[str, tuple[int, str]]:
    """The best edits of a segment by the last role after it; ``before`` is the last role until then, if any."""
    found = {before: [(DELETE * len(turns), "D" * len(turns))]}
    systems = [i for i, turn in enumerate(turns) if turn in "sS"] if not before else []
    for i in systems:
        cost = DELETE * (len(turns) - 1) + TRUNCATED * turns[i].isupper()
        found.setdefault("s", []).append((cost, "D" * i + "K" + "D" * (len(turns) - i - 1)))
    for table in tables:
        starts = [(0, "", 0, "a" if before == "u" else "u")]
        starts += [(DELETE * i + TRUNCATED * turns[i].isupper(), "D" * i + "K", i + 1, "u") for i in systems]
        ends = [(spent + table.cheapest(first, i)[0], done, i, first) for spent, done, i, first in starts]
        least = min(cost for cost, *_ in ends)
        for cost, done, i, first in ends:
            if cost == least < NEVER:
                found.setdefault(table.end, []).extend((cost, done + table.edits(m, i)) for m in table.cheapest(first, i)[1])
    return {end: min(ways) for end, ways in found.items()}


def _segment(turns: str, befores: str | list[str], closing: bool) -> dict[str, dict[str, tuple[int, str]]]:
    """``_ways`` for each possible role before the segment, in a band that is proven wide enough."""
    least, band = TRUNCATED * sum(map(str.isupper, turns)), 2
    while True:
        tables = [_Table(turns, end, closing, band) for end in ("a" if closing else "ua")]
        ways = {before: _ways(turns, before, tables) for before in befores}
        # Each turn too many or too few costs at least 2 more than keeping all.
        needed = max((cost - least) // 2 for ends in ways.values() for end, (cost, _) in ends.items() if end in OTHER)
        if needed <= band:
            return ways
        band = min(needed, 2 * band)


@lru_cache(maxsize=1 << 16)
def repair(turns: str) -> tuple[int, str]:
    """Cost and edits for a conversation of one letter a turn.

    Letters are u, a and s for the roles and o for any other, upper-case if the
    text is truncated, and x for turns that have to go.  Edits are D (delete),
    I (insert), K (keep) and R (change the role).
    """
    free = turns.replace("x", "")
    parts = [free[i:i + SEGMENT] for i in range(0, len(free), SEGMENT)] or [""]
    after, chosen = {"": (0, ""), "a": (0, "")}, []
    for at in range(len(parts) - 1, -1, -1):
        ways = _segment(parts[at], ["", "s", "u", "a"] if at else [""], at == len(parts) - 1)
        # Two ways from the same role never have equal edits, so those of this segment settle ties.
        best = {before: min((cost + after[end][0], edits, end) for end, (cost, edits) in ends.items() if end in after)
                for before, ends in ways.items() if any(end in after for end in ends)}
        chosen.append(best)
        after = best
    cost, edits, role = after[""][0], [], ""
    for best in reversed(chosen):
        edits.append(best[role][1])
        role = best[role][2]
    letters, out = iter("".join(edits)), []
    for turn in turns:
        if turn == "x":
            out.append("D")
        else:
            while (letter := next(letters)) == "I":
                out.append(letter)
            out.append(letter)
    return cost + DELETE * turns.count("x"), "".join(out) + "".join(letters)


def roles_after(edits: str) -> list[str | None]:
    """The role that each edit leaves, null for deleted turns."""
    length = len(edits) - edits.count("D")
    out, place = [], -(length % 2)
    for letter in edits:
        if letter == "D":
            out.append(None)
        else:
            out.append("system" if place < 0 else ("user", "assistant")[place % 2])
            place += 1
    return out
