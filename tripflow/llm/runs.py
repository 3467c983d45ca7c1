"""Merging of sorted, front-coded runs of strings without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the longest common prefix of two strings that share ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    step = 16
    while low + step <= high and a[low : low + step] == b[low : low + step]:
        low += step
        step *= 2
    high = min(high, low + step)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_coded(texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Each string of a sorted run as the length it shares with the one before, and its rest."""
    before = b""
    for text in texts:
        shared = common_prefix(before, text)
        yield shared, text[shared:]
        before = text


class _Head:
    """The next string of a run; ``shared`` is its common prefix with the last one put out."""

    __slots__ = ("run", "place", "text", "shared")

    def __init__(self, run: Sequence[tuple[int, bytes]]):
        self.run, self.place, self.text, self.shared = run, -1, b"", 0

    def advance(self) -> bool:
        self.place += 1
        if self.place == len(self.run):
            return False
        self.shared, rest = self.run[self.place]
        self.text = self.text[: self.shared] + rest
        return True


def merge_runs(runs: Sequence[Sequence[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs with a loser tree.

    Yields, in sorted order, the common prefix with the string before, the run and the place
    in the run. Each loser keeps the prefix that it shares with the string that beat it, so
    two strings are only compared where both differ from the last winner in the same byte.
    """
    leaves = [_Head(run) for run in runs]
    alive = [head.advance() for head in leaves]
    count = len(leaves)
    losers: list[int | None] = [None] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if not alive[a] or not alive[b]:
            return (a, b) if alive[a] else (b, a)
        x, y = leaves[a], leaves[b]
        if x.shared != y.shared:
            return (a, b) if x.shared > y.shared else (b, a)
        known = common_prefix(x.text, y.text, x.shared)
        if x.text[known : known + 1] <= y.text[known : known + 1]:
            y.shared = known
            return a, b
        x.shared = known
        return b, a

    for leaf in range(count):
        node, winner = (leaf + count) // 2, leaf
        while node and losers[node] is not None:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
        losers[node] = winner
    while count and alive[top := losers[0]]:
        head = leaves[top]
        yield head.shared, top, head.place
        alive[top] = head.advance()
        node, winner = (top + count) // 2, top
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
        losers[0] = winner
