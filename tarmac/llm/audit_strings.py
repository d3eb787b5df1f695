"""Edit histories that share their beginnings, compared in logarithmic time.

A history is a node: its last letter and the history before it. Searches keep
many histories that begin alike, so nothing is copied. Each node knows its
ancestors 1, 2, 4, ... letters back and a rolling hash of its whole string. To
compare two histories, jumps over unequal hashes find the end of their longest
common prefix. Hashes may collide, so that prefix is then verified letter by
letter, up to the node where the histories become one.
"""

from __future__ import annotations

_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79


class Histories:
    """All histories of one search; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letters, self.lengths, self.hashes = [""], [0], [0]
        self.ancestors: list[tuple[int, ...]] = [()]

    def append(self, before: int, letter: str) -> int:
        """The history ``before`` with one more letter."""
        back = [before]
        while len(self.ancestors[back[-1]]) >= len(back):
            back.append(self.ancestors[back[-1]][len(back) - 1])
        self.letters.append(letter)
        self.lengths.append(self.lengths[before] + 1)
        self.hashes.append((self.hashes[before] * _BASE + ord(letter)) % _PRIME)
        self.ancestors.append(tuple(back))
        return len(self.letters) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))

    def _cut(self, node: int, length: int) -> int:
        """The first ``length`` letters of a history."""
        more = self.lengths[node] - length
        while more:
            node = self.ancestors[node][more.bit_length() - 1]
            more = self.lengths[node] - length
        return node

    def _equal(self, a: int, b: int) -> bool:
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether history ``a`` comes before ``b`` in ASCII order."""
        length = min(self.lengths[a], self.lengths[b])
        x, y = self._cut(a, length), self._cut(b, length)
        if self.hashes[x] == self.hashes[y]:
            if self._equal(x, y):
                return self.lengths[a] < self.lengths[b]
            return self.text(a) < self.text(b)
        for k in reversed(range(length.bit_length())):
            if k < len(self.ancestors[x]):
                further = self.ancestors[x][k], self.ancestors[y][k]
                if self.hashes[further[0]] != self.hashes[further[1]]:
                    x, y = further
        if self._equal(self.ancestors[x][0], self.ancestors[y][0]):
            return self.letters[x] < self.letters[y]
        return self.text(a) < self.text(b)
