"""A trie of integer sequences, stored as a ternary search tree (Bentley and Sedgewick, 1997).

The children of a trie node form a binary search tree ordered by symbol and linked by ``lower`` and
``higher``; ``equal`` links a node to the root of the search tree of its own children. All operations are
iterative, so sequence length is not bounded by the recursion limit.
"""

from collections.abc import Iterator, Sequence

ROOT = 0
# No link points to the root, so its index doubles as the null link.
_NULL_LINK = ROOT


class TernarySearchTree:
    """A trie built from ``keys``. Nodes are indexed from ``ROOT``, which represents the empty sequence.

    If the keys are sorted, inserting the median first keeps the height of the search trees logarithmic.
    ``ends`` holds the terminal node of each key, and ``symbols`` holds the last symbol of each node's prefix.
    """

    def __init__(self, keys: Sequence[Sequence[int]]):
        self.symbols = [-1]
        self.lower = [_NULL_LINK]
        self.equal = [_NULL_LINK]
        self.higher = [_NULL_LINK]
        self.ends = [ROOT] * len(keys)
        for index in _median_first_order(len(keys)):
            self.ends[index] = self._insert(keys[index])

    def __len__(self) -> int:
        return len(self.symbols)

    def descend(self) -> Iterator[tuple[int, int]]:
        """Yield ``(node, parent)`` for each non-root trie node, visiting parents before their children."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != _NULL_LINK:
                yield node, parent
                stack += (
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                )

    def _insert(self, key: Sequence[int]) -> int:
        node = ROOT
        for symbol in key:
            links, prev_node = self.equal, node
            while (node := links[prev_node]) != _NULL_LINK and symbol != self.symbols[
                node
            ]:
                links = self.lower if symbol < self.symbols[node] else self.higher
                prev_node = node
            if node == _NULL_LINK:
                node = links[prev_node] = len(self.symbols)
                self.symbols.append(symbol)
                for links in (self.lower, self.equal, self.higher):
                    links.append(_NULL_LINK)
        return node


def _median_first_order(count: int) -> Iterator[int]:
    """Yield the indices in ``[0, count)``, with the midpoint of each range before the indices of its two halves."""
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += (start, middle), (middle + 1, end)
