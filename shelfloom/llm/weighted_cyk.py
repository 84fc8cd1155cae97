"""Weighted CYK parsing with a repair grammar in Chomsky normal form.

A span's chart *cell* maps each nonterminal to the minimum ``(cost, audit)`` for deriving that span.
Costs are added and audits are concatenated. Insertions have a positive cost, so one audit of a span
is never a prefix of another of equal cost, and combining minimal subparses gives the minimal parse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import zip_longest

Cell = dict[str, tuple[int, str]]

_CELL_CACHE_SIZE = 50_000


class Parser:
    """Weighted CYK parser with a memoized chart.

    ``rules`` are ``(head, left, right)`` triples, ``leaves`` maps each input symbol to its cell,
    and ``insertions`` is the cell for a single inserted terminal. The chart is keyed by span
    content instead of position, so identical spans are parsed once, even across inputs.
    """

    def __init__(
        self,
        rules: Iterable[tuple[str, str, str]],
        leaves: Mapping[str, Cell],
        insertions: Cell,
    ):
        self._rules = list(rules)
        self._inserted = dict(insertions)
        while self._improve(self._inserted, self._inserted, self._inserted):
            pass
        self._leaves = {
            symbol: self._closed(dict(cell)) for symbol, cell in leaves.items()
        }
        self._chart: dict[str, Cell] = {}

    def parse(self, symbols: str) -> Cell:
        """Return the cell for ``symbols``, evaluating every split of every span bottom-up."""
        if not 0 < len(self._chart) < _CELL_CACHE_SIZE:
            self._chart = {"": self._inserted, **self._leaves}
        chart = self._chart
        if symbols in chart:
            return chart[symbols]
        for length in range(2, len(symbols) + 1):
            for start in range(len(symbols) - length + 1):
                if (span := symbols[start : start + length]) not in chart:
                    splits = (
                        (chart[span[:i]], chart[span[i:]]) for i in range(1, length)
                    )
                    chart[span] = self._combined(splits)
        return chart[symbols]

    def parse_in_windows(self, symbols: str, width: int) -> Cell:
        """Parse in linear time by using a single split point for spans longer than ``width``.

        The result matches ``parse`` if the grammar has a nonterminal for every substring of a
        sentence and a rule for every split point of that substring.
        """
        starts = range(0, max(len(symbols), 1), width)
        cells = [self.parse(symbols[start : start + width]) for start in starts]
        while len(cells) > 1:
            pairs = zip_longest(cells[::2], cells[1::2])
            cells = [
                left if right is None else self._combined([(left, right)])
                for left, right in pairs
            ]
        return cells[0]

    def _combined(self, splits: Iterable[tuple[Cell, Cell]]) -> Cell:
        cell: Cell = {}
        for left, right in splits:
            self._improve(cell, left, right)
        return self._closed(cell)

    def _closed(self, cell: Cell) -> Cell:
        """Compute the insertion closure: apply rules with one inserted child to a fixed point."""
        inserted = self._inserted
        while self._improve(cell, inserted, cell) | self._improve(cell, cell, inserted):
            pass
        return cell

    def _improve(self, cell: Cell, left: Cell, right: Cell) -> bool:
        improved = False
        for head, left_symbol, right_symbol in self._rules:
            if left_symbol in left and right_symbol in right:
                (left_cost, left_audit), (right_cost, right_audit) = (
                    left[left_symbol],
                    right[right_symbol],
                )
                candidate = left_cost + right_cost, left_audit + right_audit
                if head not in cell or candidate < cell[head]:
                    cell[head], improved = candidate, True
        return improved
