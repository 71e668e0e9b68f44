"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A tile pairs a span of one token sequence with an identical span of another. The longest matches are
marked first and tiles never overlap, so matching passages are found even if they have been reordered.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_000_007

# Search length for the first pass, as a multiple of the minimum match length.
_INITIAL_SEARCH_LENGTH = 4


class Tile(NamedTuple):
    """A matching token span, given by its start offsets in the item and the document and its length."""

    item_start: int
    doc_start: int
    length: int


def find_greedy_tiles(
    item: Sequence[int], doc: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return tiles of at least ``min_match`` tokens, longest first, breaking ties by item offset, then doc offset.

    A None token never matches. Tokens are marked by setting them to None.
    """
    item, doc, tiles, search_length = (
        list(item),
        list(doc),
        [],
        _INITIAL_SEARCH_LENGTH * min_match,
    )
    while True:
        heap = [
            (-length, i, d)
            for i, d, length in _find_maximal_matches(item, doc, search_length)
        ]
        heapq.heapify(heap)
        while heap:
            neg_length, i, d = heapq.heappop(heap)
            match = Tile(i, d, -neg_length)
            unmarked_parts = list(_iter_unmarked_parts(item, doc, match))
            if unmarked_parts == [match]:
                item[i : i + match.length] = doc[d : d + match.length] = [
                    None
                ] * match.length
                tiles.append(match)
                continue
            for part in unmarked_parts:
                if part.length >= search_length:
                    heapq.heappush(
                        heap, (-part.length, part.item_start, part.doc_start)
                    )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(item: list, doc: list, search_length: int) -> Iterator[Tile]:
    """Yield all matches of at least ``search_length`` unmarked tokens that cannot be extended at either end."""
    positions_by_hash = defaultdict(list)
    for i, window_hash in _iter_rolling_hashes(item, search_length):
        positions_by_hash[window_hash].append(i)
    for d, window_hash in (
        _iter_rolling_hashes(doc, search_length) if positions_by_hash else ()
    ):
        for i in positions_by_hash.get(window_hash, ()):
            if i and d and item[i - 1] is not None and item[i - 1] == doc[d - 1]:
                continue
            length = 0
            max_length = min(len(item) - i, len(doc) - d)
            while (
                length < max_length
                and item[i + length] is not None
                and item[i + length] == doc[d + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(i, d, length)


def _iter_rolling_hashes(tokens: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of each window of ``width`` consecutive unmarked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash, run_length = 0, 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[position - width] * base_power if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield position - width + 1, window_hash


def _iter_unmarked_parts(item: list, doc: list, match: Tile) -> Iterator[Tile]:
    i, d, length = match
    for is_unmarked, offsets in groupby(
        range(length),
        lambda offset: item[i + offset] is not None and doc[d + offset] is not None,
    ):
        if is_unmarked:
            first, *rest = offsets
            yield Tile(i + first, d + first, 1 + len(rest))
