"""Single-task matching of a whole market (connected owners in one period) or an amount range of a larger market."""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Queue(NamedTuple):
    is_left: bool
    owner: object
    amount: float


def match_market(rows: pa.Table, tolerance: float) -> pa.Table:
    """Return a market's pairs (``left_id``, ``right_id``), matched greedily by amount difference, left id, right id.

    ``rows`` has ``is_left``, ``owner``, ``amount``, ``id`` and the id's ``rank``, once per linked ``partner``.
    """
    return _match_within_bounds(rows, tolerance, -math.inf, math.inf)


def match_amount_range(rows: pa.Table, tolerance: float) -> pa.Table:
    """Return the ``match_market`` pairs that can be determined from one contiguous amount range alone.

    Rows outside the range may lie exactly on either boundary, unless ``is_lowest`` or ``is_highest`` marks that
    boundary as the end of the market.
    """
    amounts = list(filter(math.isfinite, rows["amount"].to_pylist()))
    low = -math.inf if any(rows["is_lowest"].to_pylist()) else min(amounts, default=0)
    high = math.inf if any(rows["is_highest"].to_pylist()) else max(amounts, default=0)
    return _match_within_bounds(rows, tolerance, low, high)


def _match_within_bounds(
    rows: pa.Table, tolerance: float, low: float, high: float
) -> pa.Table:
    rows = rows.sort_by("rank")
    pairs = list(_Market(rows, tolerance).pairs(low, high))
    left_indices, right_indices = (
        pa.array([pair[side] for pair in pairs], pa.int64()) for side in (0, 1)
    )
    return pa.table(
        {
            "left_id": rows["id"].take(left_indices),
            "right_id": rows["id"].take(right_indices),
        }
    )


class _Market:
    """Matching state: queues of unmatched row indices, and each owner's unmatched amounts in ascending order."""

    def __init__(self, rows: pa.Table, tolerance: float) -> None:
        self._tolerance = tolerance
        self._queues = defaultdict(deque)
        self._amounts = defaultdict(list)
        self._partners = defaultdict(set)
        columns = (
            rows[name].to_pylist()
            for name in ("rank", "is_left", "owner", "amount", "partner")
        )
        previous_rank = None
        for row_index, (rank, is_left, owner, amount, partner) in enumerate(
            zip(*columns)
        ):
            self._partners[is_left, owner].add(partner)
            if rank != previous_rank and math.isfinite(amount):
                self._queues[_Queue(is_left, owner, amount)].append(row_index)
            previous_rank = rank
        for is_left, owner, amount in sorted(self._queues):
            self._amounts[is_left, owner].append(amount)

    def pairs(self, low: float, high: float) -> Iterator[tuple[int, int]]:
        """Yield matched row indices by following a nearest-neighbour chain until two queues are mutual best matches.

        No better pair exists for the head of either queue. A queue that could have an equally close match at or
        beyond ``low`` or ``high`` is left unresolved, as is every queue that depends on it.
        """
        unresolved: set[_Queue] = set()
        for start in self._queues:
            while (
                self._queues[start] and start not in unresolved and self._choice(start)
            ):
                chain = [start]
                while chain and (nearest := self._choice(chain[-1])):
                    amount = chain[-1].amount
                    if nearest in unresolved or min(amount - low, high - amount) <= abs(
                        nearest.amount - amount
                    ):
                        unresolved.update(chain)
                        break
                    if chain[-2:-1] == [nearest]:
                        right, left = sorted((chain.pop(), chain.pop()))
                        yield self._take(left), self._take(right)
                    else:
                        chain.append(nearest)

    def _choice(self, queue: _Queue) -> _Queue | None:
        candidates = []
        for partner in self._partners[queue.is_left, queue.owner]:
            amounts = self._amounts[not queue.is_left, partner]
            insertion_point = bisect_left(amounts, queue.amount)
            for amount in amounts[max(0, insertion_point - 1) : insertion_point + 1]:
                if (gap := abs(amount - queue.amount)) <= self._tolerance:
                    candidate = _Queue(not queue.is_left, partner, amount)
                    candidates.append((gap, self._queues[candidate][0], candidate))
        return min(candidates)[-1] if candidates else None

    def _take(self, queue: _Queue) -> int:
        head = self._queues[queue].popleft()
        if not self._queues[queue]:
            amounts = self._amounts[queue.is_left, queue.owner]
            del amounts[bisect_left(amounts, queue.amount)]
        return head
