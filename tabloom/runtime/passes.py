"""Batch aggregation requests from multiple iterative fits into shared passes over a table."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable
from itertools import chain
from typing import Any, Protocol, TypeVar

# Soft limit on the result size of one pass, measured in ``AggregationRequest.cells``.
CELLS_PER_PASS = 12 << 20

Result = TypeVar("Result")


class AggregationRequest(Protocol):
    """A full-table aggregation requested by an iterative fit."""

    @property
    def cells(self) -> int:
        """The number of elements in the aggregation result."""


def run_in_shared_passes(
    fits: Iterable[Generator[AggregationRequest, Any, Result]],
    aggregate_fn: Callable[[list], Iterable],
    cells_per_pass: int | None = None,
) -> list[Result]:
    """Run generators that yield requests and receive responses, and return their results in input order.

    ``aggregate_fn`` evaluates a batch of requests in one pass, so the pass count is that of the longest fit rather
    than the sum over all fits. Later fits are deferred only when a batch reaches the result size limit.
    """
    unstarted = enumerate(fits)
    pending = {}
    results = {}

    def advance(fit_id: int, fit: Generator, response: Any) -> bool:
        try:
            pending[fit_id] = fit, fit.send(response)
        except StopIteration as stop:
            pending.pop(fit_id, None)
            results[fit_id] = stop.value
        return fit_id in pending

    while True:
        scheduled, n_cells = [], 0
        for fit_id in chain(
            list(pending),
            (fit_id for fit_id, fit in unstarted if advance(fit_id, fit, None)),
        ):
            scheduled.append(fit_id)
            n_cells += pending[fit_id][1].cells
            if n_cells >= (cells_per_pass or CELLS_PER_PASS):
                break
        if not scheduled:
            return [results[fit_id] for fit_id in sorted(results)]
        for fit_id, response in zip(
            scheduled,
            aggregate_fn([pending[fit_id][1] for fit_id in scheduled]),
            strict=True,
        ):
            advance(fit_id, pending[fit_id][0], response)
