"""Run the commands of parametrized tests concurrently, since each uses only one core on small tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def precompute_for_selected_tests(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute(name)`` for each selected test that uses the fixture, and yield the futures by name.

    Call this with ``yield from`` inside the fixture.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    yield {name: pool.submit(compute, name) for name in names}
    pool.shutdown(cancel_futures=True)
