"""Running independent Spark actions side by side.

Small result tables each cost one job whose time is mostly fixed driver
overhead; submitting them from a few threads lets the cluster's task slots
overlap them.  Spark's scheduler accepts jobs from several threads of one
application.  Every action's exception is raised to the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_WORKERS = 8


def run_all(actions: dict[str, Callable[[], T]], workers: int = DEFAULT_WORKERS) -> dict[str, T]:
    """Run every action, ``workers`` at a time; results keep the given order."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(actions)))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}
