"""Running independent Spark actions at the same time.

Several writes of one job (aggregate tables, the quarantine and the
accepted rows) do not depend on each other.  Submitting them from a few
driver threads lets the scheduler overlap their stages, instead of paying
each job's fixed start-up and commit time one after the other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any


def run_all(actions: list[Callable[[], Any]], max_workers: int = 6) -> list[Any]:
    """Run the actions concurrently; re-raise the first failure."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
