"""Running independent table loads of one stage side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_together(steps: list) -> list:
    """Run independent steps (each writing its own table) side by side; re-raise the first failure.

    Each step submits its own Spark jobs; running them from separate threads
    lets the scheduler overlap them instead of leaving executors idle between
    small jobs.  Every table still has a single writer.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
    return [f.result() for f in futures]
