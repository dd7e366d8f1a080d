"""Run-date checks done on the Spark driver before a stage reads anything."""

from __future__ import annotations

import datetime as _dt
import re

_RUN_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def is_valid_run_date(text: object) -> bool:
    """True for zero-padded ``YYYY-MM-DD`` text that names a real date."""
    if not isinstance(text, str) or not _RUN_DATE.fullmatch(text):
        return False
    try:
        _dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def require_run_date(text: object) -> str:
    """Return the run date unchanged, or raise before any input is read."""
    if not is_valid_run_date(text):
        raise ValueError(f"run date must be a real date written as YYYY-MM-DD, got {text!r}")
    return str(text)
