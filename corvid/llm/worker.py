"""What the tasks of one Python worker share."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_latest: list[tuple[Callable, Any, Any]] = []


def shared(make: Callable[[Any], Any], given: Any) -> Any:
    """The worker's ``make(given)``, so that tasks which follow one another share what it has
    learnt. Only the latest is kept: memory doesn't add up over the stages of a job."""
    if not _latest or _latest[0][0] is not make or _latest[0][1] != given:
        _latest.clear()
        _latest.append((make, given, make(given)))
    return _latest[0][2]
