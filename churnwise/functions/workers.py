"""State that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

HOLDER = "churnwise_worker_state"


def keep_in_worker(kind: str, version: str, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, made once per worker and version; a new version replaces the old.

    Spark reuses its Python workers, so a look-up table filled by one task serves the next.
    Every task unpickles its own copy of this package, with fresh globals and class attributes,
    so the state is held by a module that only the worker has.
    """
    kept = vars(sys.modules.setdefault(HOLDER, ModuleType(HOLDER)))
    if kept.get(kind, ("",))[0] != version:
        kept.pop(kind, None)
        kept[kind] = (version, build())
    return kept[kind][1]
