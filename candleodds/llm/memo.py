"""A bounded cache for memoizing per-word computations within a task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class MemoCache(dict):
    """Memoize ``compute(key)`` as ``cache[key]``. A hit costs one dict lookup, and the cache is cleared when full.

    Keys longer than ``longest_key`` are not cached, which also bounds memory usage.
    """

    def __init__(
        self,
        compute: Callable[[Any], Any],
        capacity: int = 500_000,
        longest_key: int = 128,
    ):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = longest_key

    def __missing__(self, key: str | tuple) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
