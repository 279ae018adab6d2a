"""A bounded memory of computed values for strings that come up again and again."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Remembered(dict):
    """``memory[key]`` is ``compute(key)``, remembered for short keys used of late.

    When ``limit`` keys are held they become the older half; a key found there moves back,
    and the rest goes when the newer half is full again.
    """

    def __init__(self, compute: Callable[[str], Any], limit: int, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, key: str) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
