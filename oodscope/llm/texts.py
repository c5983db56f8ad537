"""Splitting long texts so that a task holds little beside the text itself, and remembering what units encode to."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

# Characters that a task splits into words at a time.
SLAB_CHARS = 1 << 20
_FIRST_SPACE = re.compile(r"(?<! ) ")


def slabs(text: str, size: int = SLAB_CHARS) -> Iterator[str]:
    """The text in parts of about `size` characters, cut just before a run of spaces, so neither a word nor a run is cut."""
    start = 0
    while start < len(text):
        found = _FIRST_SPACE.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


class Remembered(dict):
    """Encoded ids of units of text, found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find, self.earlier = find, {}

    def __missing__(self, unit: str) -> bytes:
        found = self[unit] = self.earlier.get(unit) or self.find(unit)
        return found

    def forget(self, limit: int) -> None:
        """Keep to about `limit` units: those not used for the longest time go first."""
        if len(self) > limit // 2:
            self.earlier = dict(self)
            self.clear()
