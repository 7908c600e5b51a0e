"""A table of bounded size that works out its values when they are first asked for."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Remembered(dict):
    """``function`` of a text, kept for texts up to ``longest`` characters.

    When ``size`` texts are held they become the older generation, which is
    still looked up, and the generation before it goes.  Frequent texts so
    stay, and at most twice ``size`` are held.
    """

    def __init__(self, function: Callable[[str], Any], size: int, longest: int = 64):
        super().__init__()
        self.function, self.size, self.longest = function, size, longest
        self.older: dict[str, Any] = {}

    def __missing__(self, text: str) -> Any:
        value = self.older.get(text)
        if value is None:
            value = self.function(text)
            if len(text) > self.longest:
                return value
        if len(self) >= self.size:
            self.older = self.copy()
            self.clear()
        self[text] = value
        return value

    def unseen(self, texts: set[str]) -> list[str]:
        """Those of ``texts`` that are not held."""
        return [text for text in texts if text not in self and text not in self.older]

    def keep(self, values: dict[str, Any]) -> None:
        """Hold values that were worked out together."""
        if len(self) + len(values) > self.size:
            self.older = self.copy()
            self.clear()
        self.update(values)
