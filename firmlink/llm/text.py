"""Small text helpers shared by the operators."""

from __future__ import annotations

import re

# A run of letters of any script.
WORD = re.compile(r"[^\W\d_]+")


def lower_in_place(text: str) -> str:
    """Lower case without moving any character; the few that would grow stay as they are."""
    lower = text.lower()
    if len(lower) == len(text):
        return lower
    return "".join(low if len(low := c.lower()) == 1 else c for c in text)
