"""Column names for intermediate results."""

from __future__ import annotations

from collections.abc import Iterable


def fresh_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no taken name equals it in any case."""
    used = {x.lower() for x in taken}
    while name.lower() in used:
        name += "_"
    return name
