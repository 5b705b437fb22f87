"""Column-name cleanup for spreadsheet exports."""

from __future__ import annotations


def sanitize_name(name: str) -> str:
    """Make a column name safe for tables: space to ``_``, ``%`` to ``pct``,
    and ``/``, ``(`` and ``)`` removed. Other characters, case included, stay."""
    cleaned = name.replace(" ", "_").replace("%", "pct")
    for ch in "/()":
        cleaned = cleaned.replace(ch, "")
    return cleaned
