"""Safe column names and SQL literals for JSON keys and categories, which can contain arbitrary text."""

from __future__ import annotations

import re
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name so that Spark reads dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as a hex-encoded SQL literal, unaffected by quoting or variable substitution settings."""
    return f"string(X'{text.encode().hex()}')"


def plain_name(text: str) -> str:
    """Sanitize a name by replacing each run of characters that would need quoting with one underscore."""
    return re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_") or "blank"


def snake_case(text: str) -> str:
    """Sanitize ``text`` with ``plain_name`` and convert it to snake_case."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", plain_name(text)).lower()


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that collide with earlier or ``taken`` names. Case-insensitive, like Spark."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
