"""Region rules: derive an event's region (``area``) from its place text.

Three rules are offered, because stored layouts derive regions differently:

- ``area_suffix``: the text from three characters after the first ``of``.  With no
  ``of`` it drops the first two characters.  This is the default rule of the
  canonical table.
- ``area_split``: the trimmed piece between the first ``of`` and the next ``of`` (or
  the end); ``'Unknown'`` when there is no ``of``.
- ``area_clean``: removes only a leading ``"<n> km <DIR> of "`` prefix and keeps any
  other place whole.

All matching is case-sensitive and counts characters, not bytes.  Each rule is a
single JVM expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it, plus the four separator controls U+001C..U+001F
# that are also counted as white space when text is stripped.
_SPACE = r"[\s\x{1C}-\x{1F}]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"

# "<number> km <N|S|E|W, one to three letters> of " at the start of a place.
_DISTANCE_PREFIX = rf"(?U)^{_SPACE}*\d+(\.\d+)?{_SPACE}*km{_SPACE}+[NSEW]{{1,3}}{_SPACE}+of{_SPACE}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def area_suffix(place: Column | str) -> Column:
    """Place from three characters after its first ``of``; else without two leading characters."""
    p = _col(place)
    return F.substr(p, F.instr(p, "of") + F.lit(3))


def area_split(place: Column | str) -> Column:
    """Trimmed text between the first ``of`` and the next one; ``'Unknown'`` without ``of``."""
    p = _col(place)
    second_piece = F.get(F.split(p, "of", -1), 1)
    return F.coalesce(strip_space(second_piece), F.lit("Unknown"))


def area_clean(place: Column | str) -> Column:
    """Place without a leading distance-and-direction prefix, trimmed; ``'Unknown'`` if empty."""
    p = _col(place)
    rest = strip_space(F.regexp_replace(p, _DISTANCE_PREFIX, ""))
    return F.coalesce(F.nullif(rest, F.lit("")), F.lit("Unknown"))


AREA_RULES = {"suffix": area_suffix, "split": area_split, "clean": area_clean}


def area(place: Column | str, mode: str = "suffix") -> Column:
    """Region by the named rule: ``suffix`` (default), ``split`` or ``clean``."""
    try:
        return AREA_RULES[mode](place)
    except KeyError:
        raise ValueError(f"unknown area mode {mode!r}; expected one of {sorted(AREA_RULES)}") from None
