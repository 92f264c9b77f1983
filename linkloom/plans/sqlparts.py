"""DuckDB expressions that restate the cleaning rules, for reference SQL.

Each reference query beside a job restates what that job returns as plain
SQL over the same tables, so the tests can compare the two engines. These
helpers keep the field rules (trim, NULL handling, name key, hash) written
once.
"""

from __future__ import annotations


def trim(x: str) -> str:
    """Strip characters U+0000 to U+0020 from both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def name(x: str) -> str:
    """Trimmed name, NULL read as empty."""
    return f"coalesce({trim(x)}, '')"


def ident(x: str) -> str:
    """Trimmed id, NULL read as ``'0'``."""
    return f"coalesce({trim(x)}, '0')"


def key(x: str) -> str:
    """Name key: trimmed name lower-cased with U+0020 removed."""
    return f"replace(lower({name(x)}), ' ', '')"


def hash32(k: str) -> str:
    """Java ``String.hashCode`` of a key over its UTF-16 code units.

    Code points above U+FFFF are folded as their two surrogate units:
    ``h * 31 * 31 + high * 31 + low``.
    """
    points = f"list_transform(range(1, length({k}) + 1), lambda i: unicode(substring({k}, i, 1))::BIGINT)"
    step = (
        "lambda h, c: CASE WHEN c < 65536 THEN (h * 31 + c) % 4294967296 "
        "ELSE (h * 961 + (55296 + ((c - 65536) // 1024)) * 31 + (56320 + ((c - 65536) % 1024))) % 4294967296 END"
    )
    folded = f"list_reduce(list_prepend(0::BIGINT, {points}), {step})"
    return f"(CASE WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END)"
