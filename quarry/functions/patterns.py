"""Pattern tests with the semantics of the classic embedded-SQL dialect.

``LIKE`` there ignores case for the ASCII letters A-Z only and has no escape
character; ``GLOB`` is case-sensitive with ``*``, ``?`` and ``[...]`` sets.
Both compile to native Spark expressions (``like`` and ``rlike``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z only; every other character, accented ones too, stays."""
    return F.translate(col, _UPPER, _LOWER)


def _ascii_lower_text(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def like_ascii_ci(col: Column, pattern: str) -> Column:
    """``col LIKE pattern`` where A-Z match either case and nothing escapes.

    Spark's ``like`` treats backslash as an escape, so a literal backslash in
    the pattern is doubled.
    """
    folded = _ascii_lower_text(pattern).replace("\\", "\\\\")
    return ascii_lower(col).like(folded)


def glob_to_regex(pattern: str) -> str:
    """Translate a glob (``*``, ``?``, ``[set]``, ``[^set]``) into an anchored regex."""
    out = ["(?s)^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 2 if pattern[i + 1:i + 2] in ("]", "^") else i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:end]
                negate = body.startswith("^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "".join(out)


def glob_match(col: Column, pattern: str) -> Column:
    """``col GLOB pattern``: case-sensitive, whole-string."""
    return col.rlike(glob_to_regex(pattern))
