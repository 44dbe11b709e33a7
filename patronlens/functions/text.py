"""String normalization. Trimming removes only spaces; empty strings are not converted to null."""

from __future__ import annotations

import re

from patronlens.functions.expressions import literal

# Word delimiters for title case, in addition to the space. Apostrophes are excluded.
WORD_SEPARATORS = '\t\n\r!?@"^#$&~_,.:;+-*%/|\\[](){}<>'


def trimmed(text: str) -> str:
    return f"trim({text})"


def lower_case(text: str) -> str:
    return f"lower(trim({text}))"


def upper_case(text: str) -> str:
    return f"upper(trim({text}))"


def title_case(text: str) -> str:
    """Capitalize every word: ``mary-jane o'brien`` becomes ``Mary-Jane O'brien``.

    ``initcap`` knows only the space as a separator, so one is lent to each of the others and
    taken back afterwards.
    """
    separator = f"([{re.escape(WORD_SEPARATORS)}])"
    padded = f"regexp_replace({lower_case(text)}, {literal(separator)}, '$1 ')"
    return f"regexp_replace(initcap({padded}), {literal(separator + ' ')}, '$1')"


def surrogate_key(identifier: str) -> str:
    """Hash a normalized ID into a deterministic surrogate key."""
    return f"md5({identifier})"
