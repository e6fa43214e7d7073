"""Column functions for text: tokens, Python-compatible stripping and the two body trims."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (L), numbers (N) or underscore. This equals Python's
# Unicode ``\w`` on text without combining marks; Java's and DuckDB's ``\w`` are ASCII-only.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# The characters that Python's str.strip() removes: U+0009 to U+000D, U+001C to U+001F, U+0085
# and the Unicode separators (Zs, Zl, Zp). Spark's trim() removes only spaces.
PY_SPACE_CLASS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# Code residue left in scraped bodies, and the trailer block appended after the article.
SCRIPT_MARKER = "});"
TRAILER_MARKER = "Editors' Recommendations"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the word tokens of ``text`` in order; NULL text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def py_strip(s: Column | str) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(_col(s), rf"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$", "")


def _last_index(t: Column, marker: str) -> Column:
    """0-based start of the last occurrence of ``marker`` in ``t`` (meaningful when it occurs)."""
    return F.length(t) - F.length(F.substring_index(t, marker, -1)) - F.lit(len(marker))


def trim_script_prefix(txt: Column | str, marker: str = SCRIPT_MARKER) -> Column:
    """Drop everything before the last ``marker``; the marker itself stays."""
    t = _col(txt)
    return F.when(F.instr(t, marker) > 0, F.concat(F.lit(marker), F.substring_index(t, marker, -1))).otherwise(t)


def trim_trailer(txt: Column | str, marker: str = TRAILER_MARKER) -> Column:
    """Drop the last ``marker`` and all that follows, unless it starts the text."""
    t = _col(txt)
    k = _last_index(t, marker)
    return F.when((F.instr(t, marker) > 0) & (k > 0), F.substring(t, F.lit(1), k)).otherwise(t)


def clean_body(txt: Column | str) -> Column:
    """Both trims in the order the ingest applies them: script prefix first, then the trailer."""
    return trim_trailer(trim_script_prefix(txt))


def drop_newlines(s: Column | str) -> Column:
    """Delete every line feed; nothing is put in its place and carriage returns stay."""
    return F.replace(_col(s), F.lit("\n"), F.lit(""))
