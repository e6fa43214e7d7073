"""The fields of an article's JSON-LD script, from one read of the script.

A field is a JSON string as decoded, '' when missing or null, and the compact JSON text of any other value.
The last of repeated keys counts. ``author`` is the name of the first listed author, NULL if the value has
another form.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

# Python workers need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_AUTHOR = "No author found"
# Field of the result: key in the script.
TEXT_FIELDS = {"section": "articleSection", "headline": "headline", "url": "url", "date_published": "datePublished",
               "body": "articleBody"}
LINKED_DATA_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in TEXT_FIELDS)}, author: string, headline_bad: boolean>"


class Number(str):
    """A JSON number as the script spells it."""


def compact(value: object) -> str:
    """``value`` as JSON text without white space between its parts."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _is_text(value: object) -> bool:
    return isinstance(value, str) and not isinstance(value, Number)


def _text(value: object) -> str:
    if value is None:
        return ""
    text = value if _is_text(value) else compact(value)
    # Half of a surrogate pair, which an escape can name, is no character.
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def author_name(author: object) -> str | None:
    """The first author's name without white space around it, the sentinel for an empty value, NULL for other forms."""
    if not author or (isinstance(author, Number) and float(author) == 0):
        return NO_AUTHOR
    if isinstance(author, list) and isinstance(author[0], dict):
        name = author[0].get("name")
        return _text(name).strip() if name is None or _is_text(name) else None
    return None


def read_linked_data(script: str | None) -> dict | None:
    """The fields of a script that holds one JSON object; ``None`` for any other content."""
    if script is None:
        return None
    try:
        found = json.loads(script, parse_float=Number, parse_int=Number, parse_constant=Number)
        if not isinstance(found, dict):
            return None
        fields = {name: _text(found.get(key)) for name, key in TEXT_FIELDS.items()}
    except (ValueError, RecursionError):  # broken, or nested too deeply to be a record
        return None
    headline = found.get("headline")
    return fields | {"author": author_name(found.get("author")), "headline_bad": headline is not None and not _is_text(headline)}
