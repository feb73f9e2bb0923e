"""Lenient JSON object access for event messages.

A message is parsed once into ``map<string,string>``:

* a value that is not a JSON object (array, scalar, blank, truncated text)
  gives NULL, so ``is_object`` is a null test;
* single-quoted strings, unquoted field names and any text after the closing
  brace are accepted, matching the permissive parser event producers rely on;
* every field value arrives as text: strings as they are, numbers as their
  literal text (``5`` -> ``'5'``, ``5.0`` -> ``'5.0'``), nested values as
  their JSON text, and JSON null as a NULL map value;
* a field that is absent is absent from the map, so ``has_field`` can tell
  "missing" from "null", which a struct schema cannot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The routes the event router knows by name; any other oper value routes to "".
DEFAULT_ROUTES = ("request", "log", "reg", "opcharge")

# Route names for lines that are not usable JSON and for unknown opers.
ERROR_ROUTE = "error"
OTHER_ROUTE = ""

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(value: Column | str) -> Column:
    """Parse message text into a ``map<string,string>``; NULL when not a JSON object."""
    return F.from_json(_col(value), "map<string,string>", JSON_OPTIONS)


def is_object(obj: Column | str) -> Column:
    """True when the parsed message is a JSON object (never NULL)."""
    return _col(obj).isNotNull()


def has_field(obj: Column | str, name: str) -> Column:
    """True when the object carries the field, even with a JSON-null value; false otherwise."""
    return F.coalesce(F.map_contains_key(_col(obj), F.lit(name)), F.lit(False))


def field(obj: Column | str, name: str) -> Column:
    """Text of a top-level field; NULL when absent, JSON null, or not an object."""
    return F.element_at(_col(obj), F.lit(name))


def route(obj: Column | str, routes: Iterable[str] = DEFAULT_ROUTES) -> Column:
    """Route of a parsed message by its ``oper`` field.

    ``error`` when the message is not a JSON object or has no ``oper`` field;
    the oper text when it is exactly one of ``routes`` (case-sensitive);
    the empty string otherwise (JSON null, numbers, other names).
    """
    obj = _col(obj)
    oper = field(obj, "oper")
    return (
        F.when(~is_object(obj) | ~has_field(obj, "oper"), F.lit(ERROR_ROUTE))
        .when(oper.isin(list(routes)), oper)
        .otherwise(F.lit(OTHER_ROUTE))
    )
