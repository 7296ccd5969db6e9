"""JSON handling for landed NDJSON lines.

A landed line is kept when, without surrounding white space, it is exactly one
JSON value. ``try_parse_json`` alone is too lenient for that: it stops after
the first value and ignores what follows (``{"a":1}{"b":2}`` parses). Two cheap
tokenizer checks close the gap without building a second document:

* ``json_array_length('[' || t || ']') = 1`` rejects text after the value
  unless that text starts with ``]``;
* ``json_object_keys('{"k":' || t || '}')`` rejects a value followed by ``]``.

Together they accept exactly the lines that hold one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a line: every Unicode white-space character (JSON's
# own space, tab, LF and CR, plus form feed, vertical tab, separators and the
# other space characters).
WHITESPACE = ("\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

STATUS_BLANK = "blank"
STATUS_INVALID = "invalid"
STATUS_NOT_OBJECT = "not_object"
STATUS_NO_ID = "no_id"
STATUS_OK = "ok"


def trimmed(col: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_single_json_value(text: Column | str) -> Column:
    """True when ``text`` (already trimmed, not empty) is exactly one JSON value."""
    if isinstance(text, str):
        t = f"`{text}`"
        return F.expr(f"coalesce(json_array_length(concat('[', {t}, ']')) = 1 "
                      f"AND json_object_keys(concat('{{\"k\":', {t}, '}}')) IS NOT NULL, false)")
    one_in_array = F.call_function("json_array_length", F.concat(F.lit("["), text, F.lit("]"))) == 1
    closes_as_member = F.call_function(
        "json_object_keys", F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(one_in_array & closes_as_member, F.lit(False))


def _name(doc: Column | str) -> str | None:
    """The SQL reference of a column given by name, or None for a Column object."""
    return f"`{doc}`" if isinstance(doc, str) else None


def _path(path: str) -> str:
    return "'" + path.replace("'", "''") + "'"


def variant_type(doc: Column | str, path: str) -> Column:
    """Variant type name of the value at ``path`` ('STRING', 'OBJECT<...>', 'VOID', ...).

    Helpers given a column name build their expression from one SQL string:
    one call into the JVM instead of one per expression node.
    """
    name = _name(doc)
    if name is not None:
        return F.expr(f"schema_of_variant(try_variant_get({name}, {_path(path)}, 'variant'))")
    return F.call_function("schema_of_variant", F.try_variant_get(doc, path, "variant"))


def vstr(doc: Column | str, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL (missing, null, other shape)."""
    name = _name(doc)
    if name is not None:
        p = _path(path)
        return F.expr(f"CASE WHEN schema_of_variant(try_variant_get({name}, {p}, 'variant')) = 'STRING' "
                      f"THEN try_variant_get({name}, {p}, 'string') END")
    return F.when(variant_type(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def vtext(doc: Column | str, path: str) -> Column:
    """The value at ``path`` as text when it is a scalar; NULL when missing, null or nested."""
    kind = variant_type(doc, path)
    value = F.expr(f"try_variant_get({_name(doc)}, {_path(path)}, 'string')") if isinstance(doc, str) \
        else F.try_variant_get(doc, path, "string")
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID")), value)


def vnumber(doc: Column | str, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else NULL."""
    kind = variant_type(doc, path)
    numeric = (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
               | kind.startswith("DECIMAL"))
    value = F.expr(f"try_variant_get({_name(doc)}, {_path(path)}, 'double')") if isinstance(doc, str) \
        else F.try_variant_get(doc, path, "double")
    return F.when(numeric, value)


def is_missing_or_null(doc: Column | str, path: str) -> Column:
    """True when the member at ``path`` is absent or JSON null."""
    name = _name(doc)
    if name is not None:
        p = _path(path)
        return F.expr(f"try_variant_get({name}, {p}, 'variant') IS NULL "
                      f"OR is_variant_null(try_variant_get({name}, {p}, 'variant'))")
    value = F.try_variant_get(doc, path, "variant")
    return value.isNull() | F.call_function("is_variant_null", value)


def array_length(doc: Column | str, path: str) -> Column:
    """Number of elements of the JSON array at ``path``; NULL when it is not an array."""
    if isinstance(doc, str):
        return F.expr(f"array_size(try_variant_get({_name(doc)}, {_path(path)}, 'array<variant>'))")
    return F.array_size(F.try_variant_get(doc, path, "array<variant>"))


def parsed(text: str) -> Column:
    """The JSON value in a text column as a Variant, whatever the length of its strings."""
    return F.from_json(F.col(text), "variant", {"maxStringLen": str(2**31 - 1)})
