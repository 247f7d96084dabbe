"""Parsing JSON-lines text with Spark's built-in JSON functions.

A landed line is accepted as a record only when it is exactly one JSON object. Spark's JSON
reader alone ignores text after the first object, so a line is read as the first of two items
of an array, ``[line,{mark: hash of the line}]``. It is one object if it starts with ``{`` and
the reader finds exactly two items, the second with the line's own hash: glued, truncated or
trailing text gives other items, and no line can bring its own hash to close the array early.
The reader is strict (no single quotes, no NaN, no leading zeros, no control characters). One
reading thus gives the verdict and all values; ``read_object`` binds it, so that however many
columns derive from it, a line is parsed once.

Field values come back as text: a JSON string as its decoded text, any other value as
its compact JSON text; JSON null and absent keys give null; a repeated key keeps its
last value. Numbers stay as written (``1.10``, ``1E5``, ``-0``), also inside nested values: the
reader would write them anew, so they are handed to it as marked strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import CUSTOMER, TableSpec

BOM = "﻿"

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


#: Stands before a number that is handed to the JSON reader as a string (private-use characters).
MARK = "\ue000\ue001"
#: Numbers that the reader may write anew.
REWRITTEN = "[0-9][.eE]|-0"
#: From the end of the last number: anything but numbers, strings as a whole, then a number.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def mark_numbers(text: Column) -> Column:
    """The JSON text with its numbers as marked strings. A text that holds the mark itself is left alone."""
    return F.when(text.contains(MARK), text).otherwise(F.regexp_replace(text, NEXT_NUMBER, f'$1"{MARK}$2"'))


def unmark(text: Column, value: Column) -> Column:
    """A value read from the marked ``text``, with its numbers as written."""
    plain = F.regexp_replace(value, f'"{MARK}([^"]*+)"|^{MARK}', "$1")
    return F.when(text.contains(MARK) | ~value.contains(MARK), value).otherwise(plain)


def drop_trailing_cr(value: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(value, "\r\\z", "")


def clean_line(value: Column) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(drop_trailing_cr(value), "^" + BOM, "")


def _read(text: Column, of: Column, keys: Sequence[str]) -> Column:
    """The items of ``[text,{MARK: hash}]``, with the hash of the text ``of``; null when malformed."""
    fields = ",".join(f"`{k}`: string" for k in [*keys, MARK])
    item = F.concat(F.lit(f',{{"{MARK}":"'), F.xxhash64(of).cast("string"), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), text, item), f"array<struct<{fields}>>", STRICT_JSON_OPTIONS)


def _once(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with ``value`` computed once, however often ``make`` uses it."""
    return F.get(F.transform(F.array(value), make), F.lit(0))


def read_object(text: Column, keys: Sequence[str]) -> Column:
    """Struct of the values of ``keys`` as text; null unless ``text`` (cleaned) is exactly one JSON object.

    Key names are case-sensitive, and a repeated key keeps its last value. Derive other columns from
    this one in a later ``select``, or each of them parses the text again.
    """
    # Numbers must pass the strict reader as they are; marked, they are read again to keep their writing.
    marked = F.when(text.rlike(REWRITTEN), _read(mark_numbers(text), text, keys))

    def values(r: Column) -> Column:
        one = r["text"].rlike(r"^[ \t\n\r]*\{") & (F.size(r["items"]) == 2) & (
            F.get(r["items"], F.lit(1))[MARK] == F.xxhash64(r["text"]).cast("string"))
        plain, written = F.get(r["items"], F.lit(0)), F.get(r["marked"], F.lit(0))
        return F.when(one, F.struct(F.lit(True).alias("_"), *[
            F.when(r["marked"].isNull(), plain[k]).otherwise(unmark(r["text"], written[k])).alias(k) for k in keys]))

    return _once(F.struct(text.alias("text"), _read(text, text, keys).alias("items"), marked.alias("marked")), values)


def is_one_object(text: Column) -> Column:
    """True when ``text`` (already cleaned) is exactly one JSON object, surrounding blanks allowed."""
    return read_object(text, []).isNotNull()


def object_fields(text: Column, keys: Sequence[str]) -> Column:
    """``read_object`` as a struct of ``keys`` alone."""
    return _once(read_object(text, keys), lambda r: F.struct(*[r[k].alias(k) for k in keys]))


def object_keys(text: Column) -> Column:
    """All keys of a JSON object line in document order, repeats included."""
    return F.json_object_keys(text)


def parse_record(value: Column, spec: TableSpec = CUSTOMER) -> Column:
    """``read_object`` of a raw landed line, for the JSON keys of ``spec``."""
    return read_object(clean_line(value), [c.json_key for c in spec.columns])


def json_values(value: Column) -> tuple[Column, Column]:
    """(keys, vals) of any one-object line: distinct keys sorted by code point, values as text.

    The JSON reader keeps every occurrence of a repeated key in the map; rebuilding the map
    from its entries applies ``spark.sql.mapKeyDedupPolicy=LAST_WIN`` (set by
    ``tidemark.session.configure``), so a repeated key keeps its last value.
    """
    text = clean_line(value)
    m = F.map_from_entries(F.map_entries(F.from_json(mark_numbers(text), "map<string,string>", STRICT_JSON_OPTIONS)))
    # Keys are distinct after de-duplication; Spark orders strings by UTF-8 bytes, which is
    # Unicode code point order.
    entries = F.array_sort(F.map_entries(m))
    keys = F.transform(entries, lambda e: e["key"])
    vals = F.transform(entries, lambda e: unmark(text, e["value"]))
    return keys, vals


def body_keys_present(body: Column, json_keys: Sequence[str]) -> Column:
    """Sorted list of those ``json_keys`` that occur in the object, null-valued ones included."""
    return F.array_sort(F.array_intersect(F.json_object_keys(body), F.array(*[F.lit(k) for k in json_keys])))
