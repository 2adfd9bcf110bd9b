"""Quote-aware splitting of one CSV line into fields, as column expressions.

Fields are split at commas.  A field that opens with a double quote runs to its
closing quote, with ``""`` inside standing for one quote; a field that does not
open with a quote runs to the next comma.  Nothing is trimmed.  A line that does
not fit this grammar (an unclosed quote, text after a closing quote) has no
valid field list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: quoted (possessive, so long fields do not backtrack) or plain.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'


def line_pattern(n_fields: int) -> str:
    """A whole line of exactly ``n_fields`` fields."""
    return rf"^{FIELD}(?:,{FIELD}){{{n_fields - 1}}}\z"


def fields_of(line: Column) -> Column:
    """The raw fields of a line, quotes still in place; meaningful only for lines of the grammar.

    A comma is put first, so that every field, empty ones too, begins behind one.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({FIELD})"), F.lit(1))


def unquote(field: Column) -> Column:
    """The value of a raw field: a quoted field loses its quotes and ``""`` becomes ``"``."""
    return F.when(
        field.startswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"')),
    ).otherwise(field)
