"""Column expressions for cutting text into terms and queries into words.

A *word run* starts with a letter, a decimal digit or an underscore and continues
with those or with non-spacing marks.  Everything between word runs is a
*punctuation run*; spaces, tabs, vertical tabs and form feeds that touch a word
run are dropped, and what remains is cut at carriage returns and line feeds.  Each
word run and each non-empty remaining piece is one token, lower-cased with the
locale-free full Unicode mapping.  So ``a, "b"`` gives ``a``, ``, "``, ``b``, ``"``
and a line of three spaces is a single token.

The rule is written with explicit Unicode classes rather than ``\\b``, whose
meaning differs between regex engines and JDK versions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word run with the blanks (space, tab, vertical tab, form feed) touching it.
# The leading blanks may only start where a blank run starts, and every
# quantifier is possessive, so the scan stays linear on long runs of blanks or
# punctuation instead of retrying from each position inside them.
WORD_RUN_PATTERN = (
    r"(?:(?<![ \t\x0B\f])[ \t\x0B\f]++)?([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*+)[ \t\x0B\f]*+"
)
# Pieces are cut at these characters.
LINE_BREAK_PATTERN = r"[\r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(line: Column | str) -> Column:
    """Array of the tokens of one line, before lower-casing."""
    marked = F.regexp_replace(_col(line), WORD_RUN_PATTERN, "\n$1\n")
    return F.array_remove(F.split(marked, LINE_BREAK_PATTERN, -1), "")


def term_of(token: Column | str) -> Column:
    """A token lower-cased with the full Unicode mapping; applied per token, as the
    final-sigma rule depends on what surrounds a letter."""
    return F.lower(_col(token))


def line_terms(line: Column | str) -> Column:
    """Array of the lower-cased terms of one line, in order."""
    return F.transform(raw_tokens(line), lambda token: F.lower(token))


def query_words(query: Column | str, lowercase: bool = False) -> Column:
    """Array of the words of a query: split at every single space, empty pieces dropped.

    Query words are not tokenised; with ``lowercase`` they are lower-cased first.
    """
    q = _col(query)
    if lowercase:
        q = F.lower(q)
    return F.filter(F.split(q, " ", -1), lambda w: w != F.lit(""))
