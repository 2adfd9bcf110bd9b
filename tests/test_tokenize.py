from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import text

CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ('a, "b"', ["a", ', "', "b", '"']),
    ("snake_case 3.14", ["snake_case", "3", ".", "14"]),
    ("x=1 C#", ["x", "=", "1", "c", "#"]),
    ("Éa für", ["éa", "für"]),
    ("end.  ", ["end", ".  "]),
    ("   ", ["   "]),
    ("", []),
    ("line with CR\r", ["line", "with", "cr"]),
    ("  , lead", ["  ,", "lead"]),
    ("a ,  ; b", ["a", ",  ;", "b"]),
    ("İSTANBUL ΟΔΟΣ", ["i̇stanbul", "οδος"]),
    ("tab\tsep\x0bvt\x0cff", ["tab", "sep", "vt", "ff"]),
    ("été", ["été"]),
]


def brute_force_tokens(line: str) -> list[str]:
    """The word-run rule written directly, one character at a time."""
    blanks = " \t\x0b\x0c"

    def word_start(c):
        return bool(regex.match(r"[\p{L}\p{Nd}_]", c))

    def word_cont(c):
        return bool(regex.match(r"[\p{L}\p{Nd}\p{Mn}_]", c))

    pieces, i, n = [], 0, len(line)
    gap_start = 0
    while i < n:
        if word_start(line[i]):
            j = i + 1
            while j < n and word_cont(line[j]):
                j += 1
            pieces.append(("gap", line[gap_start:i]))
            pieces.append(("word", line[i:j]))
            i = gap_start = j
        else:
            i += 1
    pieces.append(("gap", line[gap_start:n]))
    out = []
    for k, (kind, s) in enumerate(pieces):
        if kind == "word":
            out.append(s)
            continue
        if k > 0:
            s = s.lstrip(blanks)
        if k < len(pieces) - 1:
            s = s.rstrip(blanks)
        out.extend(p for p in regex.split(r"[\r\n]", s) if p)
    return [t.lower() for t in out]


def spark_tokens(spark, lines):
    docs = spark.createDataFrame([("d", i, s) for i, s in enumerate(lines)], "doc_id string, line_pos long, line string")
    got = {}
    for r in text.tokenize(docs).collect():
        got.setdefault(r.line_pos, []).append((r.token_no, r.term))
    return [[t for _, t in sorted(got.get(i, []))] for i in range(len(lines))]


def test_fixture_cases(spark):
    got = spark_tokens(spark, [c for c, _ in CASES])
    for (line, want), terms in zip(CASES, got):
        assert terms == want, line


def test_brute_force_agrees_on_cases():
    for line, want in CASES:
        assert brute_force_tokens(line) == want, line


ALPHABET = st.sampled_from(list("ab Z9_.,;'\"#=+\t\x0b\x0c\r-é́ΣİДж— ") + ["  ", "\n"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=8))
def test_matches_brute_force(spark, lines):
    assert spark_tokens(spark, lines) == [brute_force_tokens(s) for s in lines]


def test_long_blank_and_punctuation_runs(spark):
    # Long runs that no word follows must not make the scan quadratic.
    lines = [" " * 30000 + ",", "." * 30000, "a" + " " * 20000 + "b"]
    got = spark_tokens(spark, lines)
    assert got == [[" " * 30000 + ","], ["." * 30000], ["a", "b"]]
