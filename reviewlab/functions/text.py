"""Column expressions for review text: missing markers, stripping, cleaning, tokens.

Every function here returns a Catalyst expression, so the work stays inside
whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace characters of Python's str.strip()/str.split(), which the
# review exports were produced with: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character-class body.
WHITESPACE_CLASS = (
    r"\u0009-\u000D\u001C-\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)

# Whole-field values that CSV exports use for "missing"; matched exactly,
# case-sensitively and without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder phrases removed by cleaning: a plain substring match with exactly
# one space and no word boundaries, applied after lower-casing.
PLACEHOLDERS = ("no positive", "no negative")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """Null for a null value or a whole-field missing marker, else the value."""
    c = _col(c)
    return F.when(c.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (the 29-character set)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def combine(positive: Column | str, negative: Column | str) -> Column:
    """Positive text, one space, negative text; missing parts as ''; ends stripped."""
    joined = F.concat(
        F.coalesce(_col(positive), F.lit("")), F.lit(" "), F.coalesce(_col(negative), F.lit(""))
    )
    return strip(joined)


def clean_text(c: Column | str) -> Column:
    """Lower-case, drop placeholder phrases, turn non-letter runs into one space, strip.

    Replacing every run of characters outside a-z with a single space and then
    trimming equals "non-letters to space, collapse whitespace, strip".
    Null input cleans to the empty string.
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    # Plain replacements take less time than a pattern. What stands in for a phrase is no space,
    # so that the words around it never make up another phrase.
    for phrase in PLACEHOLDERS:
        lowered = F.replace(lowered, F.lit(phrase), F.lit("|"))
    letters_only = F.regexp_replace(lowered, "[^a-z]+", " ")
    return F.trim(letters_only)


def tokenize(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; blank text gives an empty array."""
    return F.regexp_extract_all(_col(c), F.lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def count_tokens(clean: Column | str) -> Column:
    """Number of space-separated tokens of cleaned text ('' has none).

    Cleaned text holds only a-z and single inner spaces, so the count is the
    number of spaces plus one; this avoids materialising the token array.
    """
    clean = _col(clean)
    spaces = F.length(clean) - F.length(F.replace(clean, F.lit(" "), F.lit("")))
    return F.when(clean == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def tokens_to_json(tokens: Column | str) -> Column:
    """Encode a token array as JSON text with ', ' between items: ["a", "b"].

    Quotes and backslashes inside tokens are escaped, so any token text
    round-trips through ``tokens_from_json``.
    """
    quoted = F.transform(
        _col(tokens),
        lambda t: F.concat(F.lit('"'), F.regexp_replace(t, r'(["\\])', r"\\$1"), F.lit('"')),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def clean_tokens_json(clean: Column | str) -> Column:
    """``tokens_to_json(tokenize(clean))`` for text made by ``clean_text``.

    Cleaned text holds only a-z and single inner spaces, so no token needs
    escaping and the JSON list is the text with every space replaced by
    ``", "``; one string replacement instead of a per-token lambda.
    """
    clean = _col(clean)
    body = F.concat(F.lit('["'), F.replace(clean, F.lit(" "), F.lit('", "')), F.lit('"]'))
    return F.when(clean == "", F.lit("[]")).otherwise(body)


def tokens_from_json(c: Column | str) -> Column:
    """Decode JSON token text back into an array of strings; null stays null."""
    return F.from_json(_col(c), "array<string>")
