"""Normalize and tokenize texts and licence templates, with equivalent Spark and Python implementations.

Matching ignores case, punctuation, articles, version formatting and the verb used in a grant.
"""

import regex
from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace

from spendloom.functions.columns import ColumnOrName

GRANT_PHRASE = "licensed under"

# Words that normalization can introduce even when the original text lacks them.
NORMALIZATION_ADDED_WORDS = frozenset({"licensed"})

_TOKEN = r"\p{N}+(?:\.\p{N}+)*+|\p{L}++"
_GAP = r"[\s#*/]{1,40}"
_VERB = r"licensed|released|distributed|available|published|provided|offered|shared"
_NEGATION = rf"(?:\b(?:not|never|neither|nor|no longer|formerly|previously)|n['’]t){_GAP}(?:(?:be\w*|yet|\w+ly){_GAP})?"

# (pattern, replacement) pairs, applied in order.
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (
        rf"\b(?:{_VERB}){_GAP}(?:to you{_GAP})?under\b(?:{_GAP}the{_GAP}terms{_GAP}of\b)?",
        GRANT_PHRASE,
    ),
    (rf"{_NEGATION}{GRANT_PHRASE}\W*+", "not "),
    (r"(?:\n[^\w\n]{0,80})?\bv(?:ersion)?\W{0,9}(?=\d)|(?<=pl)v(?=\d)|-\n(?=\d)", " "),
    (r"\b(?:the|an?)\b|(?<=\d)\.0(?!\.?\d)", ""),
    # Join a "License" heading to the licence name below it.
    (r"(?m)^[^\w\n]*+license[ \t*#=_\"']*+[:\r\n]\W*+", "license: "),
)

# A clause ends at a line or sentence boundary, or at a parenthesis, pipe or dash.
CLAUSE_END = r"[\n()|;]|[.!?](?!\w)| [-–—] "


def normalize_wording(text: ColumnOrName) -> Column:
    """Normalize the text, preserving line and sentence boundaries."""
    text = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def tokenize_text(normalized_text: ColumnOrName) -> Column:
    """Split normalized text into alphabetic and numeric tokens."""
    return regexp_extract_all(normalized_text, lit(_TOKEN), 0)


def tokenize_template(wording: str) -> list[str]:
    """Normalize a template or a fragment of one, and tokenize it the same way as :func:`tokenize_text`."""
    wording = wording.lower()
    for pattern, replacement in _NORMALIZATION_RULES:
        wording = regex.sub(pattern, replacement, wording, flags=regex.ASCII)
    return regex.findall(_TOKEN, wording)
