"""Text cleaning and folding used by the keyword rules."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character, built from the Unicode database.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Latin letters that are not a base letter plus marks, with their ASCII spelling
# (lower case, since folding runs after lower-casing).
# ``ı`` and ``ſ`` are the lower case of ``I`` and ``S`` in some spellings.
LATIN_SPECIAL = {"ß": "ss", "æ": "ae", "ø": "o", "œ": "oe", "đ": "d", "ł": "l", "ı": "i", "ſ": "s"}
_SINGLE = {k: v for k, v in LATIN_SPECIAL.items() if len(v) == 1}


def _precomposed_latin() -> tuple[str, str]:
    """Single lower-case letters that decompose to an ASCII or special letter plus marks.

    Built from the Unicode decomposition of the Latin-1 Supplement and Latin
    Extended-A/B and Additional blocks, so the table follows a rule rather than
    a hand-written list.
    """
    source, target = [], []
    blocks = [range(0x00C0, 0x0250), range(0x1E00, 0x1F00)]
    for block in blocks:
        for code in block:
            ch = chr(code)
            if ch != ch.lower():
                continue
            stripped = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if stripped != ch and len(stripped) == 1 and (stripped.isascii() or stripped in LATIN_SPECIAL):
                source.append(ch)
                target.append(_SINGLE.get(stripped, stripped))
    return "".join(source), "".join(target)


_FOLD_FROM, _FOLD_TO = _precomposed_latin()
# One translate table: precomposed letters and stroked letters map to ASCII.
_TRANSLATE_FROM = _FOLD_FROM + "".join(_SINGLE)
_TRANSLATE_TO = _FOLD_TO + "".join(_SINGLE.values())


def clean_string(col: Column) -> Column:
    """Trim outer Unicode white space; a value that becomes empty is NULL."""
    trimmed = F.btrim(col, F.lit(WHITESPACE))
    return F.when(trimmed != F.lit(""), trimmed)


def fold_text(col: Column) -> Column:
    """Lower-case and fold Latin letters to ASCII; other characters stay.

    Accents and other combining marks after a Latin letter go, ``ß``, ``æ``, ``œ`` expand and ``ø``,
    ``đ``, ``ł`` lose their stroke.  Folding is idempotent and NULL stays NULL.
    """
    out = F.regexp_replace(F.lower(col), r"(?<=\p{IsLatin})\p{M}+", "")
    out = F.translate(out, _TRANSLATE_FROM, _TRANSLATE_TO)
    for letter, ascii_form in LATIN_SPECIAL.items():
        if len(ascii_form) > 1:
            out = F.replace(out, F.lit(letter), F.lit(ascii_form))
    # ASCII text, with one byte for each character, has nothing to fold.
    return F.when(F.octet_length(col) == F.char_length(col), F.lower(col)).otherwise(out)


def keyword_match(folded: Column, any_of: Iterable[str], all_of: Iterable[Iterable[str]] = ()) -> Column:
    """1 when folded text contains any word of ``any_of`` or every word of a group in ``all_of``.

    NULL text never matches, so the result is always 0 or 1.  All words are in one
    pattern: a filter works out ``folded`` anew for every condition that names it.
    """
    found = [re.escape(word) for word in any_of]
    found += ["^" + "".join(f"(?=.*{re.escape(word)})" for word in group) for group in map(list, all_of) if group]
    if not found:
        return F.lit(0)
    return F.when(folded.rlike("(?s)" + "|".join(found)), F.lit(1)).otherwise(F.lit(0))
