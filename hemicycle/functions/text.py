"""Normalized keys for matching labels, names and tax IDs across spelling variations."""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks with precomposed Latin letters: Latin-1 through Extended-B, and Extended Additional.
_LATIN_LETTERS = map(chr, chain(range(0xC0, 0x250), range(0x1E00, 0x1F00)))
_ACCENT_TO_ASCII = {
    letter: plain
    for letter in _LATIN_LETTERS
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}
_COMBINING_ACCENTS_PATTERN = r"(?<=[A-Za-z])[\u0300-\u036f]+"


def strip_accents(text: Column | str) -> Column:
    """Remove accents and cedillas from Latin letters, whether precomposed or combining."""
    translated = F.translate(
        text, "".join(_ACCENT_TO_ASCII), "".join(_ACCENT_TO_ASCII.values())
    )
    return F.regexp_replace(translated, _COMBINING_ACCENTS_PATTERN, "")


def _normalize_case_and_spaces(text: Column | str) -> Column:
    return F.regexp_replace(F.trim(F.upper(text)), " {2,}", " ")


def label_key(label: Column | str) -> Column:
    """Uppercase a category label and remove accents, trailing periods and extra spaces."""
    return F.rtrim(_normalize_case_and_spaces(strip_accents(label)), F.lit(". "))


def name_key(name: Column | str) -> Column:
    """Uppercase a name and remove extra spaces, preserving accents. Returns null if the result is empty."""
    return F.nullif(_normalize_case_and_spaces(name), F.lit(""))


def tax_key(tax_id: Column | str) -> Column:
    """Extract the digits of a tax ID, preserving leading zeros. Returns null if there are none."""
    return F.nullif(F.regexp_replace(tax_id, "[^0-9]+", ""), F.lit(""))
