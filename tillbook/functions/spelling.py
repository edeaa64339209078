"""Lenient normalization of manually entered text for recovery jobs. The standard load never uses these heuristics."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic-Indic digits, followed by Eastern Arabic-Indic digits.
ARABIC_INDIC_DIGITS = "".join(
    chr(zero_codepoint + digit)
    for zero_codepoint in (0x0660, 0x06F0)
    for digit in range(10)
)

# Latin and Arabic letters that decompose into a base letter and diacritics.
_LETTERS = map(chr, (*range(0x00C0, 0x0250), *range(0x0622, 0x0627)))
ACCENTED_LETTERS = "".join(
    letter for letter in _LETTERS if not unicodedata.is_normalized("NFD", letter)
)
UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED_LETTERS
)


def national_number(phone: Column) -> Column:
    """Normalize a phone number to ASCII digits with a zero in place of the country code; null if it has no digits."""
    digits = F.regexp_replace(
        F.translate(phone, ARABIC_INDIC_DIGITS, string.digits * 2), "[^0-9]", ""
    )
    return F.nullif(F.regexp_replace(digits, "^(?:0020|20)?(?=1)", "0"), F.lit(""))


def plain_name(name: Column) -> Column:
    """Lowercase a name and strip diacritics and punctuation. Return null if the result is empty."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(name), ACCENTED_LETTERS, UNACCENTED_LETTERS),
        r"[\p{M}']",
        "",
    )
    return F.nullif(
        F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " ")), F.lit("")
    )


def consonants(name: Column) -> Column:
    """Drop non-initial vowels and collapse repeated letters in a normalized name; transliterations vary most there."""
    return F.regexp_replace(
        F.regexp_replace(name, r"(?<=\S)[aeiouy]", ""), r"(.)\1+", "$1"
    )


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a transaction type or branch name."""
    return F.lower(F.trim(label))
