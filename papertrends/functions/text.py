"""Title normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(title: Column | str) -> Column:
    """Tokenize a title into lowercase words. Return null for a null title.

    Only '-' and the ASCII space are delimiters. Other non-letters are removed without splitting,
    so 'A 3D and/or Self-Made' gives a, d, andor, self, made. Accents are preserved.
    """
    dehyphenated = F.replace(title, F.lit("-"), F.lit(" "))
    cleaned = F.regexp_replace(dehyphenated, r"[^\p{L} ]+", "")
    # lower() alone would map a word-final capital sigma to final sigma, a different character.
    lowered = F.lower(F.replace(cleaned, F.lit("Σ"), F.lit("σ")))
    return F.array_remove(F.split(lowered, " "), "")


def normalized(title: Column | str) -> Column:
    """Join a title's tokens with single spaces so that formatting variants compare equal."""
    return F.array_join(tokens(title), " ")


def has_letter(text: Column | str) -> Column:
    """Check whether the text contains a Unicode letter. Return false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
