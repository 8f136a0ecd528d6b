"""Text from bytes, and tokens from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence becoming one U+FFFD.

    A plain cast keeps invalid bytes inside the string, and ``decode`` fails on them;
    ``make_valid_utf8`` applies the standard maximal-subpart replacement, as a JVM string
    decoder does.  Null stays null.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def space_tokens(c) -> Column:
    """Split text at each space (U+0020) as ``String.split(" ")`` on the JVM does.

    Leading and inner empty tokens are kept, trailing ones are dropped; text of spaces only
    gives no token, the empty string gives one empty token and null gives none.  Nothing
    else changes: tabs, CR, LF, case and punctuation stay inside the tokens.

    ``split`` keeps trailing empty tokens, so the text is right-trimmed of spaces first
    (``rtrim`` trims U+0020 only).
    """
    t = _col(c)
    trimmed = F.rtrim(t)
    none = F.array().cast("array<string>")
    return (
        F.when(t.isNull(), none)
        .when((trimmed == "") & (t != ""), none)
        .otherwise(F.split(trimmed, " "))
    )
