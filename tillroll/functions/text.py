"""Text handling: null markers, Unicode-aware trimming, upper-casing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tillroll.schemas import NULL_TOKENS

# The characters Python's str.strip() removes: the Unicode White_Space set
# (tab, newline, no-break space, the typographic spaces, ...) plus the
# separator controls U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_token(c: Column) -> Column:
    """The value, or null when the whole field is a missing-value marker."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None)).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space; inner spaces stay."""
    return F.trim(c, F.lit(WHITE_SPACE))


def normalize_description(c: Column) -> Column:
    """Trimmed and upper-cased by full Unicode rules (straße -> STRASSE)."""
    return F.upper(strip_space(c))
