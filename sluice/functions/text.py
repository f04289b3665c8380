"""Text cleaning as staging stores it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
WHITE_SPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept exactly.

    ``btrim`` with a character set only looks at the two ends of the text, so
    long free text costs no more than short text.
    """
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def clean_text(c: Column) -> Column:
    """Strip outer white space and turn empty text into null."""
    return F.nullif(strip_white_space(c), F.lit(""))
