"""Column expressions for review text and listing categories.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that str.strip() treats as white space: ASCII controls \t-\r,
# the separators \x1c-\x1f, space, NEL, no-break space, the Ogham space mark,
# the en-quad..hair-space range, line and paragraph separators, the narrow
# no-break space, the medium mathematical space and the ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
_WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# Everything outside the base64 alphabet (and its padding) is dropped before
# decoding, which also removes the CRLF breaks some encoders insert.
_NON_BASE64 = r"[^A-Za-z0-9+/=]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included).

    Spark's ``trim`` only removes ASCII spaces, so tabs and no-break spaces
    would survive it.
    """
    return F.regexp_replace(_col(c), f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def base64_bytes(c: str | Column) -> Column:
    """The bytes of base64 text after foreign characters are dropped; null when not valid base64."""
    return F.try_to_binary(F.regexp_replace(_col(c), _NON_BASE64, ""), F.lit("base64"))


def decode_base64_text(c: str | Column) -> Column:
    """Decode base64-encoded UTF-8 text.

    Characters outside the base64 alphabet are deleted first; missing trailing
    padding is accepted; input that is still not valid base64 gives null; the
    bytes are then read as UTF-8 with every invalid sequence replaced by
    U+FFFD.
    """
    return F.make_valid_utf8(base64_bytes(c).cast("string"))


def base64_bytes_are_utf8(c: str | Column) -> Column:
    """True when the base64 text decodes and its bytes are valid UTF-8.

    Null when the text does not decode at all.
    """
    return F.is_valid_utf8(base64_bytes(c).cast("string"))


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(_col(c))


def category_tokens(c: str | Column = "categories") -> Column:
    """Split a comma-joined category string into trimmed tokens.

    Empty tokens and repeats stay, case is kept, and a null string gives a
    null array (so ``explode`` yields no rows for it).  ``split`` keeps
    trailing empty pieces, so ``'a, ,a,'`` gives ``a, '', a, ''``.
    """
    return F.transform(F.split(_col(c), ","), strip_white_space)
