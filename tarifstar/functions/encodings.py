"""Telling and undoing the text encodings of bytes that were read as they are.

Files carry no record of their encoding.  Text in UTF-8 has a pattern that other text
practically never has, so bytes that keep to it are UTF-8.  All other text is taken for
windows-1252, which also reads ISO-8859-1: that differs only in control characters that
no text uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
WINDOWS_1252 = "windows-1252"

# Where windows-1252 has printable characters and ISO-8859-1 has none.
_OWN_CODES = [b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")]
_OWN_CHARACTERS = bytes(_OWN_CODES).decode("cp1252")


def encoding_of_lines(line: Column) -> Column:
    """Aggregate over all lines of a file, in any order and in parts: the file's encoding."""
    return F.when(F.min(F.is_valid_utf8(line)), UTF_8).otherwise(WINDOWS_1252)


def decoded(line: Column, encoding: Column) -> Column:
    """The text of a line whose bytes were read as they are."""
    latin = F.decode(line.cast("binary"), "ISO-8859-1")
    western = F.translate(latin, "".join(map(chr, _OWN_CODES)), _OWN_CHARACTERS)
    return F.when(encoding == UTF_8, line).otherwise(western)
