"""Expressions for decoding, trimming, tokenization and tab-separated fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to trim: Unicode whitespace and the separators U+001C to U+001F. The highest code point is U+3000.
LINE_PADDING = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Possessive quantifiers prevent deep regex recursion on tokens with thousands of dot-separated parts.
_WORD = r"[\p{L}\p{M}\p{Nd}_]++(?:\.[\p{L}\p{M}\p{Nd}_]++)*+"

# Escape in this order and unescape in reverse order.
_FIELD_ESCAPES = (("\\", r"\x5c"), ("\t", r"\x09"))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def strip_line(line: Column) -> Column:
    """Trim leading and trailing `LINE_PADDING` characters from `line`."""
    # Fast path: trimming by a character set scans the whole line, and few log lines need trimming.
    is_trimmed = line.endswith('"') & F.ascii(line).between(ord("!"), ord("~"))
    return F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(LINE_PADDING)))


def words(text: Column) -> Column:
    """Tokenize `text` into runs of letters, combining marks, digits and underscores, allowing single inner dots."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def join_tab_fields(*fields: Column) -> Column:
    """Escape and tab-join `fields` so they round-trip through `get_tab_field`. Return null if any field is null."""
    parts = []
    for field in fields:
        for raw, escaped in _FIELD_ESCAPES:
            field = F.replace(field, F.lit(raw), F.lit(escaped))
        parts += [F.lit("\t"), field]
    return F.concat(*parts[1:])


def get_tab_field(joined: Column, position: int) -> Column:
    """Extract and unescape the field at the 1-based `position` in a `join_tab_fields` string."""
    field = F.substring_index(F.substring_index(joined, "\t", position), "\t", -1)
    for raw, escaped in reversed(_FIELD_ESCAPES):
        field = F.replace(field, F.lit(escaped), F.lit(raw))
    return field
