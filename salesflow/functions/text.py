"""Text repair and defect classification for damaged product and store names.

Raw names arrive damaged in four ways: UTF-8 bytes read as Windows-1252
("mojibake"), HTML entities, U+FFFD replacement characters, and padding with
extra white space.  These expressions repair or classify them without any
Python UDF, so they stay inside whole-stage code generation.

No kind of damage is in most texts.  Plain searches for a few fixed strings tell
where it can be, and the slower expressions run only there.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a string as probably mojibake: the Windows-1252 reading of
# the lead bytes of common two- and three-byte UTF-8 sequences.
MOJIBAKE_MARKERS = ("Ã", "Â", "â€", "â‚")
MOJIBAKE_MARKER = "|".join(MOJIBAKE_MARKERS)

# An HTML entity made of letters, such as "&amp;" or "&aacute;".
HTML_ENTITY = "&[a-zA-Z]+;"

REPLACEMENT_CHAR = "�"

# ASCII white space other than the space, and the line ends that may follow a trailing space.
OTHER_SPACES = ("\t", "\n", "\x0b", "\f", "\r")
LINE_ENDS = ("", "\n", "\r\n", "\r", "\u0085", "\u2028", "\u2029")

# The three entities that the cleaning decodes, in the order applied.
# "&amp;" goes first, so "&amp;aacute;" ends up as "á".
DECODED_ENTITIES = (("&amp;", "&"), ("&aacute;", "á"), ("&eacute;", "é"))


def _cp1252_upper_half() -> tuple[str, str]:
    """Characters that Windows-1252 places at bytes 0x80-0x9F, and those bytes.

    Returns two equally long strings for ``translate``: each Windows-1252
    character and the code point U+0080-U+009F of its byte.  The five bytes
    that Windows-1252 leaves undefined are absent.
    """
    source, target = [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        source.append(char)
        target.append(chr(byte))
    return "".join(source), "".join(target)


CP1252_CHARS, CP1252_BYTES = _cp1252_upper_half()


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_any(col: Column | str, parts: tuple[str, ...]) -> Column:
    """True where the text contains one of the parts; NULL for NULL."""
    return reduce(or_, [as_column(col).contains(part) for part in parts])


def has_mojibake_marker(col: Column | str) -> Column:
    return contains_any(col, MOJIBAKE_MARKERS)


def has_entity(col: Column | str) -> Column:
    c = as_column(col)
    return c.contains("&") & c.rlike(HTML_ENTITY)


def fix_mojibake(col: Column | str, passes: int = 1) -> Column:
    """Undo UTF-8 text that was decoded as Windows-1252, when a marker shows it.

    Each Windows-1252 character is mapped back to its byte and every other
    character up to U+00FF to its own code; the bytes are then read as UTF-8.
    If a character does not map, or the bytes are not valid UTF-8, the input
    is returned unchanged, so the expression never fails.  One layer is
    removed per pass.
    """
    out = as_column(col)
    for _ in range(passes):
        out = _fix_one_layer(out)
    return out


def _fix_one_layer(c: Column) -> Column:
    as_latin1 = F.translate(c, CP1252_CHARS, CP1252_BYTES)
    decoded = F.try_validate_utf8(F.encode(as_latin1, "ISO-8859-1").cast("string"))
    fits_one_byte = ~as_latin1.rlike("[^\\x{00}-\\x{FF}]")
    return F.when(has_mojibake_marker(c) & fits_one_byte, F.coalesce(decoded, c)).otherwise(c)


def decode_entities(col: Column | str) -> Column:
    out = as_column(col)
    for entity, char in DECODED_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def strip_replacement_char(col: Column | str) -> Column:
    return F.replace(as_column(col), F.lit(REPLACEMENT_CHAR), F.lit(""))


def normalize_whitespace(col: Column | str) -> Column:
    """Collapse runs of ASCII white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(as_column(col), "\\s+", " "))


def clean_text(col: Column | str, passes: int = 1) -> Column:
    """Full repair chain: entities, mojibake, U+FFFD removal, white space.

    Only the last step, the slowest, looks for white space.  It can find some where
    the given text has it, or where a removed U+FFFD stood between two spaces; read as
    Windows-1252, however often, a U+FFFD ends in "½".
    """
    c = as_column(col)
    repaired = strip_replacement_char(fix_mojibake(decode_entities(c), passes))
    spaced = contains_any(c, (REPLACEMENT_CHAR, "½", "  ", *OTHER_SPACES)) | c.startswith(" ") | c.endswith(" ")
    return F.when(spaced, normalize_whitespace(repaired)).otherwise(repaired)


# Defect classes in precedence order, and the class of text with none.
ISSUE_CLASSES = ("caracter_reemplazo", "mojibake", "entidad_html", "espacios")
CLEAN_CLASS = "limpio"


def classify_text_issue(col: Column | str) -> Column:
    """First matching defect class of raw text; NULL text counts as clean."""
    c = as_column(col)
    return (
        F.when(c.contains(REPLACEMENT_CHAR), "caracter_reemplazo")
        .when(has_mojibake_marker(c), "mojibake")
        .when(has_entity(c), "entidad_html")
        .when(reduce(or_, [c.endswith(f" {end}") for end in LINE_ENDS], c.contains("  ") | c.startswith(" ")), "espacios")
        .otherwise(CLEAN_CLASS)
    )


def flag_text_issue(name: Column | str, category: Column | str) -> Column:
    """Three-valued flag: the name or the category shows a text defect.

    Unlike ``classify_text_issue`` this ignores a single leading or trailing
    space, also fires on mojibake in the category, and is NULL when nothing
    matches and either input is NULL.
    """
    n = as_column(name)
    return contains_any(n, (*MOJIBAKE_MARKERS, "  ", REPLACEMENT_CHAR)) | has_entity(n) | has_mojibake_marker(category)
