"""Text column expressions: stripping, code normalisation, title case, zips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: ASCII space, tab, line
# feed, vertical tab, form feed, carriage return, and the Unicode spaces and
# line separators (NEL, no-break space, ogham space, en quad .. hair space,
# line and paragraph separators, narrow no-break, medium math, ideographic).
WS_CLASS = (r"[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Text that counts as missing once stripped.
PLACEHOLDERS = ["", "nan", "None"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col_(c), rf"\A{WS_CLASS}+|{WS_CLASS}+\z", "")


def clean_code(c: str | Column) -> Column:
    """Stripped and lower-cased code (order status, payment type)."""
    return F.lower(strip_ws(c))


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, with empty and placeholder values turned into NULL."""
    s = strip_ws(c)
    return F.when(~s.isin(PLACEHOLDERS), s)


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter,
    lower-case every other letter ('pozo-hondo d'agua' -> 'Pozo-Hondo D'Agua').

    The text is split after every non-letter, each piece gets an upper-case
    first character and a lower-case rest, and the pieces are joined back.
    """
    pieces = F.split(col_(c), r"(?<=\P{L})", -1)
    fixed = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(fixed, "")


def pad_zip(c: str | Column, width: int = 5) -> Column:
    """Stripped zip prefix, left-padded with zeros when shorter than ``width``.
    Longer values are kept whole (``lpad`` alone would truncate them)."""
    s = strip_ws(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)
