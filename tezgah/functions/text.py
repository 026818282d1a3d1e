"""Column expressions for Turkish text, lira amounts and price cells.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tezgah.schemas import MONEY

# Upper-case letters that Turkish folds to plain ASCII for place names.
PLACE_FOLD_FROM = "ÇĞİÖŞÜ"
PLACE_FOLD_TO = "CGIOSU"

# Turkish letters and their ASCII forms, as used when building URL slugs.
SLUG_FOLD_FROM = "çğıöşüÇĞİÖŞÜ"
SLUG_FOLD_TO = "cgiosuCGIOSU"

# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def turkish_lower(c) -> Column:
    """Lower case with Turkish dotted and dotless i: İ to i and I to ı first."""
    return F.lower(F.translate(_col(c), "İI", "iı"))


def chain_key(c) -> Column:
    """Canonical lookup key of a raw chain name: Turkish lower case, trimmed."""
    return strip(turkish_lower(c))


def place_fold(c) -> Column:
    """Upper case, then Turkish letters to ASCII: for matching place names."""
    return F.translate(F.upper(_col(c)), PLACE_FOLD_FROM, PLACE_FOLD_TO)


def slugify(c) -> Column:
    """URL slug: fold Turkish letters, lower-case, other runs to '-', trim '-'."""
    folded = F.lower(F.translate(_col(c), SLUG_FOLD_FROM, SLUG_FOLD_TO))
    dashed = F.regexp_replace(folded, "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def to_money(c) -> Column:
    """A number or dot-decimal text as the working decimal; anything else NULL."""
    return strip(c).try_cast(MONEY)


def lira_amount(c) -> Column:
    """Shop price text such as '₺1.099,90': drop the sign, spaces and dots,
    then the comma is the decimal point."""
    cleaned = F.regexp_replace(_col(c), r"(?U)[₺\s.]", "")
    return F.replace(cleaned, F.lit(","), F.lit(".")).try_cast(MONEY)


# First digits-separator-digits number of a cell, comma or dot as the point.
PUMP_NUMBER = r"(\d+[.,]\d+)"


def pump_price(c) -> Column:
    """Pump price of a text cell: the first decimal number, if above zero."""
    raw = F.regexp_extract(_col(c), PUMP_NUMBER, 1)
    value = F.replace(raw, F.lit(","), F.lit(".")).try_cast(MONEY)
    return F.when(value > 0, value)


def table_cells(line) -> Column:
    """Cells of a text table line: split on a tab or 2+ spaces, trimmed, blanks
    dropped (so a blank cell shifts the following ones left)."""
    parts = F.split(_col(line), r"\t| {2,}")
    trimmed = F.transform(parts, strip)
    return F.filter(trimmed, lambda x: x != "")
