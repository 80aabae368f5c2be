"""Title rules: which pages count as articles and how report labels are made.

Titles stay raw (percent-encoded or UTF-8, case-sensitive); nothing here
decodes them.  Lengths are counted in Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Home, search, error and server-path titles that never appear in a report.
# Exact, case-sensitive matches.
REPORT_BLOCKLIST = (
    "Main_Page",
    "404_error",
    "Special:Random",
    "Wikipedia:Hauptseite",
    "Wikipedia:Portada",
    "Special:AutoLogin",
    "Spezial:Suche",
    "Spezial:Search",
    "Portal:Huvudsida",
    "Spezial:Zuf%C3%A4llige_Seite",
    "index.html",
    "Wikipedia:P%C3%A1gina_principal",
    "w/index.php",
    "Special:Watchlist",
    "Special:Search",
    "Main20Page",
    "Pagina_principale",
    "A9diaAccueil_principal",
    "Hauptseite",
    "Hoofdpagina",
    "C3B3wna",
    "C3A1gina_principal",
    "Accueil_principal",
    "P%C3%A1gina_principal",
    "Strona_g%C5%82%C3%B3wna",
    "Search",
)

# A title starting with '%' and two capitals or digits looks like a mangled
# escape and is not reported.
LEADING_ESCAPE = "^%[A-Z0-9]{2}"

# Report titles shorter than this are not reported.
MIN_REPORT_TITLE_LENGTH = 3

# Article titles (the trailing ranking) must be longer than this.
MIN_ARTICLE_TITLE_LENGTH = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_article(name) -> Column:
    """True for titles the trailing ranking counts: no ':', no 'wiki' in any
    letter case, and more than three characters."""
    name = _col(name)
    return (
        ~name.contains(":")
        & ~F.lower(name).contains("wiki")
        & (F.length(name) > MIN_ARTICLE_TITLE_LENGTH)
    )


def is_blocked(text, blocklist=REPORT_BLOCKLIST) -> Column:
    return _col(text).isin(list(blocklist))


def has_leading_escape(text) -> Column:
    return _col(text).rlike(LEADING_ESCAPE)


def shorten_title(name) -> Column:
    """Split at every ':' and '/', keeping empty parts.  Up to three parts:
    the last one.  More: the last two, joined with no separator."""
    parts = F.split(_col(name), "[:/]", -1)
    return F.when(F.size(parts) <= 3, F.element_at(parts, -1)).otherwise(
        F.concat(F.element_at(parts, -2), F.element_at(parts, -1))
    )


def title_label(name, blocklist=REPORT_BLOCKLIST, min_length=MIN_REPORT_TITLE_LENGTH) -> Column:
    """The report label of a title, or null when the title is dropped.

    The raw title must pass the blocklist, the length check and the escape
    check; the shortened label must pass the blocklist and the escape check
    again, but not the length check, so a label may be short or empty.
    """
    name = _col(name)
    label = shorten_title(name)
    title_ok = ~is_blocked(name, blocklist) & (F.length(name) >= min_length) & ~has_leading_escape(name)
    label_ok = ~is_blocked(label, blocklist) & ~has_leading_escape(label)
    return F.when(title_ok & label_ok, label)


def page_of_title(name) -> Column:
    """The page that a title stands for, whatever its spelling: ``%`` and two
    hex digits become that byte, then spaces become ``_``.  A title whose bytes
    would not be UTF-8 stays as it is."""
    name = _col(name)
    pieces = F.regexp_extract_all(name, F.lit("[^%]+|%[0-9A-Fa-f]{2}|%"), F.lit(0))
    escaped = lambda piece: piece.startswith("%") & (F.length(piece) == 3)
    as_hex = F.transform(pieces, lambda piece: F.when(escaped(piece), F.substring(piece, 2, 2)).otherwise(F.hex(piece.cast("binary"))))
    decoded = F.when(name.contains("%"), F.unhex(F.array_join(as_hex, "")).cast("string")).otherwise(name)
    return F.when(F.is_valid_utf8(decoded), F.translate(decoded, " ", "_")).otherwise(name)


def clean_titles(df, name_col: str = "name", label_col: str = "label"):
    """Keep the rows whose title survives the report cleaning, with its
    label in ``label_col``."""
    return df.withColumn(label_col, title_label(name_col)).where(F.col(label_col).isNotNull())
