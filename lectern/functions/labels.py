"""Display labels of authors, texts and editions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.text import first_segment


def era(year: Column) -> Column:
    """``'<abs(y)> BC'`` for negative years, ``'<y> AD'`` otherwise."""
    return F.when(year < 0, F.concat(F.abs(year).cast("string"), F.lit(" BC"))) \
        .otherwise(F.concat(year.cast("string"), F.lit(" AD")))


def author_label(name: Column | str = "author_name", birth: Column | str = "author_birth_year",
                 death: Column | str = "author_death_year",
                 floruit: Column | str = "author_floruit") -> Column:
    """First ', ' segment of the name plus a lifespan suffix; never null.

    Suffix: nothing; ``(fl.YYYY)`` from the floruit's first four characters;
    ``(d.<era>)``; ``(b.<era>)``; or ``(<abs(birth)>-<era(death)>)``.
    """
    name, birth, death, floruit = (F.col(c) if isinstance(c, str) else c
                                   for c in (name, birth, death, floruit))
    suffix = (F.when(birth.isNull() & death.isNull() & floruit.isNull(), F.lit(""))
              .when(birth.isNull() & death.isNull(),
                    F.concat(F.lit(" (fl."), F.substring(floruit, 1, 4), F.lit(")")))
              .when(birth.isNull(), F.concat(F.lit(" (d."), era(death), F.lit(")")))
              .when(death.isNull(), F.concat(F.lit(" (b."), era(birth), F.lit(")")))
              .otherwise(F.concat(F.lit(" ("), F.abs(birth).cast("string"), F.lit("-"),
                                  era(death), F.lit(")"))))
    return F.concat(F.coalesce(first_segment(name), F.lit("")), suffix)


TEXT_LABEL_STYLES = ("full", "book", "short")


def text_label(style: str = "full", title: Column | str = "text_title",
               year: Column | str = "text_original_publication_year",
               author: Column | str = "text_author") -> Column:
    """Text label in style ``full``, ``book`` or ``short``; null when the title is null.

    full:  ``T (era) - A`` or ``T - A``, with ``Unknown`` for a missing author
    book:  ``T (era) `` or ``T ``
    short: ``T (era)`` or ``T``
    """
    if style not in TEXT_LABEL_STYLES:
        raise ValueError(f"unknown text label style {style!r}")
    title, year, author = (F.col(c) if isinstance(c, str) else c for c in (title, year, author))
    with_year = F.concat(F.lit(" ("), era(year), F.lit(")"))
    if style == "full":
        tail = F.concat(F.when(year.isNull(), F.lit("")).otherwise(with_year), F.lit(" - "),
                        F.coalesce(author, F.lit("Unknown")))
    elif style == "book":
        tail = F.concat(F.when(year.isNull(), F.lit("")).otherwise(with_year), F.lit(" "))
    else:
        tail = F.when(year.isNull(), F.lit("")).otherwise(with_year)
    return F.concat(title, tail)


def floruit_short(floruit: Column | str = "author_floruit") -> Column:
    """Report form of a floruit: five characters when it starts with '-', else four."""
    floruit = F.col(floruit) if isinstance(floruit, str) else floruit
    return F.when(F.substring(floruit, 1, 1) == "-", F.substring(floruit, 1, 5)) \
        .otherwise(F.substring(floruit, 1, 4))


def edition_label(title: Column, year: Column, editor: Column, language: Column,
                  isbn: Column, isbn13: Column) -> Column:
    """Edition title followed by the parts that are known.

    An ISBN without its ISBN-13 makes the whole label null, as does a null title.
    """
    def part(prefix: str, value: Column) -> Column:
        return F.when(value.isNull(), F.lit("")).otherwise(
            F.concat(F.lit(prefix), value.cast("string"), F.lit(")")))

    isbn_part = F.when(isbn.isNull(), F.lit("")).otherwise(
        F.concat(F.lit(" (ISBN "), isbn, F.lit("/"), isbn13, F.lit(")")))
    return F.concat(title, part(" (published ", year), part(" (editors: ", editor),
                    part(" (language: ", language), isbn_part)


def _era_sql(y: str) -> str:
    return (f"CASE WHEN {y} < 0 THEN CAST(abs({y}) AS VARCHAR) || ' BC' "
            f"ELSE CAST({y} AS VARCHAR) || ' AD' END")


def author_label_sql(prefix: str = "", template: str | None = None) -> str:
    """The author label as standard SQL over ``<prefix>author_*`` columns.

    With ``template``, returns it with ``{label}`` replaced by that expression;
    used by reference queries that check the DataFrame operators.
    """
    n, b, d, f = (prefix + c for c in ("author_name", "author_birth_year", "author_death_year",
                                        "author_floruit"))
    expr = (f"(coalesce(split_part({n}, ', ', 1), '') || CASE "
            f"WHEN {b} IS NULL AND {d} IS NULL AND {f} IS NULL THEN '' "
            f"WHEN {b} IS NULL AND {d} IS NULL THEN ' (fl.' || left({f}, 4) || ')' "
            f"WHEN {b} IS NULL THEN ' (d.' || {_era_sql(d)} || ')' "
            f"WHEN {d} IS NULL THEN ' (b.' || {_era_sql(b)} || ')' "
            f"ELSE ' (' || CAST(abs({b}) AS VARCHAR) || '-' || {_era_sql(d)} || ')' END)")
    return expr if template is None else template.replace("{label}", expr)


def text_label_sql(style: str = "full", prefix: str = "", template: str | None = None) -> str:
    """The text label of ``style`` as standard SQL over ``<prefix>text_*`` columns."""
    t, y, a = (prefix + c for c in ("text_title", "text_original_publication_year", "text_author"))
    with_year = f"' (' || {_era_sql(y)} || ')'"
    if style == "full":
        tail = f"CASE WHEN {y} IS NULL THEN '' ELSE {with_year} END || ' - ' || coalesce({a}, 'Unknown')"
    elif style == "book":
        tail = f"CASE WHEN {y} IS NULL THEN '' ELSE {with_year} END || ' '"
    else:
        tail = f"CASE WHEN {y} IS NULL THEN '' ELSE {with_year} END"
    expr = f"({t} || {tail})"
    return expr if template is None else template.replace("{" + f"{style}_label" + "}", expr)
