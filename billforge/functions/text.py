"""String expressions: e-mail domains, credit codes, flags and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_domain(c: Column) -> Column:
    """Text after the last '@' of an address; the whole text when there is none."""
    return F.substring_index(c, "@", -1)


def domain_suffixes(domain: Column) -> Column:
    """The domain and every remainder after dropping leading labels, longest first.

    `a.b.example.edu` gives [a.b.example.edu, b.example.edu, example.edu, edu].
    """
    labels = F.split(domain, r"\.", -1)
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."),
    )


def append_code(existing: Column, code: str) -> Column:
    """Append a credit code after a comma; just the code when there is none yet."""
    return F.when(existing.isNull(), F.lit(code)).otherwise(F.concat(existing, F.lit("," + code)))


def yes_flag(c: Column) -> Column:
    """True when the text is 'yes' in any case; never NULL."""
    return F.coalesce(F.lower(c) == F.lit("yes"), F.lit(False))


def plain_text(c: Column) -> Column:
    """Text of a decimal with at least one decimal place, never in exponent form.

    A cast alone writes a zero with many places as 0E-13 when ANSI mode is
    off. A number of 1 or more has no exponent, so the places of such a number
    are taken from the amount plus one.
    """
    size, text = F.abs(c), c.cast("string")
    places = F.substring_index((size + F.lit(1)).cast("string"), ".", -1)
    plain = F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.floor(size).cast("string"), F.lit("."), places)
    return F.when(text.contains("E"), plain).otherwise(text)


def dollar_text(c: Column) -> Column:
    """Plain decimal text with a '$' prefix; NULL becomes ''."""
    return F.coalesce(F.concat(F.lit("$"), plain_text(c)), F.lit(""))
