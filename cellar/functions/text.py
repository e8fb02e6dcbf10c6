"""Column expressions for literal splitting, label stripping and version times.

Every separator in this library is literal text, but Spark's ``split`` and
``regexp_extract_all`` take Java regular expressions.  ``literal_pattern``
turns a separator, given either as a Python string or as a per-row column,
into a pattern that matches exactly that text.  Java's regex split scans left
to right and takes non-overlapping matches, which is the splitting rule the
loader needs, so no per-row Python is involved anywhere in this module.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain line source ends a record at "\r\n", a lone "\r" or "\n"; "\r\n" is
# tried first, so it counts as one break.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"

#: Has one character for each byte, so text decoded with it keeps every byte.
LATIN1 = "ISO-8859-1"

ColumnOrStr = Column | str


def _quote(sep: str) -> str:
    """Java regex that matches ``sep`` literally (same rule as Pattern.quote)."""
    if not sep:
        raise ValueError("a separator must not be empty")
    if len(sep) == 1 and ord(sep) < 128:
        # Single ASCII characters take Java's split fast path: a bare
        # letter or digit, or a backslash before any other character.
        return sep if sep.isalnum() else "\\" + sep
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def literal_pattern(sep: ColumnOrStr) -> Column:
    """A regex column matching the separator ``sep`` as literal text.

    ``sep`` is a Python string (one separator for every row) or a Column
    holding each row's own separator.
    """
    if isinstance(sep, str):
        return F.lit(_quote(sep))
    single_ascii = (F.char_length(sep) == 1) & (F.ascii(sep) < 128)
    alnum = sep.rlike("^[A-Za-z0-9]$")
    quoted = F.concat(F.lit("\\Q"), F.replace(sep, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return (
        F.when(single_ascii & alnum, sep)
        .when(single_ascii, F.concat(F.lit("\\"), sep))
        .otherwise(quoted)
    )


def split_literal(text: Column, sep: ColumnOrStr) -> Column:
    """Split ``text`` on literal ``sep``, keeping every piece, empty ones too.

    Matches are leftmost and do not overlap: with ``...`` the text ``k....v``
    gives ``['k', '.v']``.  Text without the separator gives a one-element
    array, and empty text gives ``['']``.
    """
    return F.split(text, literal_pattern(sep), -1)


def drop_final_empty(parts: Column) -> Column:
    """Drop the last piece of a split when it is empty.

    Splitting a body that ends with its record separator (or an empty body)
    leaves an empty last piece that is not a record.
    """
    last = F.get(parts, F.size(parts) - 1)
    return F.when(last == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def after_marker(value: Column, marker: ColumnOrStr) -> Column:
    """The text after the first occurrence of ``marker``; ``''`` without one.

    Used to strip a label such as ``MAIN `` or ``x=`` from the front of a
    value.  NULL values stay NULL, so an absent field stays absent.
    """
    m = F.lit(marker) if isinstance(marker, str) else marker
    at = F.instr(value, m)
    return F.when(at > 0, F.substring(value, at + F.char_length(m), F.lit(2147483647))).otherwise(
        F.when(value.isNotNull(), F.lit(""))
    )


def epoch_millis_utc(ts: Column, is_ntz: bool = True) -> Column:
    """Epoch milliseconds of a timestamp read as UTC, whatever the session zone.

    ``TIMESTAMP_NTZ`` values carry no zone, so they are put together from
    their own day and time of day; a difference of timestamps would pass
    through the session zone and its clock changes.  Zoned ``TIMESTAMP`` values are absolute already.
    """
    if is_ntz:
        return F.floor(epoch_micros_utc(ts) / F.lit(1000)).cast("long")
    return F.unix_millis(ts)


def epoch_micros_utc(ts: Column, is_ntz: bool = True) -> Column:
    """Epoch microseconds of a timestamp read as UTC (see ``epoch_millis_utc``)."""
    if is_ntz:
        days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
        seconds = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
        return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.unix_micros(ts)
