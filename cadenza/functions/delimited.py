"""Column functions for the delivery dialect.

The dialect: comma separated, no quoting, a backslash makes the next
character literal (``\\,`` is a comma inside a field), ``\\N`` or an empty
field is NULL, nothing is trimmed, lines may end in CR.  Spark's CSV reader
cannot honour a backslash-escaped delimiter without quoting, so records are
split with one regular expression over the line, entirely inside the JVM:

* a line ending in an unpaired backslash is rejected (``dangling_escape``),
  which also keeps every line independent of the next;
* fields are the matches of ``((?:[^,\\\\]++|\\\\.)*+),`` over the line plus
  a final comma (possessive quantifiers, so no backtracking);
* the NULL markers are matched on the raw text before unescaping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """How delimited text is written: separators, escaping, quoting and NULLs.

    ``escape`` makes the next character literal in unquoted fields; with
    ``quote``, a field may be enclosed in quotes, where a doubled quote is one and
    all else is ordinary text, line ends included
    (``cadenza.sources.delivery.whole_records`` joins such lines);
    ``null_markers`` are raw texts read as NULL (the first one is written for
    NULL); ``width_check`` makes a wrong field count an error.
    """
    delimiter: str = ","
    escape: str | None = "\\"
    quote: str | None = None
    null_markers: tuple[str, ...] = ("\\N", "")
    header_lines: int = 1
    trim: bool = False
    width_check: bool = True


# The delivered catalogue files: comma, backslash escape, \N or empty for NULL,
# one header line, nothing trimmed, wrong width an error.
DELIVERY_DIALECT = Dialect()
# The same files read tolerantly: too few or too many fields are accepted.
TOLERANT_DIALECT = Dialect(width_check=False)
# The same files from senders that quote some fields.
QUOTED_DIALECT = Dialect(quote='"', width_check=False)
# The answer file: pipe separated, double-quoted, NULL written as NULL, no header.
EXPORT_DIALECT = Dialect(delimiter="|", escape=None, quote='"',
                         null_markers=("NULL", "null", ""), header_lines=0)


def _lit_char(ch: str) -> str:
    """A single character as a literal in a Java regular expression."""
    return ch if ch.isalnum() else "\\" + ch


def quoted_pattern(dialect: Dialect) -> str:
    """Text from a quote to the next one that isn't doubled."""
    q = _lit_char(dialect.quote)
    return f"{q}(?:[^{q}]++|{q}{q})*+{q}"


def field_pattern(dialect: Dialect = DELIVERY_DIALECT) -> str:
    """Runs of ordinary characters or escape pairs, then a delimiter (possessive).

    A field that begins with a quote is quoted if a delimiter follows the closing one.
    """
    d = _lit_char(dialect.delimiter)
    quoted = f"{quoted_pattern(dialect)}(?={d})|" if dialect.quote else ""
    if dialect.escape is None:
        return f"(?s)({quoted}[^{d}]*+){d}"
    e = _lit_char(dialect.escape)
    return f"(?s)({quoted}(?:[^{d}{e}]++|{e}.)*+){d}"


def dangling_pattern(dialect: Dialect = DELIVERY_DIALECT) -> str:
    """An odd number of escape characters at the very end of the line."""
    e = _lit_char(dialect.escape)
    return f"(?s)(?<!{e})(?:{e}{e})*{e}\\z"


def escape_pair_pattern(dialect: Dialect = DELIVERY_DIALECT) -> str:
    """One escape pair; the replacement keeps its second character."""
    return f"(?s){_lit_char(dialect.escape)}(.)"


# The delivery dialect's patterns, as used throughout.
FIELD_PATTERN = field_pattern()
DANGLING_PATTERN = dangling_pattern()
ESCAPE_PAIR_PATTERN = escape_pair_pattern()
NULL_MARKER = "\\N"
# Base name of a delivered file without ".csv", a compression's ending and a "_N" suffix.
KIND_PATTERN = r"([^/]+?)(?:_[0-9]+)?\.csv(?:\.[a-z0-9]+)?$"
# The delivery date folder of landing/music/DATE/BATCH/FILE.
DELIVERY_DATE_PATTERN = r"(?:^|/)music/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+/[^/]+$"


def strip_final_cr(line: Column) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    return F.regexp_replace(line, F.lit("\r\\z"), F.lit(""))


def is_dangling(line: Column, dialect: Dialect = DELIVERY_DIALECT) -> Column:
    """True when the line ends in an unpaired escape character."""
    if dialect.escape is None:
        return F.lit(False)
    return line.rlike(dangling_pattern(dialect))


def raw_fields(line: Column, dialect: Dialect = DELIVERY_DIALECT) -> Column:
    """The raw (still escaped) fields of a record, in order."""
    if dialect.escape is None and not dialect.quote:
        return F.split(line, f"\\Q{dialect.delimiter}\\E", -1)
    return F.regexp_extract_all(F.concat(line, F.lit(dialect.delimiter)),
                                F.lit(field_pattern(dialect)), 1)


def field_value(raw: Column, dialect: Dialect = DELIVERY_DIALECT) -> Column:
    """NULL for a NULL marker, else the text with escapes resolved (and trimmed if asked).

    Quoted text is never NULL and stays as it is, but for doubled quotes.
    """
    is_null = F.lit(False)
    for marker in dialect.null_markers:
        is_null = is_null | (raw == marker)
    value = raw if dialect.escape is None else F.regexp_replace(
        raw, F.lit(escape_pair_pattern(dialect)), F.lit("$1"))
    if dialect.trim:
        value = F.trim(value)
    value = F.when(is_null, F.lit(None).cast("string")).otherwise(value)
    if not dialect.quote:
        return value
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit(dialect.quote * 2), F.lit(dialect.quote))
    return F.when(raw.rlike(rf"(?s)\A{quoted_pattern(dialect)}\z"), inner).otherwise(value)


def split_fields(line: Column, dialect: Dialect = DELIVERY_DIALECT) -> Column:
    """Field values of a record (NULL for a dangling line)."""
    return F.when(is_dangling(line, dialect), F.lit(None).cast("array<string>")).otherwise(
        F.transform(raw_fields(line, dialect), lambda raw: field_value(raw, dialect)))


def escape_field(value: Column, dialect: Dialect = DELIVERY_DIALECT) -> Column:
    """Inverse of ``field_value`` for non-empty text: escape the escape and the delimiter."""
    chars = _lit_char(dialect.escape) + _lit_char(dialect.delimiter)
    return F.regexp_replace(value, F.lit(f"([{chars}])"),
                            F.lit(_replacement_prefix(dialect.escape) + "$1"))


def _replacement_prefix(escape: str) -> str:
    """The escape character as literal text in a Java replacement string."""
    return "\\" + escape if escape in ("\\", "$") else escape


def render_line(columns: list[Column], dialect: Dialect = EXPORT_DIALECT) -> Column:
    """One output line: fields quoted (inner quotes doubled), NULL as the first marker."""
    quote = dialect.quote or ""
    fields = []
    for col in columns:
        text = col.cast("string")
        if quote:
            text = F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)),
                            F.lit(quote))
        elif dialect.escape:
            text = escape_field(text, dialect)
        fields.append(F.when(col.isNull(), F.lit(dialect.null_markers[0])).otherwise(text))
    return F.concat_ws(dialect.delimiter, *fields)


def file_kind(file_name: Column) -> Column:
    """Artist, Album, Genre, MediaType, Playlist, PlaylistTrack or Track, from the name."""
    return F.regexp_extract(file_name, KIND_PATTERN, 1)


def file_folder(file_name: Column) -> Column:
    """The file name up to and including its last '/'."""
    return F.regexp_extract(file_name, r"^(.*/)", 1)


def delivery_date(file_name: Column) -> Column:
    """The DATE folder of landing/music/DATE/BATCH/ as a date (NULL if absent)."""
    text = F.regexp_extract(file_name, DELIVERY_DATE_PATTERN, 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))
