"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation, and none of them can fail a run: text that
does not parse becomes NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A local date-time as landed: date, 'T' or one space, time, and an
# optional fraction of up to six digits. Anything else is not a time.
LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# A whole number, optionally signed, with nothing around it.
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+\z"


def parse_local_timestamp(text: Column) -> Column:
    """Text in the landed local date-time form as a timestamp, else NULL.

    The wall time is read in the session time zone, which jobs pin to UTC
    (see ``terrace.session.job_session``). Impossible dates such as
    February 30th also give NULL.
    """
    normalized = F.regexp_replace(text, " ", "T")
    return F.when(text.rlike(LOCAL_DATETIME_PATTERN), normalized.try_cast("timestamp"))


def parse_decimal_text(text: Column, precision: int, scale: int) -> Column:
    """Decimal text (surrounding white space ignored) as decimal(p, s).

    Text that is not a number, or that needs more integer digits than the
    type holds, gives NULL.
    """
    return F.trim(text).try_cast(f"decimal({precision},{scale})")


def parse_whole_number(text: Column, type_name: str = "int") -> Column:
    """Text holding a whole number as an integer type, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast(type_name))


def format_local_timestamp(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-ddTHH:mm:ss', plus '.ffffff' when the fraction is not zero."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != F.lit("000000"), F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def base_name(path: Column) -> Column:
    """The last part of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def glob_to_regex(glob: str) -> str:
    """An anchored regular expression for a file-name glob ('*', '?', '[...]')."""
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = glob.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                out.append("[" + glob[i + 1 : end].replace("!", "^", 1) + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + r"(?![\s\S])"  # the very end, for Java and Python alike


def name_matches(path: Column, glob: str) -> Column:
    """TRUE when the file name of ``path`` matches the glob (e.g. 'app_events_??.json')."""
    return base_name(path).rlike(glob_to_regex(glob))


def relative_path(path: Column, root: str) -> Column:
    """``path`` relative to the folder ``root`` (any URI scheme or authority in front is ignored)."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    return F.regexp_replace(path, "^.*?" + re.escape(root_path) + "/", "")
