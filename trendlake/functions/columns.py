"""Column expressions shared by every flatten, report and load step.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  Anything that may meet dirty input
uses the ``try_`` forms, which give null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed paths look like ``raw/<run date>/<region or GL>/<file>``; read from
# disk they carry a scheme and a root in front, so segments are counted from
# the end of the path.
_SEGMENT_FILE = -1
_SEGMENT_REGION = -2
_SEGMENT_DATE = -3

# A zero-padded ISO calendar date, the only form a run date may take.
RUN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_segment(path: Column | str, index: int) -> Column:
    """One ``/``-separated segment of a path, counted like ``element_at``."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(index))


def file_name(path: Column | str) -> Column:
    return path_segment(path, _SEGMENT_FILE)


def region_from_directory(path: Column | str) -> Column:
    """The directory holding a landed chart or comment file is its region."""
    return path_segment(path, _SEGMENT_REGION)


def run_date_text(path: Column | str) -> Column:
    """The run-date directory of a landed chart or comment file, as text."""
    return path_segment(path, _SEGMENT_DATE)


def run_date(path: Column | str) -> Column:
    """The run-date directory as a date (null when it is not a date)."""
    return F.try_to_date(run_date_text(path), "yyyy-MM-dd")


def region_from_file_stem(path: Column | str) -> Column:
    """A category file names its region: the file name up to its first dot."""
    return F.substring_index(file_name(path), ".", 1)


def comment_ordinal(path: Column | str) -> Column:
    """``comments_<i>.json`` holds the comments of chart position ``i``."""
    digits = F.regexp_extract(file_name(path), r"^comments_([0-9]+)\.json$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def file_kind(path: Column | str) -> Column:
    """Classify a landed file as ``videos``, ``comments`` or ``categories``."""
    p = _col(path)
    name = file_name(p)
    return (
        F.when(p.startswith("util/categories/") | p.contains("/util/categories/"), F.lit("categories"))
        .when(name == "videos.json", F.lit("videos"))
        .when(name.rlike(r"^comments_[0-9]+\.json$"), F.lit("comments"))
    )


def strip_handle_prefix(author: Column | str) -> Column:
    """Remove exactly one leading ``@`` from an author handle."""
    return F.regexp_replace(_col(author), r"^@", "")


def published_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in every job)."""
    return F.to_date(_col(ts))


def published_time(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a timestamp; fractions of a second are dropped."""
    return F.date_format(_col(ts), "HH:mm:ss")


def integer_text_to(c: Column | str, type_name: str) -> Column:
    """Decimal integer text to ``bigint`` or ``int``; anything else is null.

    Only optionally signed ASCII digits qualify, so ``'1.5'``, ``''`` and
    ``'c17'`` give null, and a value out of the target range gives null too.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(type_name))


def counter(c: Column | str) -> Column:
    return integer_text_to(c, "bigint")


def category_id_int(c: Column | str) -> Column:
    return integer_text_to(c, "int")


def first_map_entry(m: Column | str) -> Column:
    """First entry of a map in stored order as a ``struct<key, value>``.

    Null for a null or empty map (``element_at`` would raise under ANSI).
    """
    return F.try_element_at(F.map_entries(_col(m)), F.lit(1))


DURATION_DAYS = r"(?i)(\d+)D"
DURATION_CLOCK = r"(?i)T(?=\d+[HMS])(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"


def duration_seconds(text: Column | str) -> Column:
    """ISO-8601 duration text to whole seconds as ``int``.

    A missing part counts as 0, so null or unparseable text gives 0, and a
    fractional seconds part (``PT7.5S``) counts as 0.  Years, months and weeks
    are ignored.  The sum is taken in ``bigint`` and narrowed with
    ``try_cast``, so a value beyond the ``int`` range gives null.
    """
    text = F.coalesce(_col(text), F.lit(""))

    def number(pattern: str, group: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, pattern, group), F.lit("")), F.lit("0")).try_cast("bigint")

    hours = F.try_add(F.try_multiply(number(DURATION_DAYS, 1), F.lit(24)), number(DURATION_CLOCK, 1))
    minutes = F.try_add(F.try_multiply(hours, F.lit(60)), number(DURATION_CLOCK, 2))
    return F.try_add(F.try_multiply(minutes, F.lit(60)), number(DURATION_CLOCK, 3)).try_cast("int")


def is_valid_run_date(text: Column | str) -> Column:
    """True for zero-padded ``YYYY-MM-DD`` text naming a real calendar date."""
    text = _col(text)
    return F.coalesce(
        text.rlike(RUN_DATE_PATTERN)
        & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
        & (F.date_format(F.try_to_date(text, "yyyy-MM-dd"), "yyyy-MM-dd") == text),
        F.lit(False),
    )


def all_digits(c: Column | str) -> Column:
    """True when text is one or more ASCII digits (null counts as false)."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))
