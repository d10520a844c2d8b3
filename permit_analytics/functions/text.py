"""Column expressions over permit ids, free text, dates and directory count texts, all built from Spark built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from permit_analytics import config


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform_permit_id(ref: Column | str) -> Column:
    """The public feed writes permit ids with spaces; the permit feed uses hyphens."""
    return F.translate(col(ref), " ", "-")


def parse_inspection_date(text: Column | str) -> Column:
    """Month/day/four-digit-year text, padded or not, after trimming spaces; anything else is null."""
    return F.try_to_date(F.trim(col(text)), config.INSPECTION_DATE_FORMAT)


def matches(text: Column | str, pattern: str) -> Column:
    """Regular-expression search anywhere in the text (``^`` anchors at the start); null text never matches."""
    return F.coalesce(col(text).rlike(pattern), F.lit(False))


def in_any_spelling(value: Column | str, values: tuple[str, ...]) -> Column:
    """One of ``values``, ignoring case and outer spaces; null is none of them."""
    return F.coalesce(F.lower(F.trim(col(value))).isin(*[v.lower() for v in values]), F.lit(False))


def is_adu_candidate_text(description: Column | str) -> Column:
    """Short descriptions that suggest an ADU: an include pattern matches and no exclude pattern does."""
    lowered = F.lower(col(description))
    return matches(lowered, config.CANDIDATE_INCLUDE) & ~matches(lowered, config.CANDIDATE_EXCLUDE)


def is_clean_description(description: Column | str) -> Column:
    """A full description that exists and holds none of the excluded words; null is never evidence."""
    lowered = F.lower(col(description))
    return lowered.isNotNull() & ~matches(lowered, config.DESCRIPTION_EXCLUDE)


def year_code(permit_id: Column | str) -> Column:
    return F.substring(col(permit_id), 1, 2)


def type_code(permit_id: Column | str) -> Column:
    return F.substring(col(permit_id), 3, 3)


def supplement_code(permit_id: Column | str) -> Column:
    return F.substring(col(permit_id), 9, 3)


def id_part(permit_id: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) hyphen-separated piece of a permit id, or null when there are fewer."""
    return F.get(F.split(col(permit_id), "-"), index)


def passes_code_rule(permit_id: Column | str) -> Column:
    """ADU code rule: year 17-20 and type 010 or 014, or type 016 of an original permit (supplement 000)."""
    tc = type_code(permit_id)
    return year_code(permit_id).isin(*config.ADU_YEAR_CODES) & (
        tc.isin(*config.ADU_TYPE_CODES)
        | ((tc == config.ADU_SUPPLEMENT_TYPE_CODE) & (supplement_code(permit_id) == config.ORIGINAL_SUPPLEMENT_CODE))
    )


def days_since(day: Column | str, origin: dt.date) -> Column:
    """Whole days from ``origin`` to ``day``; zero on the origin and negative before it."""
    return F.datediff(col(day), F.lit(origin))


def feature_year(issue_date: Column | str) -> Column:
    """Feature year Y when issued strictly after 1 January Y and before 1 January Y+1, for the feature years."""
    d = col(issue_date)
    y = F.year(d)
    first, last = config.FEATURE_YEARS[0], config.FEATURE_YEARS[-1]
    return F.when((F.dayofyear(d) > 1) & y.between(first, last), y)


def parse_project_count(text: Column | str) -> Column:
    """'12 projects' gives 12 and '1 project' 1; null, empty or unreadable text gives 0."""
    stripped = F.regexp_replace(col(text), " projects?", "")
    return F.coalesce(stripped.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_score_label(label: Column | str) -> Column:
    """The integer after the first colon of a score label; -1 without a colon, a label or an integer."""
    piece = F.get(F.split(col(label), ":"), 1)
    return F.coalesce(F.trim(piece).try_cast("int"), F.lit(-1))


def join_project_labels(labels: Column | str) -> Column:
    """Each label followed by ' & ', concatenated; no labels give an empty string."""
    return F.coalesce(F.array_join(F.transform(col(labels), lambda x: F.concat(x, F.lit(" & "))), ""), F.lit(""))


def compact_cells(cells: Column | str) -> Column:
    """Trimmed cell texts with the empty ones dropped, so later cells move left."""
    return F.filter(F.transform(col(cells), lambda x: F.trim(x)), lambda x: x != "")
