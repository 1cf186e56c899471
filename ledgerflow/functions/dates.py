"""Parse dates in mixed formats, independent of the session's time zone and parser policy.

All formats are alternatives in a single regex, so each value is matched once regardless of the
number of formats. Trying parsers in sequence would throw and catch an exception for every mismatch.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_format,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    pmod,
    regexp_replace,
    split,
    transform,
    trunc,
    unix_micros,
    when,
)

from ledgerflow.functions.columns import as_column
from ledgerflow.functions.text import ascii_lower, whole

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_PLACEHOLDER = re.compile(r"<(\w+)>")
_PART_PATTERNS = {
    "Y": "(?!0000)[0-9]{4}",
    "y": "[0-9]{2}",
    "M": "1[0-2]|0?[1-9]",
    "Mon": f"(?i:{'|'.join(MONTHS)})",
    "D": "[12][0-9]|3[01]|0?[1-9]",
    "h": "2[0-3]|[01]?[0-9]",
    "m": "[0-5]?[0-9]",
    "s": "[0-5]?[0-9]",
    "sign": "[+-]",
    "zone_h": "[01][0-9]|2[0-3]",
    "zone_m": "[0-5][0-9]",
}

# Pattern overrides that match only valid dates: days 1-28, days 29-30, day 31, and the leap day.
_MULTIPLE_OF_FOUR_PATTERN = "(?:[02468][048]|[13579][26])"
_VALID_DAY_PATTERNS = (
    {"D": "1[0-9]|2[0-8]|0?[1-9]"},
    {
        "D": "29|30",
        "M": "1[0-2]|0?[13-9]",
        "Mon": f"(?i:(?!feb)){_PART_PATTERNS['Mon']}",
    },
    {"D": "31", "M": "1[02]|0?[13578]", "Mon": "(?i:jan|mar|may|jul|aug|oct|dec)"},
    {
        "D": "29",
        "M": "0?2",
        "Mon": "(?i:feb)",
        "Y": f"[0-9]{{2}}(?!00){_MULTIPLE_OF_FOUR_PATTERN}|(?!00){_MULTIPLE_OF_FOUR_PATTERN}00",
        "y": _MULTIPLE_OF_FOUR_PATTERN,
    },
)

_FIRST_TWO_DIGIT_YEAR = 1969
_MINUTES_PER_DAY = 24 * 60
_MICROS_PER_DAY = _MINUTES_PER_DAY * 60 * 1_000_000


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined as a regex template with placeholders and no capturing groups.

    The placeholders are `<Y>` or `<y>` (four- or two-digit year), `<M>` or `<Mon>` (month), `<D>` (day),
    `<h>`, `<m>` and `<s>` (time), and `<sign>`, `<zone_h>` and `<zone_m>` (UTC offset).
    """

    template: str

    def pattern(
        self, parts: Mapping[str, str] = _PART_PATTERNS, capture: bool = False
    ) -> str:
        group_prefix = "(" if capture else "(?:"
        return _PLACEHOLDER.sub(
            lambda match: f"{group_prefix}{parts[match[1]]})", self.template
        )


# Supported formats, identified by index. Ambiguous dates are month-first with slashes, day-first with dashes.
DATE_FORMATS = (
    DateFormat(
        r"<Y>-<M>-<D>(?:[ T]<h>:<m>:<s>(?:\.[0-9]+)?(?:Z|<sign><zone_h>:<zone_m>)?)?"
    ),
    DateFormat("<M>/<D>/<Y>"),
    DateFormat("<M>/<D>/<y>"),
    DateFormat("<Y>/<M>/<D> <h>:<m>:<s>"),
    DateFormat("<Y>/<M>/<D>"),
    DateFormat("<D>-<Mon>-<Y>"),
    DateFormat("<D>-<Mon>-<y>"),
    DateFormat("<Mon> <D>, <Y>"),
    DateFormat("<D>-<M>-<Y>"),
)
# Formats whose day/month order depends on convention.
AMBIGUOUS_FORMAT_INDICES = (1, 2, 8)


def date_pattern(forms: Sequence[DateFormat] = DATE_FORMATS) -> str:
    """Build a regex that matches exactly the strings that `parse_date` can parse."""
    return "|".join(
        fmt.pattern(_PART_PATTERNS | overrides)
        for overrides in _VALID_DAY_PATTERNS
        for fmt in forms
    )


def parse_date(
    text: Column | str, forms: Sequence[DateFormat] = DATE_FORMATS
) -> Column:
    """Parse a UTC date using the first matching format. Unmatched text and invalid dates become null."""
    group_names = [name for fmt in forms for name in _PLACEHOLDER.findall(fmt.template)]
    combined_pattern = whole("|".join(fmt.pattern(capture=True) for fmt in forms))
    # Groups from unmatched formats are empty, so all groups for a date part can be concatenated.
    replacement = ",".join(
        "".join(
            f"${group_no}"
            for group_no, name in enumerate(group_names, start=1)
            if name == part
        )
        for part in _PART_PATTERNS
    )
    parts = split(
        regexp_replace(text, rf"{combined_pattern}|(?s)\A.*", replacement), ","
    )
    # Bind the parts to a lambda argument so that Spark does not re-evaluate the regex for each reference.
    return transform(array(parts), _date_from_parts)[0]


def form_number(
    text: Column | str, forms: Sequence[DateFormat] = DATE_FORMATS
) -> Column:
    """Return the index of the first matching format, even if the date itself is invalid."""
    format_matches = (as_column(text).rlike(whole(fmt.pattern())) for fmt in forms)
    return coalesce(
        *(when(is_match, index) for index, is_match in enumerate(format_matches))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A cast would use the session's time zone."""
    micros = unix_micros(timestamp)
    epoch_days = (micros - pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def month_of(date: Column | str) -> Column:
    """Truncate a date to the first of the month, for cheap grouping and month arithmetic."""
    return trunc(date, "month")


def year_month(date: Column | str) -> Column:
    """Format a date as YYYY-MM for reports."""
    return date_format(date, "yyyy-MM")


def _date_from_parts(parts: Column) -> Column:
    fields = {name: parts[index] for index, name in enumerate(_PART_PATTERNS)}

    def to_minutes(hour_key: str, minute_key: str) -> Column:
        return fields[hour_key].cast("int") * 60 + fields[minute_key].cast("int")

    year_offset = pmod(fields["y"].cast("int") - _FIRST_TWO_DIGIT_YEAR, 100)
    full_year = when(
        fields["y"] != "", (year_offset + _FIRST_TWO_DIGIT_YEAR).cast("string")
    )
    month_no = find_in_set(ascii_lower(fields["Mon"]), lit(",".join(MONTHS))).cast(
        "string"
    )
    month = when(fields["Mon"] != "", month_no).otherwise(fields["M"])
    local_date = concat_ws(
        "-", full_year.otherwise(fields["Y"]), month, fields["D"]
    ).try_cast("date")

    offset_minutes = concat(fields["sign"], lit("1")).cast("int") * to_minutes(
        "zone_h", "zone_m"
    )
    day_shift = floor((to_minutes("h", "m") - offset_minutes) / _MINUTES_PER_DAY).cast(
        "int"
    )
    utc_date = date_add(local_date, when(fields["sign"] != "", day_shift).otherwise(0))
    return when(fields["D"] != "", utc_date)
