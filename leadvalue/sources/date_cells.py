"""Excel serial date conversion. A cell stores a day count, and only its number format marks it as a date."""

from __future__ import annotations

import datetime
import re
from xml.etree import ElementTree

# Epoch of each date system. The 1900 system counts a nonexistent 29 February 1900, so earlier dates are off by one.
_EPOCHS = {1900: datetime.datetime(1899, 12, 30), 1904: datetime.datetime(1904, 1, 1)}
_FALSE_LEAP_DAY = 60
# IDs of the built-in date and time number formats, from ECMA-376.
_BUILT_IN_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# Matches quoted and escaped literals, colours and locales, plus duration formats such as [h]:mm, which are not dates.
_NON_DATE_TOKEN_PATTERN = re.compile(
    r'.*\[(?:h+|m+|s+)\].*|"[^"]*"|[\\_*].|\[[^\]]*\]', re.IGNORECASE
)

DATE_STYLE, TIME_STYLE = 1, 2
STYLES = (
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf numFmtId="0"/>'
    '<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>'
)


def find_date_styles(style_sheet: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    is_date_format = dict.fromkeys(map(str, _BUILT_IN_FORMATS), True)
    for custom_format in style_sheet.iterfind("{*}numFmts/{*}numFmt"):
        format_tokens = _NON_DATE_TOKEN_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        )
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("[ymdhs]", format_tokens, re.IGNORECASE)
        )
    styles = enumerate(style_sheet.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in styles
        if is_date_format.get(style.get("numFmtId"))
    }


def serial_to_iso(serial: float, date_system: int) -> str | None:
    """Convert a serial date to a millisecond-precision ISO string (date only at midnight), or None if out of range."""
    serial += date_system == 1900 and serial < _FALSE_LEAP_DAY
    try:
        timestamp = _EPOCHS[date_system] + datetime.timedelta(
            milliseconds=round(serial * 86_400_000)
        )
    except OverflowError:
        return None
    return timestamp.isoformat(" ").removesuffix(" 00:00:00")


def to_serial_date(value: datetime.date, date_system: int) -> float:
    """Convert a date or datetime to a serial date, using wall-clock time and ignoring any time zone."""
    time = value.time() if isinstance(value, datetime.datetime) else datetime.time()
    days = (
        datetime.datetime.combine(value, time) - _EPOCHS[date_system]
    ) / datetime.timedelta(days=1)
    return days - (date_system == 1900 and days < _FALSE_LEAP_DAY + 1)
