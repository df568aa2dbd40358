"""String tokenization and strict parsing of numbers and timestamps.

The parsers return null unless the input matches the format exactly: they do not trim and accept only
ASCII digits. Their patterns end in ``\\z`` because ``$`` would allow a trailing line separator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    concat_ws,
    from_json,
    json_array_length,
    lit,
    rtrim,
    split,
    unix_date,
    when,
)

from tidewatch.functions.time import DAY, HOUR, MINUTE, SECOND

_LOCAL_TIME_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_ZONE_OFFSET_PATTERN = r"^[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)\z"


def words(line: Column) -> Column:
    """Split a line on spaces and drop empty tokens. Return null for a null line."""
    return array_remove(split(line, " "), "")


def tokens(line: Column) -> Column:
    """Split a line on single spaces, dropping only trailing empty tokens.

    An empty line yields one empty token, while a line of only spaces yields none.
    """
    trimmed = rtrim(line)
    return when((trimmed == "") & (line != ""), array()).otherwise(split(trimmed, " "))


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``data_type``."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(data_type))


def epoch_seconds_ms(text: Column) -> Column:
    """Parse epoch seconds (one to ten digits) into epoch milliseconds."""
    return when(text.rlike(r"^[0-9]{1,10}\z"), text.try_cast("bigint") * SECOND)


def local_time_ms(text: Column) -> Column:
    """Parse a valid ``dd/MM/yyyy:HH:mm:ss`` into milliseconds since 1970-01-01 in local time."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    epoch_days = unix_date(iso_date.try_cast("date")).cast("bigint")
    hour, minute, second = (
        _parse_two_digits(text, position) for position in (12, 15, 18)
    )
    time_ms = epoch_days * DAY + hour * HOUR + minute * MINUTE + second * SECOND
    return when(text.rlike(_LOCAL_TIME_PATTERN), time_ms)


def zone_offset_ms(text: Column) -> Column:
    """Parse a ``+hhmm`` or ``-hhmm`` UTC offset of at most 18 hours into signed milliseconds."""
    sign = when(text.startswith("-"), -1).otherwise(1)
    offset_ms = _parse_two_digits(text, 2) * HOUR + _parse_two_digits(text, 4) * MINUTE
    return when(text.rlike(_ZONE_OFFSET_PATTERN), sign * offset_ms)


def get_json_integer(document: Column, field: str) -> Column:
    """Extract a field from a well-formed JSON object if it is a 64-bit integer literal, else null."""
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # from_json ignores text after the first value. Wrapping the document in an array makes such text
    # an error, unless it closes the array early. In that case an appended element leaves the length
    # unchanged, which the second check detects.
    wrapped_length, padded_length = (
        json_array_length(concat(lit("["), document, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    is_single_value = (wrapped_length == 1) & (padded_length == 2)
    return when(
        is_single_value, from_json(document, f"`{field}` bigint", strict_options)[field]
    )


def _parse_two_digits(text: Column, position: int) -> Column:
    return text.substr(position, 2).try_cast("bigint")
