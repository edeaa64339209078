"""Column expressions that normalize manually entered phone numbers, names and timestamps."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two supported formats: yyyy-MM-dd HH:mm:ss and dd/MM/yyyy HH:mm:ss. Year 0000 is rejected as invalid.
YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DAY_FIRST_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"


def standard_phone(phone: Column) -> Column:
    """Normalize a phone number to national format if it has a ``+20`` or ``20`` prefix or lacks its leading zero."""
    length = F.length(phone)
    subscriber_start = (
        F.when(phone.startswith("+20"), 4)
        .when(phone.startswith("20") & (length == 12), 3)
        .when(length == 10, 1)
    )
    return F.coalesce(
        F.concat(F.lit("0"), F.substring(phone, subscriber_start, 10)), phone
    )


def wallet_prefix(wallet: Column) -> Column:
    """Extract the network prefix of a wallet number without normalizing it."""
    return F.substring(wallet, 1, 3)


def folded_name(name: Column) -> Column:
    """Trim a name, collapse repeated spaces and lowercase ASCII letters. Return null if the result is empty."""
    trimmed = F.regexp_replace(F.trim(name), " {2,}", " ")
    return F.nullif(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def local_time(text: Column) -> Column:
    """Parse ``text`` as a local timestamp. Return null unless it is valid, zero-padded and in a supported format.

    The result is a ``timestamp_ntz``, so times in a daylight saving gap of the session time zone are preserved.
    """
    year, month, day, time_part = (
        F.substring(text, *span) for span in ((7, 4), (4, 2), (1, 2), (11, 9))
    )
    year_first_text = F.concat(F.concat_ws("-", year, month, day), time_part)
    return (
        F.when(text.rlike(YEAR_FIRST_PATTERN), text)
        .when(text.rlike(DAY_FIRST_PATTERN), year_first_text)
        .try_cast("timestamp_ntz")
    )


def parse_business_date(text: Column) -> Column:
    """Return the date of the timestamp in ``text``, or null if it cannot be parsed."""
    return local_time(text).cast("date")
