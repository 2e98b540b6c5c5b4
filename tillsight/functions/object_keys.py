"""Decode the URL-encoded object keys in storage notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import ColumnOrName

_UNESCAPED_PERCENT = "%(?![0-9A-Fa-f]{2})"
_SURROGATE_LEAD_BYTE = "(?i)%ED(?=%[AB][0-9A-F])"
_REPLACEMENT_CHARACTER = "%EF%BF%BD"


def decode_key(key: ColumnOrName) -> Column:
    """URL-decode an object key once, without failing on malformed input.

    Plus signs become spaces, percent signs outside a valid escape are preserved, and invalid UTF-8
    bytes become U+FFFD. ``url_decode`` rejects bare percent signs, so they are escaped first. It
    also replaces an encoded surrogate as a whole, whereas Unicode recommends one U+FFFD per byte.
    """
    escaped = F.regexp_replace(key, _UNESCAPED_PERCENT, "%25")
    decoded = F.url_decode(
        F.regexp_replace(escaped, _SURROGATE_LEAD_BYTE, _REPLACEMENT_CHARACTER)
    )
    plus_decoded = F.replace(key, F.lit("+"), F.lit(" "))
    return F.when(F.contains(key, F.lit("%")), decoded).otherwise(plus_decoded)
