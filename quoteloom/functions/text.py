"""Substring extraction using literal start and end markers."""

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, substr, substring_index, when

from quoteloom.rules import Markers


def _substring_after(text: Column, marker: str) -> Column:
    """Return the text after the first `marker`, or an empty string if it is not found.

    Uses byte offsets so that Spark does not have to decode a large page character by character.
    """
    byte_offset = octet_length(substring_index(text, marker, 1)) + len(marker.encode())
    return substr(text.cast("binary"), byte_offset + 1).cast("string")


def between(text: Column, markers: Markers) -> Column:
    """Return the text between the first start marker and the next end marker, or null if either is missing."""
    remainder = _substring_after(text, markers.start)
    extracted = substring_index(remainder, markers.end, 1)
    return when(octet_length(extracted) < octet_length(remainder), extracted)


def between_status(text: Column, markers: Markers) -> Column:
    """Return `ok` if `between` finds a match, even an empty one; otherwise `no_start` or `no_end`."""
    return (
        when(between(text, markers).isNotNull(), "ok")
        .when(text.contains(markers.start), "no_end")
        .otherwise("no_start")
    )
