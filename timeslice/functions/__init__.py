"""Column functions for versioned data: masks, zone conversion, counters, XML items."""

from timeslice.functions.scalars import (
    counter_to_long,
    first_item,
    local_to_utc,
    long_to_counter,
    mask_partial,
    minutes_crossed,
    quote_name,
    trimmed_length,
    utc_offset_minutes,
    utc_to_local,
    whole_number,
)

__all__ = [
    "counter_to_long",
    "first_item",
    "local_to_utc",
    "long_to_counter",
    "mask_partial",
    "minutes_crossed",
    "quote_name",
    "trimmed_length",
    "utc_offset_minutes",
    "utc_to_local",
    "whole_number",
]
