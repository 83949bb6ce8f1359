"""Column expressions: region rules, epoch and date text, lenient numbers."""

from tremorlake.functions.numeric import json_number_text, lenient_double, lenient_long
from tremorlake.functions.region import area, area_clean, area_split, area_suffix
from tremorlake.functions.times import (
    epoch_ms_to_timestamp,
    epoch_to_local_text,
    epoch_to_utc_text,
    event_date,
    event_day_text,
    instant_literal,
    parse_date_pattern,
    parse_iso_naive,
    run_partition,
    utc_date_of_epoch_ms,
    utc_date_text_literal,
)

__all__ = [
    "area", "area_clean", "area_split", "area_suffix",
    "epoch_ms_to_timestamp", "epoch_to_local_text", "epoch_to_utc_text", "event_date",
    "event_day_text", "instant_literal", "json_number_text", "lenient_double", "lenient_long",
    "parse_date_pattern", "parse_iso_naive", "run_partition", "utc_date_of_epoch_ms",
    "utc_date_text_literal",
]
