"""Column expressions shared by the analyses."""

from cadence.functions.time import (
    PLAY_TIME_FORMAT,
    parse_play_time,
    play_time_is_valid,
    to_date_ntz,
    hour_start,
)
from cadence.functions.keys import md5_text_key, md5_draw

__all__ = [
    "PLAY_TIME_FORMAT",
    "parse_play_time",
    "play_time_is_valid",
    "to_date_ntz",
    "hour_start",
    "md5_text_key",
    "md5_draw",
]
