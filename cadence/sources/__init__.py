"""Where data comes from and where results go."""

from cadence.sources.tables import (
    PLAYS_SCHEMA,
    SONGS_SCHEMA,
    PLAY_LINES_SCHEMA,
    SONG_CHANGES_SCHEMA,
    TABLE_SCHEMAS,
    read_table,
)
from cadence.sources.storage import shared_dir, job_dir

__all__ = [
    "PLAYS_SCHEMA",
    "SONGS_SCHEMA",
    "PLAY_LINES_SCHEMA",
    "SONG_CHANGES_SCHEMA",
    "TABLE_SCHEMAS",
    "read_table",
    "shared_dir",
    "job_dir",
]
