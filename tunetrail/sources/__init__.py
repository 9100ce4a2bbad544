"""Sources and sinks: declared schemas, table readers, writers and the checkpoint."""

from tunetrail.sources.checkpoint import (
    checkpoint_bounds,
    format_day,
    read_checkpoint,
    read_state_day,
    write_checkpoint,
)
from tunetrail.sources.sinks import (
    append_plays,
    read_report,
    write_catalog,
    write_listens,
    write_report,
    write_sessions,
)
from tunetrail.sources.storage import path_exists, reliable_checkpoint, run_dir, shared_dir
from tunetrail.sources.tables import read_catalog, read_listens, read_play_log, read_table

__all__ = [
    "append_plays",
    "checkpoint_bounds",
    "format_day",
    "path_exists",
    "read_catalog",
    "read_checkpoint",
    "read_listens",
    "read_play_log",
    "read_report",
    "read_state_day",
    "read_table",
    "reliable_checkpoint",
    "run_dir",
    "shared_dir",
    "write_catalog",
    "write_checkpoint",
    "write_listens",
    "write_report",
    "write_sessions",
]
