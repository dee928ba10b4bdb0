"""Sinks: publish tables atomically and append audit history."""

from siteload.sinks.tables import (
    all_or_none,
    append_rows,
    fresh_folder,
    make_folder,
    path_exists,
    path_exists_or_empty,
    publish_version,
    read_history,
    remove_own_folder,
    replace_table,
    set_location,
    stored,
    version_location,
    working_root,
)

__all__ = [
    "all_or_none",
    "append_rows",
    "fresh_folder",
    "make_folder",
    "path_exists",
    "path_exists_or_empty",
    "publish_version",
    "read_history",
    "remove_own_folder",
    "replace_table",
    "set_location",
    "stored",
    "version_location",
    "working_root",
]
