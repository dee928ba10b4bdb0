"""Sources: the landed-line tables and folders of landed text files."""

from siteload.sources.tables import read_table, stream_table

__all__ = [
    "read_table",
    "stream_table",
]
