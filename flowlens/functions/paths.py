"""Filter capture files by path and derive flow labels from their paths."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace

# Paths with this prefix contain malware traffic.
MALWARE_DIR_PREFIX = "M"
# Stripped from a path, in this order, to extract the application name.
APP_AFFIXES = ("Malware/", "Benign/", "_TCP.csv", "_UDP.csv")

_VISIBLE_SUBDIR_FILE_PATTERN = "^[^/.][^/]*/[^/.][^/]*$"


@dataclass(frozen=True)
class FilePattern:
    """Matches non-hidden paths that end in `suffix` and are exactly one directory below the root."""

    suffix: str

    @property
    def glob(self) -> str:
        return f"*/*{self.suffix}"

    def selects(self, path: str) -> bool:
        """Return whether a relative path matches the pattern."""
        return (
            path.endswith(self.suffix)
            and re.match(_VISIBLE_SUBDIR_FILE_PATTERN, path) is not None
        )

    def matches(self, column: str = "source_file") -> Column:
        """Return a predicate equivalent to `selects` for a column of relative paths."""
        return col(column).endswith(self.suffix) & col(column).rlike(
            _VISIBLE_SUBDIR_FILE_PATTERN
        )


ALL_FILES = FilePattern(".csv")
TCP_FILES = FilePattern("_TCP.csv")


def malware_from_path(column: str = "source_file") -> Column:
    """Return 1 for a path in a malware directory, otherwise 0."""
    return col(column).startswith(MALWARE_DIR_PREFIX).cast("int")


def app_from_path(column: str = "source_file") -> Column:
    """Extract the application name from a path."""
    app_name = col(column)
    for affix in APP_AFFIXES:
        app_name = replace(app_name, lit(affix))
    return app_name
