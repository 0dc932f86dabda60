"""Append-only versioning of small text files on shared storage, with atomic updates."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession

from flatledger.sources.filesystem import (
    glob,
    find_last_match,
    read_text,
    write_text_atomically,
)

SEQUENCE_DIGITS = 8
SEQUENCE_GLOB = "[0-9]" * SEQUENCE_DIGITS


@dataclass(frozen=True)
class Journal:
    """A log of sequentially numbered files in ``folder``; the latest is the current version."""

    spark: SparkSession
    folder: str
    ending: str = "json"

    def number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty."""
        latest_path = find_last_match(self.spark, self._pattern)
        return (
            int(posixpath.basename(latest_path)[:SEQUENCE_DIGITS]) if latest_path else 0
        )

    def read(self) -> str | None:
        """Return the latest entry, or None if the journal is empty."""
        latest_path = find_last_match(self.spark, self._pattern)
        return latest_path and read_text(self.spark, latest_path)

    def write(self, text: str) -> None:
        """Append an entry atomically."""
        filename = f"{self.number() + 1:0{SEQUENCE_DIGITS}d}.{self.ending}"
        write_text_atomically(self.spark, f"{self.folder}/{filename}", text)

    def superseded(self) -> list[str]:
        """Return the paths of all entries except the latest."""
        return glob(self.spark, self._pattern)[:-1]

    @property
    def _pattern(self) -> str:
        return f"{self.folder}/{SEQUENCE_GLOB}.{self.ending}"
