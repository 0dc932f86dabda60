"""Versioned file-based tables with atomic overwrites.

Overwriting a folder deletes its files before the new ones are in place, so a failure in between
loses data and readers see a partial table. Instead, every write goes to a new version folder and
is committed by writing a manifest of the folders that make up the table::

    apt_trade/version=00000001/deal_ym=202511/   current
    apt_trade/version=00000001/deal_ym=202512/   superseded
    apt_trade/version=00000002/deal_ym=202511/   current: appends to its month
    apt_trade/version=00000002/deal_ym=202512/   current: overwrites its month
    apt_trade.log/00000002.json                  manifest of the three current folders

A write may also replace just a *section* of a partition, such as one district of a month. The
manifest then marks that section as ``moved`` in the older folders, and readers skip those rows.

Files are never deleted. A table supports only one writer at a time.
"""

import json
import posixpath
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, struct
from pyspark.sql.types import StructType

from flatledger.sources.filesystem import glob, find_last_match, qualify_path
from flatledger.sources.journal import SEQUENCE_GLOB, SEQUENCE_DIGITS, Journal

# Once a partition has this many folders, all but the first are compacted into one.
MAX_FOLDERS_PER_PARTITION = 16
# A partition that would exceed this many moved sections is rewritten in full.
MAX_MOVED_SECTIONS = 32

# A partition value or a (partition, section) pair.
type Part = int | tuple[int, str]
# Maps each folder, oldest first, to its moved (superseded) sections.
type Listing = dict[str, list[str]]


class ConcurrentWriteError(RuntimeError):
    """Raised when two updates to a table overlap, which may cause a lost update."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimiser eliminate joins against it."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def _format_version_dir(version: int) -> str:
    return f"version={version:0{SEQUENCE_DIGITS}d}"


def _parse_dir_number(folder: str) -> int:
    """Parse the trailing number from a version or partition folder name."""
    return int(folder.rpartition("=")[2])


def _list_section_ids(listing: Listing) -> list[str]:
    return [
        f"{_parse_dir_number(posixpath.dirname(folder))}/{_parse_dir_number(folder)}/{section}"
        for folder, moved in listing.items()
        for section in moved
    ]


def _split_partitions_and_sections(
    parts: Collection[Part],
) -> tuple[set[int], dict[int, list[str]]]:
    """Split ``parts`` into full partitions and sections grouped by partition."""
    full_partitions = {part for part in parts if isinstance(part, int)}
    sections = defaultdict(list)
    for partition, section in set(parts) - full_partitions:
        sections[partition].append(section)
    return full_partitions, sections


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``, optionally partitioned by the integer column ``partition``.

    The partition column only routes rows to folders: writers supply it and readers do not see it.
    ``section`` optionally names a column used to overwrite subsets of a partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    file_format: str = "parquet"
    section: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._log.number() > 0

    def write(self, df: DataFrame, replacing: Collection[Part] | None = None) -> None:
        """Atomically overwrite the table or, if partitioned, the partitions present in ``df``.

        If ``replacing`` is given, only those parts are cleared, and all rows are appended.
        """
        partition_cols = [self.partition] if self.partition else []
        df, (full_partitions, sections) = df.select(
            *self.schema.names, *partition_cols
        ), _split_partitions_and_sections(replacing or ())
        to_compact = {} if replacing is None else self._crowded()
        if to_compact:
            retained_df = self._scan(to_compact).where(~self.is_in(replacing))
            df = df.union(retained_df.select(df.columns))

        latest_version = find_last_match(
            self.spark, f"{self.path}/version={SEQUENCE_GLOB}"
        )
        version = _format_version_dir(
            _parse_dir_number(latest_version) + 1 if latest_version else 1
        )
        df.write.format(self.file_format).partitionBy(partition_cols).save(
            f"{self.path}/{version}"
        )
        listing = {version: []}
        if self.partition:
            new_folders = glob(self.spark, f"{self.path}/{version}/{self.partition}=*")
            replaced_partitions = (
                set(map(_parse_dir_number, new_folders))
                if replacing is None
                else full_partitions
            )
            listing = {
                folder: sorted({*moved, *sections[_parse_dir_number(folder)]})
                for folder, moved in self._listing().items()
                if _parse_dir_number(folder) not in replaced_partitions
                and folder not in to_compact
            } | {
                f"{version}/{posixpath.basename(folder)}": [] for folder in new_folders
            }
        self._log.write(
            json.dumps({"folders": list(listing), "moved": _list_section_ids(listing)})
        )

    @contextmanager
    def updating(self) -> Iterator[None]:
        """Wrap a read-modify-write, raising on exit if another write was committed during it."""
        start_commit = self._log.number()
        yield
        if self._log.number() > start_commit + 1:
            raise ConcurrentWriteError(
                f"Writes to {self.path} overlapped: run both again, in turn"
            )

    def replace_rows(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` into an unpartitioned table by ``key``.

        ``df`` is evaluated only once, as required for the output of a stateful micro-batch.
        """
        row = struct(*self.schema.names)
        with self.updating():
            existing_df = self.read().select(*key, row.alias("old"))
            joined_df = df.select(*key, row.alias("new")).join(
                existing_df, list(key), "full"
            )
            self.write(
                joined_df.select(coalesce("new", "old").alias("row")).select("row.*")
            )

    def read(self, parts: Collection[Part] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only of ``parts``. Later writes do not affect it."""
        listing, (full_partitions, sections) = (
            self._listing(),
            _split_partitions_and_sections(parts or ()),
        )
        if parts is not None:
            selected_partitions = {*full_partitions, *sections}
            listing = {
                folder: listing[folder]
                for folder in listing
                if _parse_dir_number(folder) in selected_partitions
            }
        if not listing:
            return create_empty_df(self.spark, self.schema)
        df = self._scan(listing)
        return (df.where(self.is_in(parts)) if sections else df).select(
            self.schema.names
        )

    def is_in(self, parts: Collection[Part]) -> Column:
        """Build a predicate matching rows in any of ``parts``. Requires the partition column."""
        full_partitions, sections = _split_partitions_and_sections(parts)
        partition_filter = col(self.partition).isin(*full_partitions)
        if not sections:
            return partition_filter
        section_keys = [
            f"{partition}/{name}"
            for partition, names in sections.items()
            for name in names
        ]
        pushdown_filter = col(self.section).isin(*set().union(*sections.values()))
        return partition_filter | pushdown_filter & concat_ws(
            "/", self.partition, self.section
        ).isin(section_keys)

    def parts_to_rewrite(self, sections: Collection[tuple[int, str]]) -> set[Part]:
        """Return each section, or its full partition if it would exceed ``MAX_MOVED_SECTIONS``."""
        already_moved = (
            (_parse_dir_number(folder), section)
            for folder, moved in self._listing().items()
            for section in moved
        )
        counts = Counter(partition for partition, _ in {*sections, *already_moved})
        return {
            part[0] if counts[part[0]] > MAX_MOVED_SECTIONS else part
            for part in sections
        }

    def partitions(self) -> set[int]:
        """Return the partition values in the current snapshot."""
        return set(map(_parse_dir_number, self._listing()))

    def current_folders(self) -> list[str]:
        """Return the fully qualified folder paths in the current snapshot."""
        root = qualify_path(self.spark, self.path)
        return [f"{root}/{folder}" for folder in self._listing()]

    def following_query(self) -> str:
        """Build self-contained SQL that always returns the latest rows with their partition column.

        The manifest becomes a partition filter. It is referenced first so that Spark resolves it
        before listing the data files, which are then complete even if a write commits concurrently.
        Moved sections are broadcast, since the two module limits cap them at 512 per partition.
        """
        root = qualify_path(self.spark, self.path)
        partition_cols = [self.partition] if self.partition else []
        path_format = "/".join(
            [
                f"version=%0{SEQUENCE_DIGITS}d",
                *(f"{name}=%d" for name in partition_cols),
            ]
        )
        folder_expr = (
            f"format_string('{path_format}', {', '.join(['version', *partition_cols])})"
        )
        anti_join = f"""
            ANTI JOIN (SELECT /*+ BROADCAST */ explode(moved) AS place FROM listed)
                ON place = {self._place}"""
        return f"""
            WITH listed AS (
                SELECT max_by(folders, _metadata.file_name) AS folders,
                    max_by(moved, _metadata.file_name) AS moved
                FROM json.`{root}.log`)
            SELECT {", ".join([*self.schema.names, *partition_cols])}
            FROM {self.file_format}.`{root}` {anti_join if self.section else ""}
            WHERE array_contains((SELECT folders FROM listed), {folder_expr})"""

    def declare_schema(self) -> None:
        """Write an empty file to an empty partitioned table so that SQL can infer its schema."""
        if not self._listing():
            folder = f"{self.path}/{_format_version_dir(0)}/{self.partition}=0"
            create_empty_df(self.spark, self.schema).write.save(
                folder, self.file_format, "ignore"
            )

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes, for a retention job to expire.

        The latest version is excluded: it may be in progress and it sets the next version number.
        """
        version_glob = f"{self.path}/version={SEQUENCE_GLOB}"
        older_versions = set(
            filter(_parse_dir_number, glob(self.spark, version_glob)[:-1])
        )
        partitions = glob(self.spark, f"{version_glob}/*=*")
        # Read the manifest last so that a concurrent commit is not reported as superseded.
        current = set(self.current_folders())
        referenced_versions = older_versions & {
            posixpath.dirname(folder) for folder in current
        }
        candidate_partitions = {
            folder
            for folder in partitions
            if posixpath.dirname(folder) in referenced_versions
        }
        return sorted(
            (older_versions - referenced_versions | candidate_partitions) - current
        )

    @property
    def _log(self) -> Journal:
        return Journal(self.spark, f"{self.path}.log")

    @property
    def _place(self) -> str:
        """SQL for a row's ``version/partition/section`` ID, matching :func:`_list_section_ids`."""
        return f"concat_ws('/', version, {self.partition}, {self.section})"

    def _listing(self) -> Listing:
        manifest = json.loads(self._log.read() or "{}")
        moved = defaultdict(list)
        for section_id in manifest.get("moved", ()):
            version, partition, section = section_id.split("/", 2)
            moved[
                f"{_format_version_dir(int(version))}/{self.partition}={partition}"
            ].append(section)
        return {folder: moved[folder] for folder in manifest.get("folders", ())}

    def _crowded(self) -> Listing:
        """Return the folders that the next append compacts into one per partition."""
        listing = self._listing()
        folders_by_partition = defaultdict(list)
        for folder in listing:
            folders_by_partition[_parse_dir_number(folder)].append(folder)
        compaction_groups = (
            folders[1:]
            for folders in folders_by_partition.values()
            if len(folders) >= MAX_FOLDERS_PER_PARTITION
        )
        return {
            folder: listing[folder]
            for folders in compaction_groups
            for folder in folders
        }

    def _scan(self, listing: Listing) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        paths = [f"{self.path}/{folder}" for folder in listing]
        moved_ids = _list_section_ids(listing)
        df = reader.options(mode="FAILFAST", basePath=self.path).load(paths)
        return df.where(~expr(self._place).isin(moved_ids)) if moved_ids else df


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.write(df)
    return table.read()


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the last version committed at ``path`` by :func:`overwrite_table`, or return None."""
    folders = Table(spark, path, StructType()).current_folders()
    return spark.read.parquet(*folders) if folders else None


def find_superseded_paths(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the superseded folders and manifests of tables up to three levels below ``root``."""
    for log_path in glob(spark, root + "/{*,*/*,*/*/*}.log"):
        yield from Table(
            spark, log_path.removesuffix(".log"), StructType()
        ).superseded_folders()
        yield from Journal(spark, log_path).superseded()
