"""Which batches of a stored table count, so that stored rows can be replaced in one step.

Jobs append to a table as folders ``<part>=<value>/batch=<key>``, and readers
take every such folder. A job that replaces stored rows (compaction, erasure,
rebuilding a day) writes the new rows beside the old ones, under a batch key
that starts with ``rewrite-``, and then publishes a manifest: a small table
``_manifests/<number>`` that names the rewritten batches to read and the
batches they replace. Readers follow the newest manifest, so they see the rows
of before or those of after, never a mix; a job that stops halfway leaves a
batch that no manifest names and nobody reads. Batches appended meanwhile are
in no manifest and count at once.

The folders of replaced batches stay in place until the next manifest, for
readers that still use them, and are then moved to ``_retired``, for a
retention job to remove. One job at a time may replace rows of a table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sinks.files import (BATCH_COL, folder_value, list_dirs, mark_merged, matching_dirs, path_exists,
                                  read_written, rename)

REWRITTEN = "rewrite-"
MANIFESTS = "_manifests"
RETIRED = "_retired"
_ENTRY = "folder string, batch string, live boolean"

Folder = tuple[str, str]


@dataclass(frozen=True)
class Version:
    """One state of a table: its number, the rewritten batches to read and the batches not to read any more.

    Batches are pairs of folder names, such as ``('logDate=2026-03-15', 'batch=a-1')``.
    """

    number: int = 0
    live: frozenset[Folder] = frozenset()
    replaced: frozenset[Folder] = frozenset()

    def counts(self, folder: str, batch: str) -> bool:
        if batch.startswith(f"{BATCH_COL}={REWRITTEN}"):
            return (folder, batch) in self.live
        return (folder, batch) not in self.replaced

    def keep(self, df: DataFrame, part: str) -> DataFrame:
        """The rows that count; a filter on the partition columns alone, so other folders are not opened."""
        rewritten = F.col(BATCH_COL).startswith(REWRITTEN)
        if not self.number:
            return df.filter(~rewritten)
        return df.filter(F.when(rewritten, _among(self.live, part)).otherwise(~_among(self.replaced, part)))


def _among(folders: frozenset[Folder], part: str):
    """Whether a row's partition is one of ``folders``; one parsed text, as a day may have many thousand batches."""
    if not folders:
        return F.lit(False)
    quoted = (f"{folder_value(f)}/{folder_value(b)}".replace("\\", "\\\\").replace("'", "\\'") for f, b in sorted(folders))
    return F.expr(f"concat(coalesce(CAST(`{part}` AS STRING), ''), '/', {BATCH_COL}) IN ('" + "', '".join(quoted) + "')")


def latest_version(spark: SparkSession, path: str) -> Version:
    numbers = [int(n) for n in list_dirs(spark, f"{path}/{MANIFESTS}") if n.isdigit()]
    if not numbers:
        return Version()
    entries = spark.read.schema(_ENTRY).parquet(f"{path}/{MANIFESTS}/{max(numbers):012d}").collect()
    pick = lambda live: frozenset((e.folder, e.batch) for e in entries if e.live == live)
    return Version(max(numbers), pick(True), pick(False))


def publish(spark: SparkSession, path: str, version: Version) -> None:
    """Make ``version`` the newest one, with one rename."""
    target = f"{path}/{MANIFESTS}/{version.number:012d}"
    if path_exists(spark, target):
        raise RuntimeError(f"another job has replaced rows of {path} meanwhile; run this one again")
    entries = [(*f, True) for f in sorted(version.live)] + [(*f, False) for f in sorted(version.replaced)]
    draft = f"{path}/{MANIFESTS}/draft-{uuid.uuid4().hex}"
    spark.createDataFrame(entries, _ENTRY).coalesce(1).write.parquet(draft)
    rename(spark, draft, target)


def read_live(spark: SparkSession, path: str, schema: T.StructType, part: str, value: str | None = None) -> DataFrame:
    """A stored table partitioned by ``part`` and batch, as its newest manifest says; with ``value``, that partition."""
    version = latest_version(spark, path)  # before the files are listed: what it names is then still in place
    if version.number and value is None:
        # Replaced batches may be many thousand folders, which need not be listed file by file.
        counted = [f"{path}/{folder}/{batch}" for folder in list_dirs(spark, path) if folder.startswith(f"{part}=")
                   for batch in live_batches(spark, path, version, folder)]
        if counted:
            return spark.read.schema(schema).option("basePath", path).parquet(*counted)
    rows = read_written(spark, path, schema)
    return version.keep(rows if value is None else rows.filter(F.col(part) == value), part)


def live_batches(spark: SparkSession, path: str, version: Version, folder: str) -> list[str]:
    """The batch folders of one partition that count."""
    return [b for b in list_dirs(spark, f"{path}/{folder}") if b.startswith(f"{BATCH_COL}=") and version.counts(folder, b)]


def replace_batches(rows: DataFrame, path: str, part: str, version: Version, replaced: set[Folder],
                    rows_per_file: int = 5_000_000) -> None:
    """Store ``rows`` in place of the ``replaced`` batches of ``version``.

    ``rows`` may read the batches they replace. A later replay of a replaced
    batch stores nothing (see ``write_batch``).
    """
    spark = rows.sparkSession
    gone = {f for f in version.replaced if path_exists(spark, f"{path}/{f[0]}/{f[1]}")}
    for folder, batch in sorted(gone):
        rename(spark, f"{path}/{folder}/{batch}", f"{path}/{RETIRED}/{version.number:012d}/{folder}/{batch}")
    key = f"{REWRITTEN}{uuid.uuid4().hex[:12]}"
    # Rows of a partition land together and are written as few files; a very large one is split over tasks.
    (rows.hint("rebalance", part).withColumn(BATCH_COL, F.lit(key))
     .write.mode("append").option("maxRecordsPerFile", rows_per_file).partitionBy(part, BATCH_COL).parquet(path))
    mark_merged(spark, path, replaced)
    written = {(folder, f"{BATCH_COL}={key}") for folder in matching_dirs(spark, f"{path}/{part}=*/{BATCH_COL}={key}")}
    publish(spark, path, Version(version.number + 1, (version.live - replaced) | written, frozenset(replaced)))
