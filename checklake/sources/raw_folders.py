"""Detect which Raw folders have changed since their files were last ingested.

Executors list each folder and compare a digest of its file names, sizes and modification times
with the stored digest. No files are opened, and only changed folders are returned, regardless of
their age.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from checklake.operators.aggregates import summarize
from checklake.session import create_report_df
from checklake.sources import files
from checklake.sources.raw import parse_folder_date
from checklake.workers import ship_library

# Summary key for files located directly in the Raw root.
ROOT_FOLDER_KEY = ""
# A daily folder's mtime is not trusted until this long after its arrival date.
GRACE_PERIOD = timedelta(days=2)
# A folder modified again within the filesystem's timestamp resolution can keep the same mtime.
MTIME_RESOLUTION_NS = 2 * 10**9

_SUMMARY_SCHEMA = "folder string, digest string, times string"


@dataclass(frozen=True)
class RawFolders:
    """Change detection for the top-level folders of `raw`, with summaries stored at `location`.

    With `trust_times`, an old `arrival_date=yyyy-MM-dd` folder is not listed as long as its mtime
    and those of its subfolders are unchanged, so the cost of a run does not grow with the number of
    files in Raw. This detects files that are added or renamed into place, but not files overwritten
    in place. The option has no effect on object stores, where folders have no mtime.
    """

    spark: SparkSession
    raw: str
    location: str
    trust_times: bool = False

    @contextmanager
    def changed(self, today: date) -> Iterator[list[str]]:
        """Yield the folders that may hold pending files, and mark them as ingested on success.

        Summaries are computed before the `with` block, so files that arrive during it are picked up
        by the next run. If Arrow does not support the filesystem, all of Raw is treated as changed.
        """
        raw_uri = files.qualify_path(self.spark, self.raw)
        if not files.arrow_reaches(raw_uri):
            yield [self.raw]
            return
        ship_library(self.spark)
        run_no = len(files.list_names(self.spark, self.location))
        refresh = partial(
            _refresh_summaries,
            raw_uri,
            today - GRACE_PERIOD if self.trust_times else date.min,
        )
        updates_df = self._known(raw_uri, run_no).mapInArrow(
            refresh, f"{_SUMMARY_SCHEMA}, is_changed boolean"
        )
        summaries = [row.asDict() for row in updates_df.collect()]
        changed_names = sorted(
            summary["folder"] for summary in summaries if summary.pop("is_changed")
        )
        yield (
            [self.raw]
            if ROOT_FOLDER_KEY in changed_names
            else [f"{self.raw}/{name}" for name in changed_names]
        )
        if summaries:
            json_lines = "\n".join(
                json.dumps(summary | {"run": run_no}) for summary in summaries
            )
            files.create_text_file(
                self.spark, f"{self.location}/{run_no}.json", json_lines
            )

    def _known(self, raw: str, n_runs: int) -> DataFrame:
        """Return each existing folder with its latest stored summary, if any.

        Hidden folders are excluded because Spark would read one whose path is passed explicitly,
        including any in-progress uploads.
        """
        filesystem, root = files.arrow_location(raw)
        entries = filesystem.get_file_info(fs.FileSelector(root))
        folders = (entry.base_name for entry in entries if not entry.is_file)
        names = [
            ROOT_FOLDER_KEY,
            *(name for name in folders if not name.startswith(files.HIDDEN_PREFIXES)),
        ]
        current_df = create_report_df(
            self.spark, [(n, True) for n in names], "folder string, here boolean"
        )
        stored_df = self.spark.read.schema(f"{_SUMMARY_SCHEMA}, run int").json(
            [self.location][:n_runs]
        )
        n_partitions = min(len(names), self.spark.sparkContext.defaultParallelism)
        combined_df = current_df.unionByName(
            stored_df, allowMissingColumns=True
        ).repartition(n_partitions, "folder")
        latest_aggs = {
            column: f"max_by({column}, run)" for column in ("digest", "times")
        }
        return summarize(
            combined_df, ["folder"], **latest_aggs, here="bool_or(here)"
        ).where("here")


def _refresh_summaries(
    raw: str, trust_cutoff: date, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield updated summaries for the folders whose stored summaries are stale."""
    filesystem, root = files.arrow_location(raw)
    for stored_summary in (row for batch in batches for row in batch.to_pylist()):
        name = stored_summary["folder"]
        is_trusted = (parse_folder_date(name) or date.max) <= trust_cutoff
        mtimes = json.loads(stored_summary["times"] or "{}") if is_trusted else {}
        if mtimes and _mtimes_by_path(filesystem.get_file_info(list(mtimes))) == mtimes:
            continue
        start_ns, path = time.time_ns(), f"{root}/{name}".rstrip("/")
        entries = filesystem.get_file_info([path])
        entries += filesystem.get_file_info(
            fs.FileSelector(path, recursive=name != ROOT_FOLDER_KEY)
        )
        mtimes = (
            _mtimes_by_path([entry for entry in entries if not entry.is_file])
            if is_trusted
            else {}
        )
        if not all(
            mtime and mtime < start_ns - MTIME_RESOLUTION_NS
            for mtime in mtimes.values()
        ):
            mtimes = {}
        file_stats = sorted((e.path, e.size, e.mtime_ns) for e in entries if e.is_file)
        digest = sha256(repr(file_stats).encode()).hexdigest() if file_stats else ""
        is_changed = digest != (stored_summary["digest"] or "")
        if is_changed or mtimes:
            summary = {"folder": name, "digest": digest, "times": json.dumps(mtimes)}
            yield pa.RecordBatch.from_pylist([summary | {"is_changed": is_changed}])


def _mtimes_by_path(folders: list[fs.FileInfo]) -> dict[str, int | None]:
    return {folder.path: folder.mtime_ns for folder in folders}
