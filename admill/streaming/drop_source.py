"""A streaming source of a folder's files that knows them by path, length and modified time.

Spark's own file source knows files by path alone, so it skips a corrected file
that a vendor puts in place of an earlier one. This source lists the folder for
each batch and stores what is new or changed as the next listing of a log. A
stream's offset is the number of listings read; a restart or a repeated batch
thus finds exactly the files it had before.
"""
from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FILES_DDL = "path string, name string, length bigint, modified timestamp, content binary"
#: About how many bytes of files one task reads.
TASK_BYTES = 128 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class _Files(InputPartition):
    """(path, length, modified in microseconds) of the files that one task reads."""

    def __init__(self, files: list[tuple[str, int, int]]):
        self.files = files


class DropFolderReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.log, self.pattern = options["path"], options["log"], options.get("pattern", "*")
        self.known: dict[str, tuple[int, int]] | None = None
        self.listings = 0

    def _listing(self, number: int) -> list[tuple[str, int, int]]:
        system, log = _opened(self.log)
        with system.open_input_stream(f"{log}/{number:08d}.json") as file:
            return [tuple(f) for f in json.loads(file.read())]

    def _remember(self) -> None:
        """Reads the log once after a start."""
        if self.known is not None:
            return
        system, log = _opened(self.log)
        system.create_dir(log, recursive=True)
        names = [i.base_name for i in system.get_file_info(fs.FileSelector(log)) if i.base_name.endswith(".json")]
        self.known, self.listings = {}, len(names)
        for number in range(1, self.listings + 1):
            self.known |= {path: (length, modified) for path, length, modified in self._listing(number)}

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        self._remember()
        system, folder = _opened(self.folder)
        found = {
            i.path: (i.size, i.mtime_ns // 1000)
            for i in system.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
            if i.type == fs.FileType.File and fnmatchcase(i.base_name, self.pattern)
        }
        new = [(path, *of) for path, of in sorted(found.items()) if self.known.get(path) != of]
        if new:
            # Written under another name first, so that a stopped write leaves no half listing.
            log_system, log = _opened(self.log)
            name = f"{log}/{self.listings + 1:08d}.json"
            with log_system.open_output_stream(f"{name}.new") as file:
                file.write(json.dumps(new).encode())
            log_system.move(f"{name}.new", name)
            self.listings += 1
            self.known |= {path: found[path] for path, *_ in new}
        return {"listings": self.listings}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # Of a file that changed twice since the last batch only the newest state is there to read.
        files = {f[0]: f for number in range(start["listings"] + 1, end["listings"] + 1) for f in self._listing(number)}
        parts, held = [[]], 0
        for file in files.values():
            if parts[-1] and held + file[1] > TASK_BYTES:
                parts.append([])
                held = 0
            parts[-1].append(file)
            held += file[1]
        return [_Files(part) for part in parts]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(self.folder)
        for path, length, modified in partition.files:
            info = system.get_file_info(path)
            if (info.size, info.mtime_ns and info.mtime_ns // 1000) != (length, modified):
                continue  # replaced or taken away since; a later listing has its new state
            with system.open_input_stream(path) as file:
                content = file.read()
            when = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=modified)
            columns = [
                pa.array([path]), pa.array([info.base_name]), pa.array([length], pa.int64()),
                pa.array([when], pa.timestamp("us", "UTC")), pa.array([content], pa.binary()),
            ]
            yield pa.record_batch(columns, [f.split()[0] for f in FILES_DDL.split(", ")])

    def commit(self, end: dict) -> None:
        """The log keeps all listings, since they tell which files are known."""


class DropFolder(DataSource):
    """``format("drop_folder")`` with the options path, log (a folder of the stream's own) and pattern."""

    @classmethod
    def name(cls) -> str:
        return "drop_folder"

    def schema(self) -> str:
        return FILES_DDL

    def streamReader(self, schema) -> DropFolderReader:
        return DropFolderReader(dict(self.options))


def stream_drop_folder(spark: SparkSession, folder: str, log: str, pattern: str = "*"):
    """A stream of the folder's files (path, name, length, modified, content), each once per state it had."""
    spark.dataSource.register(DropFolder)
    return spark.readStream.format("drop_folder").option("log", log).option("pattern", pattern).load(folder)
