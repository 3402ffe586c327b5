"""Write lines of text to files whose names the rows give.

Spark's own text writer chooses the names of its files. Here each row says to which
file its line belongs, and the task that has a file's rows writes it under its final name.
A task writes to a hidden file first and renames it when it is complete, so a task that
fails or runs twice leaves whole files only. When all tasks are done, the driver writes a
manifest with every file and its number of lines; it moves no file itself.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

MANIFEST = "file string, lines long"


@dataclass
class WrittenFiles(WriterCommitMessage):
    """Files that a task has written, with their numbers of lines."""

    files: list[tuple[str, int]]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class NamedLinesWriter(DataSourceArrowWriter):
    """Writes rows `(file, line)`, of which all of a file follow each other in one task."""

    def __init__(self, folder: str, manifest: str) -> None:
        self.folder, self.manifest = folder, manifest

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = open_folder(self.folder)
        hidden, lines, out, last = {}, {}, None, None
        try:
            for batch in iterator:
                for file, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    if file != last:
                        if out is not None:
                            out.close()
                        parent, _, name = f"{root}/{file}".rpartition("/")
                        store.create_dir(parent, recursive=True)
                        hidden[file], lines[file], last = f"{parent}/.{name}.{uuid.uuid4().hex}", 0, file
                        out = store.open_output_stream(hidden[file])
                    out.write(f"{text}\n".encode())
                    lines[file] += 1
            if out is not None:
                out.close()
            self._show(store, {path: f"{root}/{file}" for file, path in hidden.items()})
        except BaseException:
            for path in hidden.values():
                if store.get_file_info(path).type != fs.FileType.NotFound:
                    store.delete_file(path)
            raise
        return WrittenFiles(list(lines.items()))

    def _show(self, store: fs.FileSystem, names: dict[str, str]) -> None:
        """Give finished files their final names, unless an earlier batch has them.

        A mark in the shared folder says that this task has checked that. An attempt that
        finds the mark replaces what the one before it may have left.
        """
        _, manifest = open_folder(self.manifest)
        mark = f"{manifest}.task-{TaskContext.get().partitionId()}"
        if store.get_file_info(mark).type == fs.FileType.NotFound:
            for info in store.get_file_info(list(names.values())):
                if info.type != fs.FileType.NotFound:
                    raise FileExistsError(f"refusing to overwrite {info.path}")
            store.create_dir(mark.rpartition("/")[0], recursive=True)
            store.open_output_stream(mark).close()
        for path, final in names.items():
            if store.get_file_info(final).type != fs.FileType.NotFound:
                store.delete_file(final)
            store.move(path, final)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, path = open_folder(self.manifest)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path) as out:
            for message in messages:
                for file, lines in message.files if message else []:
                    out.write(f"{json.dumps({'file': file, 'lines': lines})}\n".encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Remove what finished tasks of this failed write have left."""
        store, root = open_folder(self.folder)
        for message in messages:
            for file, _ in message.files if message else []:
                store.delete_file(f"{root}/{file}")


class NamedLines(DataSource):
    """Data source `named_lines`, for writing; its options are `path` and `manifest`."""

    @classmethod
    def name(cls) -> str:
        return "named_lines"

    def schema(self) -> str:
        return "file string, line string"

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return NamedLinesWriter(self.options["path"], self.options["manifest"])


def write_named_lines(rows: DataFrame, folder: str, file: Column, line: Column, order: tuple[Column, ...] = ()) -> DataFrame:
    """Write each row's `line` to the file `file` under `folder`, in the given order; returns `file` and `lines` of all files.

    A file is written by one task, and existing files are never replaced.
    """
    spark = rows.sparkSession
    spark.dataSource.register(NamedLines)
    manifest = f"{folder.rstrip('/')}/_manifests/{uuid.uuid4().hex}.jsonl"
    named = rows.select(file.alias("file"), line.alias("line"), *[c.alias(f"_{k}") for k, c in enumerate(order)])
    # More partitions than cores, so that files of unequal size spread evenly.
    dealt = named.repartition(4 * spark.sparkContext.defaultParallelism, "file").sortWithinPartitions("file", *[f"_{k}" for k in range(len(order))])
    try:
        dealt.select("file", "line").write.format("named_lines").option("manifest", manifest).mode("append").save(folder)
    except PySparkException as failure:
        if "refusing to overwrite" in str(failure):
            raise FileExistsError(f"a file of this batch exists under {folder}") from failure
        raise
    return spark.read.schema(MANIFEST).json(manifest)
