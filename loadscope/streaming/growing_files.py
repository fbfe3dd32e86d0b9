"""A stream over text files that grow in place, such as a log that its writer only ever appends to.

Spark's own file streams read each file once.  This source keeps a byte offset
for each file and delivers the lines that were finished since.  A line belongs
to the range of bytes that holds its line feed, so a range may begin and end
anywhere: a large file is cut into parts of equal size without looking at it,
and a half-written last line waits for the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: A task reads at most this many new bytes, and holds this many at a time.
PART_BYTES, BLOCK_BYTES = 64 << 20, 4 << 20


class ByteRange(InputPartition):
    def __init__(self, path: str, begin: int, end: int):
        self.path, self.begin, self.end = path, begin, end


def line_start(file: pa.NativeFile, at: int, block: int = 1 << 16) -> int:
    """Where the line that holds byte ``at`` begins."""
    while at > 0:
        low = max(0, at - block)
        file.seek(low)
        feed = file.read(at - low).rfind(b"\n")
        if feed >= 0:
            return low + feed + 1
        at = low
    return 0


def finished_lines(file: pa.NativeFile, begin: int, end: int, block: int = BLOCK_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Offsets and texts of the lines whose line feed is in ``[begin, end)``, a block at a time."""
    at = start = line_start(file, begin)
    file.seek(start)
    waiting = []
    while at < end and (data := file.read(min(block, end - at))):
        at += len(data)
        waiting.append(data)
        if b"\n" not in data:
            continue
        *lines, rest = b"".join(waiting).split(b"\n")
        offsets = []
        for line in lines:
            offsets.append(start)
            start += len(line) + 1
        yield offsets, [line.decode("utf-8", "replace") for line in lines]
        waiting = [rest]


class GrowingFilesReader(DataSourceStreamReader):
    """Offsets are the sizes of all files; a file that became shorter was started anew and is read from its beginning."""

    def __init__(self, options: dict[str, str]):
        self.folder = re.sub("^file:/+", "/", options["path"])
        self.pattern = options.get("pattern", "*")

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, folder = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        return {f.path: f.size for f in found if f.is_file and fnmatch(f.base_name, self.pattern)}

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        grown = ((path, start.get(path, 0), size) for path, size in sorted(end.items()))
        grown = ((path, old if old <= size else 0, size) for path, old, size in grown)
        return [ByteRange(path, at, min(at + PART_BYTES, size)) for path, old, size in grown for at in range(old, size, PART_BYTES)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.folder)
        with files.open_input_file(partition.path) as file:
            for offsets, lines in finished_lines(file, partition.begin, partition.end):
                columns = [pa.array([partition.path] * len(lines), pa.string()), pa.array(offsets, pa.int64()), pa.array(lines, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["file_path", "byte_offset", "value"])


class GrowingFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "file_path string, byte_offset long, value string"

    def streamReader(self, schema) -> GrowingFilesReader:
        return GrowingFilesReader(self.options)


def read_growing_files(spark: SparkSession, folder: str, pattern: str = "*.log") -> DataFrame:
    """Every finished line of the files below ``folder``, once each: ``file_path, byte_offset, value``.

    ``folder`` is a path that driver and executors share, or the address of a
    file system that Arrow can open.  Only a line feed ends a line; the first
    byte of the line is at ``byte_offset``.
    """
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format("growing_files").option("pattern", pattern).load(folder)
