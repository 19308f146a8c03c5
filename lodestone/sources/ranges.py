"""Files of any size read as ordered parts, with many small files to a task.

Spark's whole-file reader holds each file in one value, which fails beyond 2 GB, and opens files one by one. This
source plans byte ranges instead: a large file becomes several parts, read by different tasks, and small files
share a task until it has enough to do. Names that begin with ``_`` or ``.`` are read like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PART_BYTES = 64 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024

#: What opening a file costs, in bytes that could be read in the same time; keeps tiny files from piling up.
OPEN_COST = 1024 * 1024


@dataclass(frozen=True)
class Part:
    """``length`` bytes of the file ``path`` from ``start``; ``number`` counts a file's parts from 0."""

    path: str
    number: int
    start: int
    length: int


@dataclass
class Parts(InputPartition):
    """The parts that one task reads."""

    parts: tuple[Part, ...]


def parts_of(path: str, size: int, part_bytes: int) -> list[Part]:
    """The byte ranges of a file; an empty file has one empty part."""
    starts = range(0, max(size, 1), part_bytes)
    return [Part(path, i, start, min(part_bytes, size - start)) for i, start in enumerate(starts)]


def pack(parts: list[Part], task_bytes: int, open_cost: int = OPEN_COST) -> list[Parts]:
    """Parts dealt over tasks in order, each with up to ``task_bytes`` to read and one part at least."""
    tasks, load = [], task_bytes + 1
    for part in parts:
        cost = part.length + open_cost
        if load + cost > task_bytes:
            tasks.append([])
            load = 0
        tasks[-1].append(part)
        load += cost
    return [Parts(tuple(task)) for task in tasks]


class FilePartsSource(DataSource):
    """The files beneath a folder as ``(path, part, start, content)``."""

    @classmethod
    def name(cls) -> str:
        return "file_parts"

    def schema(self) -> str:
        return "path string, part int, start long, content binary"

    def reader(self, schema) -> FilePartsReader:
        return FilePartsReader(self.options)


class FilePartsReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.uri = options["path"]
        self.part_bytes = int(options.get("partBytes", PART_BYTES))
        self.task_bytes = int(options.get("taskBytes", TASK_BYTES))

    def partitions(self) -> list[Parts]:
        storage, root = fs.FileSystem.from_uri(self.uri)
        found = storage.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.type == fs.FileType.File)
        parts = [part for path, size in files for part in parts_of(path, size, self.part_bytes)]
        return pack(parts, self.task_bytes) or [Parts(())]

    def read(self, partition: Parts) -> Iterator[tuple]:
        storage, _ = fs.FileSystem.from_uri(self.uri)
        for part in partition.parts:
            with storage.open_input_file(part.path) as file:
                yield part.path, part.number, part.start, file.read_at(part.length, part.start)


def read_file_parts(
    spark: SparkSession, path: str, part_bytes: int = PART_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """``(path, part, start, content)`` of every file beneath the folder ``path``, a full path or URI.

    The parts of a file, ordered by ``part``, are its bytes. ``part_bytes`` must stay below 2 GB.
    """
    spark.dataSource.register(FilePartsSource)
    return spark.read.format("file_parts").options(partBytes=part_bytes, taskBytes=task_bytes).load(path)
