"""Recorded API answers as a data source, read in bulk or as a stream like any stored table.

Answers are recorded in takes: each call of :func:`record_answers` adds one numbered folder. A bulk read
serves all takes, in parts that are read side by side. A stream keeps the number of the last take that
it delivered in its checkpoint, so it goes on from there after a restart, and delivers later takes when
it next runs::

    spark.dataSource.register(RecordedAnswers)
    spark.read.format("recorded_answers").load("/lake/recorded")
    spark.readStream.format("recorded_answers").load("/lake/recorded")
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tidemark import contracts

TAKE = re.compile(r"take-(\d+)$")
ROWS_AT_ONCE = 1000


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by a path or URI."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1)) if ":/" in folder else (fs.LocalFileSystem(), folder)


def takes_of(folder: str) -> dict[int, str]:
    """The complete takes of a recording, by number."""
    store, root = _open(folder)
    found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
    numbered = {int(match[1]): info.path for info in found if (match := TAKE.search(info.path))}
    return {n: path for n, path in numbered.items() if store.get_file_info(f"{path}/_SUCCESS").type != fs.FileType.NotFound}


def record_answers(answers: DataFrame, folder: str) -> None:
    """Add ``answers`` to the recording in ``folder`` as its next take. One writer at a time is assumed."""
    number = max(takes_of(folder), default=0) + 1
    answers.select(*contracts.column_names(contracts.API_RESPONSES)).write.parquet(f"{folder.rstrip('/')}/take-{number:08d}")


@dataclass
class RecordedPart(InputPartition):
    """One row group of a recorded file."""

    path: str
    group: int


class _Reader:
    """Plans and reads the parts of takes. Parts are small, since answers are written in row groups."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def parts(self, after: int, last: int | None = None) -> list[RecordedPart]:
        store, _ = _open(self.folder)
        takes = [path for n, path in sorted(takes_of(self.folder).items()) if n > after and (last is None or n <= last)]
        files = [info.path for take in takes for info in store.get_file_info(fs.FileSelector(take)) if info.path.endswith(".parquet")]
        return [RecordedPart(path, group) for path in sorted(files) for group in range(pq.read_metadata(path, filesystem=store).num_row_groups)]

    def read(self, partition: RecordedPart) -> Iterator[pa.RecordBatch]:
        store, _ = _open(self.folder)
        with store.open_input_file(partition.path) as file:
            yield from pq.ParquetFile(file).iter_batches(ROWS_AT_ONCE, row_groups=[partition.group])


class _BulkReader(_Reader, DataSourceReader):
    def partitions(self) -> Sequence[InputPartition]:
        # Without any part, Spark would ask for one that names nothing.
        return self.parts(0) or [RecordedPart("", -1)]

    def read(self, partition: RecordedPart) -> Iterator[pa.RecordBatch]:
        return super().read(partition) if partition.path else iter(())


class _StreamReader(_Reader, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"take": 0}

    def latestOffset(self) -> dict:
        return {"take": max(takes_of(self.folder), default=0)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return self.parts(start["take"], end["take"])


class RecordedAnswers(DataSource):
    """The ``recorded_answers`` format; ``load`` names the folder of the recording."""

    @classmethod
    def name(cls) -> str:
        return "recorded_answers"

    def schema(self) -> StructType:
        return contracts.API_RESPONSES

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BulkReader(self.options["path"])

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options["path"])


# A recording serves exactly the answers that were recorded.
RECORDED_ANSWERS_SQL = "SELECT * FROM api_responses"
