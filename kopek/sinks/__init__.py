"""Writers: sorted text, appended CSV, Parquet, console preview.

Each writer produces a fixed number of part files (one by default) without
collapsing the earlier stages: ``repartition`` and range partitioning add a
shuffle instead of pulling the upstream work into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from kopek.operators.storage import new_folder
from kopek.sources.files import hadoop_filesystem
from kopek.sources.task_files import task_file_system, tasks_can_open

_COPIED_AT_ONCE = 1 << 22  # bytes


def _part_files(folders: Iterator[pa.RecordBatch]) -> Iterator[tuple[fs.FileSystem, str]]:
    """All part files in the named folders, in order."""
    for batch in folders:
        for folder in batch.column(0).to_pylist():
            files, path = task_file_system(folder)
            names = [entry.path for entry in files.get_file_info(fs.FileSelector(path)) if entry.base_name.startswith("part-")]
            for name in sorted(names):
                yield files, name


def _joined_text(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of all part files in the named folder, in order, as rows of many whole lines."""
    for files, name in _part_files(folders):
        with files.open_input_stream(name) as source:
            yield from _whole_lines(source)


def _joined_rows(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all Parquet part files in the named folder, in order."""
    for files, name in _part_files(folders):
        with files.open_input_file(name) as source:
            yield from pq.ParquetFile(source).iter_batches()


def _whole_lines(source: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    """A file's text in blocks that end where a line does; the writer adds each block's last line break again."""
    begun: list[bytes] = []
    while data := source.read(_COPIED_AT_ONCE):
        end = data.rfind(b"\n")
        if end < 0:
            begun.append(data)
            continue
        text = b"".join([*begun, data[:end]]).decode()
        begun = [data[end + 1 :]]
        yield pa.RecordBatch.from_arrays([pa.array([text])], ["text"])


def append_csv(df: DataFrame, path: str, *, num_files: int = 1) -> None:
    """Append rows as CSV with a header line, one new file per run.

    Values holding the separator or a quote are quoted, and quotes inside
    them are escaped with a backslash, so they read back unchanged.
    """
    (
        df.repartition(num_files)
        .write.mode("append")
        .option("header", True)
        .option("quote", '"')
        .option("escape", "\\")
        .csv(path)
    )


def preview(df: DataFrame, rows: int = 20, *, show: bool = True) -> DataFrame:
    """The first ``rows`` rows; with ``show`` they and the schema are printed.

    Only ``rows`` rows per task are computed and one batch reaches the driver.
    """
    head = df.limit(rows)
    if show:
        head.show(rows, truncate=False)
        head.printSchema()
    return head
