"""The file unpacking job.

Writes the files of a packed table (see :mod:`kopek.jobs.file_packing`) back
under their old folders and names, and a table of checksums to verify them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.jobs._args import require
from kopek.jobs.file_packing import read_packed
from kopek.sinks import write_parquet
from kopek.sources.files import below, qualified_folder
from kopek.sources.task_files import task_file_system

_READ_AT_ONCE = 1 << 20  # bytes


def _name_below(root: str) -> Column:
    """The file's name below ``root``; one that lies elsewhere stops the job, so that nothing is written outside the target."""
    inside = F.col("filename").startswith(root.rstrip("/") + "/") & ~F.col("filename").rlike(r"/\.\.?(/|$)")
    error = F.raise_error(F.concat(F.col("filename"), F.lit(f" does not lie below {root}"))).cast("string")
    return F.when(inside, below(root)).otherwise(error)


def _restore(location: str, content: bytes) -> tuple[int, str]:
    """Write one file and read it back: its size and SHA-256."""
    files, path = task_file_system(location)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    # Without this setting names like ``notes.gz`` would be compressed.
    with files.open_output_stream(path, compression=None) as target:
        target.write(content)
    size, digest = 0, hashlib.sha256()
    with files.open_input_stream(path, compression=None) as source:
        while block := source.read(_READ_AT_ONCE):
            size += len(block)
            digest.update(block)
    return size, digest.hexdigest()


def _restored(packed: DataFrame, root: str, target: str) -> DataFrame:
    """``path``, ``size`` and ``sha256`` of the files, which the tasks write when the rows are computed."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            contents = (content.as_py() or b"" for content in batch.column(1).cast(pa.binary()))
            written = [_restore(f"{target}/{name}", content) for name, content in zip(names, contents)]
            sizes = pa.array([size for size, _ in written], pa.int64())
            digests = pa.array([digest for _, digest in written], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, digests], ["path", "size", "sha256"])

    # A packed table is often one file, so its rows are dealt over tasks first.
    rows = packed.select(_name_below(root).alias("path"), "content").repartition("path")
    return rows.mapInArrow(restore, "path string, size long, sha256 string")


def run_file_unpacking(
    spark: SparkSession,
    *,
    packed_path: str | None,
    source_path: str | None,
    output_path: str | None,
    checksums_path: str | None,
) -> None:
    """Write every file of the packed table at ``packed_path`` below ``output_path``.

    ``source_path`` is the folder that the files were packed from, or one above it;
    a file gets the place below ``output_path`` that it had there.  It holds the packed text as
    UTF-8, byte for byte as before if it was valid then.  ``checksums_path`` gets a
    Parquet table with ``path``, ``size`` and ``sha256`` of the files as written.
    A rerun writes the same files again; other files in ``output_path`` stay.
    Tasks write with pyarrow, so it must be able to open the target.
    """
    require(packed_path=packed_path, source_path=source_path, output_path=output_path, checksums_path=checksums_path)
    source, target = (qualified_folder(spark, folder).rstrip("/") for folder in (source_path, output_path))
    write_parquet(_restored(read_packed(spark, packed_path), source, target), checksums_path)
