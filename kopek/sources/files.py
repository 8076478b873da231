"""Whole-file scans of a drop folder, with files picked by a glob mask.

A mask is matched against the entries directly inside the input folder: a
matching file is selected, and a matching directory contributes the files
directly inside it.  Names starting with ``_`` or ``.`` are skipped at both
levels, as Spark's file index skips them.

File bodies are read by Spark's ``binaryFile`` source, in parallel and inside
the JVM.  That source leaves out zero-byte files, so when they are wanted
tasks list the folders and supply them with an empty body.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.functions.text import decode_utf8, glob_to_regex
from kopek.sources.task_files import task_file_system, tasks_can_open

_LISTED_AT_ONCE = 10_000


@dataclass(frozen=True)
class FileEntry:
    """One selected file: its full location, size in bytes and mtime (ms)."""

    filename: str
    length: int
    modified_ms: int


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def hadoop_filesystem(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    return fs, fs.makeQualified(path)


def qualified_folder(spark: SparkSession, folder: str) -> str:
    """The folder's full location with its scheme, as file paths report it."""
    return hadoop_filesystem(spark, folder)[1].toString()


def finished_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers n, ascending, of the folders ``<name>=<n>`` in ``folder`` whose write has committed."""
    fs, root = hadoop_filesystem(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        numbered = re.fullmatch(re.escape(name) + r"=(\d+)", status.getPath().getName())
        if numbered and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(numbered.group(1)))
    return sorted(found)


def select_files(spark: SparkSession, folder: str, mask: str = "*") -> list[FileEntry]:
    """List the files that ``mask`` selects in ``folder``.

    Raises ``FileNotFoundError`` when the folder is missing or nothing is
    selected, so a job never silently writes an empty table.
    """
    pattern = re.compile(glob_to_regex(mask))
    fs, root = hadoop_filesystem(spark, folder)
    if not fs.exists(root):
        raise FileNotFoundError(f"input folder does not exist: {folder}")
    picked: list[FileEntry] = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if _hidden(name) or not pattern.match(name):
            continue
        if status.isDirectory():
            for inner in fs.listStatus(status.getPath()):
                if inner.isFile() and not _hidden(inner.getPath().getName()):
                    picked.append(_entry(inner))
        elif status.isFile():
            picked.append(_entry(status))
    if not picked:
        raise FileNotFoundError(f"mask {mask!r} selects no file in {folder}")
    return picked


def _entry(status) -> FileEntry:
    return FileEntry(
        status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())
    )


def _empty_entries(folder: str, pattern: str, folders: bool) -> Iterator[tuple[str, int, bool]]:
    """Zero-byte files directly inside ``folder``, and with ``folders`` its folders: location, mtime (ms), folder or not."""
    files, path = task_file_system(folder)
    for entry in files.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True)):
        is_folder = entry.type == arrow_fs.FileType.Directory
        wanted = folders if is_folder else entry.size == 0
        if wanted and not _hidden(entry.base_name) and re.match(pattern, entry.base_name):
            yield f"{folder.rstrip('/')}/{entry.base_name}", (entry.mtime_ns or 0) // 1_000_000, is_folder


def _list_in_tasks(found: DataFrame, pattern: str, folders: bool) -> DataFrame:
    """``found`` with each folder replaced by its entries, listed by the task that holds its row."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, modified_ms, is_folder in zip(*batch.to_pydict().values()):
                rows = list(_empty_entries(name, pattern, folders)) if is_folder else [(name, modified_ms, False)]
                for at in range(0, len(rows), _LISTED_AT_ONCE):
                    columns = zip(*rows[at : at + _LISTED_AT_ONCE])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], batch.schema.names)

    return found.mapInArrow(entries, found.schema)


def empty_files(spark: SparkSession, folder: str, mask: str = "*") -> DataFrame:
    """The zero-byte files that ``mask`` selects in ``folder``: ``filename``, ``modified_at``.

    One task lists the folder itself, and many share the folders inside it.  Only
    where pyarrow can't open such locations does the driver list them instead.
    A missing folder has no files.
    """
    root = qualified_folder(spark, folder)
    schema = "filename string, modified_ms long, is_folder boolean"
    if tasks_can_open(root):
        top = _list_in_tasks(spark.createDataFrame([(root, 0, True)], schema).coalesce(1), glob_to_regex(mask), True)
        found = _list_in_tasks(top.repartition(spark.sparkContext.defaultParallelism), "", False)
    else:
        try:
            listed = select_files(spark, folder, mask)
        except FileNotFoundError:
            listed = []
        found = spark.createDataFrame([(e.filename, e.modified_ms, False) for e in listed if e.length == 0], schema)
    return found.select("filename", F.timestamp_millis("modified_ms").alias("modified_at"))


def selection_regex(root: str, mask: str) -> str:
    """Regex over full file locations equivalent to :func:`select_files`."""
    segment = glob_to_regex(mask)[1:-1]
    visible = r"[^/_.][^/]*"
    return "^" + re.escape(root.rstrip("/")) + r"/(?=[^_.])(?:" + segment + r")(?:/" + visible + ")?$"


def read_whole_files(
    spark: SparkSession,
    folder: str,
    mask: str = "*",
    *,
    keep_empty: bool = True,
) -> DataFrame:
    """One row per selected file: ``filename``, ``body``, ``length``, ``modified_at``.

    ``filename`` is the full location with its scheme, unescaped.  Zero-byte
    files give a row with an empty body when ``keep_empty`` is true.  The
    check that the mask selects something reads at most one row.
    """
    root = qualified_folder(spark, folder)
    try:
        scanned = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{_escape_glob(root)}/{mask}")
        )
    except AnalysisException as exc:
        raise FileNotFoundError(f"mask {mask!r} selects no file in {folder}") from exc
    data = scanned.where(F.col("path").rlike(selection_regex(root, mask))).select(
        F.col("path").alias("filename"),
        F.col("content").alias("body"),
        F.col("length"),
        F.col("modificationTime").alias("modified_at"),
    )
    if keep_empty:
        empties = empty_files(spark, folder, mask).select(
            "filename",
            F.lit(b"").cast("binary").alias("body"),
            F.lit(0).cast("long").alias("length"),
            "modified_at",
        )
        data = data.unionByName(empties)
    if data.isEmpty():
        kind = "file" if keep_empty else "non-empty file"
        raise FileNotFoundError(f"mask {mask!r} selects no {kind} in {folder}")
    return data


def decode_whole_files(files: DataFrame) -> DataFrame:
    """Add ``content``: the body decoded as UTF-8 with invalid bytes replaced."""
    return files.withColumn("content", decode_utf8(F.col("body")))


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.html`` file under ``folder``, at any depth: ``filename``, ``body``.

    Hidden files and folders (``_``/``.``) are skipped.  Each page is one row,
    so its lines can be numbered and scanned without a shuffle.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.html")
        .load(folder)
        .select(F.col("path").alias("filename"), F.col("content").alias("body"))
    )


def below(root: str, col: str = "filename") -> F.Column:
    """The part of a full file location below the folder ``root``."""
    prefix = root.rstrip("/") + "/"
    return F.when(
        F.col(col).startswith(prefix), F.substring(F.col(col), len(prefix) + 1, 1 << 30)
    ).otherwise(F.col(col))
