"""The files of a folder as a stream, read whole, oldest first.

Starting and committing a batch takes about a second however small it is, so a
folder of many small files is best read in batches of a number of bytes, not
of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def arriving_files(
    spark: SparkSession,
    folder: str,
    *,
    max_files_per_trigger: int | None,
    max_bytes_per_trigger: int | None,
    max_file_age: str,
    path_glob: str | None = None,
) -> DataFrame:
    """A stream of the files landing under ``folder``: ``path``, ``modificationTime``, ``length``, ``content``.

    Either limit bounds a batch; a file above ``max_bytes_per_trigger`` is still read.

    Spark looks up each batch's files again, with a task for every file up to the
    session's ``spark.sql.sources.parallelPartitionDiscovery.parallelism``.  A stream
    reads that setting as long as it runs, so a larger one is lowered here, for
    the session, to a few tasks per core.
    """
    if max_files_per_trigger and max_bytes_per_trigger:
        raise ValueError("give max_files_per_trigger or max_bytes_per_trigger, not both")
    tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_LISTING_TASKS)) > tasks:
        spark.conf.set(_LISTING_TASKS, tasks)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
    )
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(folder)
