"""Delivered text files as a stream of lines.

Files are read by the plain text source, split like any large file, so one
huge delivery is spread over many tasks. The file source records which files
it took in the query's checkpoint, so a restarted query neither loses nor
repeats a file. :func:`cinelake.sources.text_files.number_lines` restores the
line numbers of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelake.sinks.files import qualify


def landed_text(
    spark: SparkSession,
    folder: str,
    relative_to: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming ``file_name, file_modified, block_start, line`` of files landing in ``folder``.

    ``file_name`` is the file's path relative to ``relative_to`` when it lies
    below it, else the full path. Only ``\\n`` ends a line, so a trailing
    ``\\r`` stays in the text. Files are taken oldest first.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = F.col("_metadata.file_path")
    name = path
    if relative_to:
        prefix = qualify(spark, relative_to) + "/"
        name = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return reader.load(folder).select(
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
