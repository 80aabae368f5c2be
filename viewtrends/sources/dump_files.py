"""Read delivered hourly files straight from a folder.

Each line of each file becomes a row ``file_name, file_modification_time,
line`` -- the same shape as the line table -- so every operator works on
raw folders and on line tables alike.  Plain and gzip files may be mixed;
Spark decompresses by extension and splits the work by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_hourly_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Every line of every file under ``path`` with its file's base name and
    modification time."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
        F.col("value").alias("line"),
    )
