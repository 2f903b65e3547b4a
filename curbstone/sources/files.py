"""File utilities that work on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone import runtime


def list_data_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` of each data file in `directory` without reading contents."""
    return spark.read.load(directory, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )


def iter_path_batches(files_df: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield sorted ``path`` values in batches of up to `batch_size`. Paths must be unique."""
    paths_df, metrics = runtime.checkpoint_with_metrics(
        files_df.select("path"), files=F.count("*")
    )
    remaining_df = paths_df
    for _ in range(0, metrics["files"], batch_size):
        paths = [row.path for row in remaining_df.orderBy("path").take(batch_size)]
        yield paths
        remaining_df = paths_df.where(F.col("path") > paths[-1])


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so Spark readers treat paths like ``day[1].csv`` literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify `location`, since the catalog resolves relative paths against its warehouse."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    # Fetch the listing as a single string: one JVM call per entry is slow for large directories.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent directories. Fail if the file exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.create(path, False).close()


def move_atomically(
    spark: SparkSession, source_dir: str, parent_dir: str, name: str
) -> None:
    """Atomically move the fully written `source_dir` to a new entry `name` in `parent_dir`."""
    file_system, target = _get_filesystem_and_path(spark, f"{parent_dir}/{name}")
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _get_filesystem_and_path(spark, source_dir)[1], target
    ):
        raise OSError(f"could not move {source_dir} to {parent_dir}/{name}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
