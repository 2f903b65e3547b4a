"""Read Parquet files whose columns differ in case, order and type.

Spark applies one schema per scan, so files are first grouped by their footer schema. Executors
read the footers and Spark groups the paths. The driver opens one file per group, plus any file
the executors could not open, using Spark's Hadoop file systems and credentials. As with any scan,
the driver holds only the file paths, never the rows.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.sources.files import list_data_files, escape_glob_paths

_FOOTER_THREADS, _FOOTERS_PER_BATCH = 32, 10_000
# Hadoop paths are not URL-encoded, so only the scheme and authority can be parsed as a URI.
_URI_PATTERN = re.compile(r"([^:/]+:(?://[^/]*)?)?(.*)", re.DOTALL)


def read_by_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return one DataFrame per distinct file schema in `folder`, keyed by its first file path."""
    file_groups = _group_files_by_schema(list_data_files(spark, folder))
    read_schema = _layout_reader(spark)
    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        for start in range(0, len(file_groups), _FOOTERS_PER_BATCH):
            batch = file_groups[start : start + _FOOTERS_PER_BATCH]
            for paths, schema in zip(
                batch, pool.map(read_schema, map(min, batch)), strict=True
            ):
                paths_by_schema[schema].extend(paths)
    sorted_groups = sorted(map(sorted, paths_by_schema.values()))
    return {
        paths[0]: spark.read.parquet(*escape_glob_paths(paths))
        for paths in sorted_groups
    }


def _group_files_by_schema(files: DataFrame) -> list[list[str]]:
    """Group paths into same-schema batches. Each file executors cannot open gets its own batch."""
    schemas_df, metrics = runtime.checkpoint_with_metrics(
        files.mapInArrow(_with_footer_schemas, "path string, layout string"),
        files=F.count("*"),
    )
    bucket = F.pmod(F.xxhash64("path"), metrics["files"] // _FOOTERS_PER_BATCH + 1)
    grouped = schemas_df.groupBy(F.coalesce("layout", "path"), bucket)
    paths_df = grouped.agg(F.collect_list("path").alias("paths")).select("paths")
    return [row.paths for row in paths_df.toLocalIterator()]


def _with_footer_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the footer schema of each ``path`` as ``layout``, or null if Arrow cannot read it."""
    fs_cache = {}

    def read_schema(path: str) -> str | None:
        fs_uri, file_path = _URI_PATTERN.fullmatch(path).groups("")
        try:
            if fs_uri not in fs_cache:
                fs_cache[fs_uri] = FileSystem.from_uri(f"{fs_uri}/")
            if fs_cache[fs_uri] is None:
                return None
            file_system, root = fs_cache[fs_uri]
            with file_system.open_input_file(root.rstrip("/") + file_path) as file:
                # Strip the text before the fields, which contains a Python object address.
                return str(pq.read_metadata(file).schema).partition("{")[2]
        except (OSError, ValueError, pa.ArrowException):
            # Fall back to Hadoop for this file system's remaining files to avoid repeated timeouts.
            fs_cache[fs_uri] = None
            return None

    for batch in batches:
        schemas = [read_schema(path) for path in batch["path"].to_pylist()]
        yield batch.append_column("layout", pa.array(schemas, batch["path"].type))


def _layout_reader(spark: SparkSession) -> Callable[[str], str]:
    """Return a function that uses Hadoop to read a file's footer schema as a string."""
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = apache.hadoop.fs.Path
    input_file = apache.parquet.hadoop.util.HadoopInputFile
    read_footer = apache.parquet.hadoop.ParquetFileReader.readFooter
    schema_only = (
        apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def read_schema(path: str) -> str:
        footer = read_footer(
            input_file.fromPath(hadoop_path(path), hadoop_conf), schema_only
        )
        return footer.getFileMetaData().getSchema().getFields().toString()

    return read_schema
