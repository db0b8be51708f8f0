"""Hadoop FileSystem helpers for file and folder operations that the DataFrame API doesn't provide."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_path(
    spark_context: SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for a location."""
    path = spark_context._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark_context._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    return resolve_path(spark.sparkContext, location)[1].toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark.sparkContext, location)
    return filesystem.isDirectory(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    filesystem, path = resolve_path(spark.sparkContext, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    filesystem, path = resolve_path(spark.sparkContext, location)
    filesystem.create(path, False).close()


def write_file(spark_context: SparkContext, location: str, content: bytes) -> None:
    """Write a small file; fail if it already exists."""
    _write(*resolve_path(spark_context, location), content)


def replace_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically replace a small file by renaming a temporary file, so readers never see a partial write."""
    spark_context = spark.sparkContext
    temp_location = f"{location}.{uuid4().hex}.draft"
    filesystem, path = resolve_path(spark_context, location)
    _, temp_path = resolve_path(spark_context, temp_location)
    if filesystem.getScheme() == "file":
        # Use the raw file system to avoid a checksum sidecar, which can't be renamed atomically with the file.
        filesystem = filesystem.getRawFileSystem()
    _write(filesystem, temp_path, content)
    if not filesystem.rename(temp_path, path):
        hadoop = spark_context._jvm.org.apache.hadoop.fs
        options = spark_context._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(path.toUri(), filesystem.getConf()).rename(
            temp_path, path, options
        )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, path = resolve_path(spark.sparkContext, folder)
    return filesystem.getContentSummary(path).getLength()


def _write(filesystem: JavaObject, path: JavaObject, content: bytes) -> None:
    with closing(filesystem.create(path, False)) as stream:
        stream.write(content)
