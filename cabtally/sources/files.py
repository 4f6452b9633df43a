"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

PART_PREFIX = "part-"


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Refuse an output folder that holds anything but a table or the beginnings of one, as a mistyped path would."""
    if not exists(spark, folder) or is_complete(spark, folder):
        return
    for name in list_names(spark, folder):
        if not name.startswith((PART_PREFIX, "_", ".")) and "=" not in name:
            raise FileExistsError(
                f"{folder} is not replaced, because {name} is not the output of a job"
            )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return a folder's depth from the filesystem root. For a file, return the depth of its parent."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).depth() - fs.getFileStatus(hadoop_path).isFile()
    )


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file without running a Spark job."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    replace_file(spark, f"{path}.draft", path)


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def _make_own_folder(spark: SparkSession, folder: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application ends."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _make_own_folder(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def make_removable_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Create a uniquely named folder and return its path and a cleanup callback that deletes it."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _make_own_folder(spark, folder)
    return folder, lambda: fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named staging folder, hidden from Spark readers, and delete it on exit."""
    folder, cleanup = make_removable_folder(spark, parent, "_staging")
    try:
        yield folder
    finally:
        cleanup()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename `source` to `target`, overwriting any existing file."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), fs.getConf())
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context.rename(_to_hadoop_path(spark, source), target_path, options)
