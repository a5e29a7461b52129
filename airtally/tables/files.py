"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve the path to, for code that bypasses Hadoop."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match the glob pattern, relative to ``folder``."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(hadoop_path) or []
    return [
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, source_path = _locate(spark, source)
    if not fs.rename(source_path, _locate(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, or move its non-hidden contents into the target if that already exists."""
    if exists(spark, target):
        move_contents(spark, source, target)
    else:
        make_folder(spark, target.rpartition("/")[0])
        rename(spark, source, target)


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move files and partition directories to the target, skipping names that start with ``_`` or ``.``."""
    for name in glob(spark, source, "[^_.]*"):
        move = move_folder if "=" in name else rename
        move(spark, f"{source}/{name}", f"{target}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small file, overwriting any existing content."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only for temporary directories created by the current run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
