"""Path and file utilities built on the Hadoop FileSystem API."""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from termtrail.errors import MissingSourceError


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *parts)


def suffix(path: str) -> str:
    """Return the lowercase file extension, including the leading dot."""
    return posixpath.splitext(path.rstrip("/"))[1].lower()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded URI from Spark's ``_metadata.file_path``."""
    return unquote(uri)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingSourceError``, with ``description`` in the message, if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingSourceError(f"No {description} at {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the qualified paths under ``folder`` that match the glob ``pattern``, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the entry names directly in ``folder`` that match the glob ``pattern``, fetched from the JVM in bulk."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    serialized_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return f",{serialized_paths[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


def recursive_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    """Return a reader that recursively loads files whose names match the glob ``pattern``."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively list the paths of non-empty files at ``path`` whose names match the glob ``pattern``."""
    return (
        recursive_reader(spark, pattern)
        .format("binaryFile")
        .load(escape_glob(path))
        .where("length > 0")
        .select("path")
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
