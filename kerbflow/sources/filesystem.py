"""File operations that work on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

_GLOB_SPECIAL_CHARS = re.compile(r"([\\*?\[\]{}])")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return _GLOB_SPECIAL_CHARS.sub(r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme Spark would resolve it to."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or None for a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return (status.getLen(), status.getModificationTime()) if status.isFile() else None


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``directory``."""
    file_system, hadoop_path = _resolve(spark, f"{literal(directory)}/{pattern}")
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Join the paths in the JVM to fetch them all in a single Py4J call.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")
    )


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory created by this run."""
    file_system, hadoop_path = _resolve(spark, directory)
    file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to its final path."""
    file_system, source_path = _resolve(spark, source)
    if not file_system.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
