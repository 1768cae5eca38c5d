"""File and directory utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Marker file that Hadoop writes to an output directory when the job commits.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path, which may be a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write the success marker to a directory, creating the directory if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{SUCCESS_MARKER}")
    fs.create(hadoop_path).close()


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern and contain the success marker."""
    return [
        path.removesuffix(f"/{SUCCESS_MARKER}")
        for path in glob_paths(spark, f"{pattern}/{SUCCESS_MARKER}")
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, spark._jvm.org.apache.hadoop.fs.Path(new_path)):
        raise OSError(f"Could not rename {path} to {new_path}.")
