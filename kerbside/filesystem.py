"""File utilities for any filesystem the session can access (HDFS, object stores, local)."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count, takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

PATHS_PER_TASK = 2000

# Table version directories created by this process. Only these are eligible for deletion.
_owned_dirs: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark uses for a path that may lack a scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_files_recursive(
    spark: SparkSession, directory: str, name_pattern: str
) -> DataFrame:
    """Recursively list the ``path`` of each matching file, including those Spark's readers skip.

    Like Spark's own file index, the listing stays in the JVM. No files are opened, and paths are
    distributed to tasks as plain strings, so the cost is linear in the number of paths.
    """
    fs, root = _get_fs_and_path(spark, qualify_path(spark, directory))
    apache = spark._jvm.org.apache
    collections4 = apache.commons.collections4

    def glob_status(pattern: str):
        return fs.globStatus(_get_fs_and_path(spark, pattern)[1]) or []

    paths = spark._jvm.java.util.ArrayList()
    to_string = collections4.TransformerUtils.stringValueTransformer()
    dir_globs = (root.toString() + "/*" * depth for depth in count())
    for dir_glob in takewhile(
        lambda dir_glob: len(glob_status(f"{dir_glob}/*")), dir_globs
    ):
        if statuses := glob_status(f"{dir_glob}/{name_pattern}"):
            path_iter = collections4.IteratorUtils.getIterator(
                apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            )
            collections4.CollectionUtils.collect(path_iter, to_string, paths)
    java_rdd = spark._jsc.parallelize(paths, 1 + len(paths) // PATHS_PER_TASK)
    dataset = spark._jsparkSession.createDataset(
        java_rdd.rdd(), apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dirs_containing(spark: SparkSession, parent: str, file_name: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that contain ``file_name``."""
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*/{file_name}")
    matches = fs.globStatus(pattern) or []
    return sorted({match.getPath().getParent().getName() for match in matches})


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_owned_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that :func:`delete_owned_dirs` may delete. No-op if the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        _owned_dirs.add(path)


def delete_owned_dirs(spark: SparkSession, parent: str, keep: Iterable[str]) -> None:
    """Delete the directories this process created in ``parent``, except for the paths in ``keep``.

    Each path in ``keep`` is relative to ``parent`` and names a subdirectory or its direct child.
    """
    retained_paths = {f"{parent}/{name}" for name in keep}
    retained_parents = {path.rpartition("/")[0] for path in retained_paths}
    for path in _owned_dirs - retained_paths:
        if path.rpartition("/")[0] != parent:
            continue
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if path in retained_parents:
            for entry in (status.getPath() for status in fs.listStatus(hadoop_path)):
                if f"{path}/{entry.getName()}" not in retained_paths:
                    fs.delete(entry, True)
        else:
            fs.delete(hadoop_path, True)
            _owned_dirs.discard(path)


def copy_single_file(spark: SparkSession, pattern: str, path: str) -> None:
    """Copy the single small file matching ``pattern`` to ``path``, overwriting it if it exists."""
    source_fs, glob = _get_fs_and_path(spark, pattern)
    (match,) = source_fs.globStatus(glob)
    target_fs, target_path = _get_fs_and_path(spark, path)
    source = source_fs.open(match.getPath())
    target = target_fs.create(target_path, True)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source, target, target_fs.getConf()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small, new UTF-8 file, so readers never see a partial write."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.{uuid4().hex}")
    write_text(spark, temp_path.toString(), text)
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise FileExistsError(f"Could not publish {path}; is another writer at work?")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
