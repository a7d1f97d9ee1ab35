"""Helpers for inspecting folders on any Hadoop-compatible file system."""

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    files: int
    bytes: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def folder_size(spark: SparkSession, path: str) -> FolderSize:
    """Return the recursive file count and size in bytes of ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
