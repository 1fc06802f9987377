"""File system helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise FileExistsError if `target` already exists."""
    filesystem, destination = resolve_hadoop_path(spark, target)
    if filesystem.exists(destination):
        raise FileExistsError(target)
    filesystem.mkdirs(destination.getParent())
    if not filesystem.rename(resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"Could not rename {source} to {target}.")


def write_metadata(
    spark: SparkSession, folder: str, name: str, metadata: dict[str, Any]
) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    temp_path = join(folder, f"_draft-{uuid.uuid4().hex}")
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()
    rename(spark, temp_path, join(folder, name))


def read_metadata(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read a JSON file written by `write_metadata`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, join(folder, name))
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
