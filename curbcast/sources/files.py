"""Utilities for paths and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


def join(folder: str, *parts: str) -> str:
    """Append path components to `folder`, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List the names directly under `folder` that match a glob, in descending order.

    Hadoop sorts the matches, and names are fetched lazily from the JVM. The result is empty
    if the folder does not exist.
    """
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or ())
    )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted on process exit."""
    folder = join(parent, f"curbcast-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named subfolder of `parent` and delete it when the block exits."""
    temp_folder = make_temporary_folder(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, temp_folder)
    try:
        yield temp_folder
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_parquet_logical_types(spark: SparkSession, uri: str) -> dict[str, str]:
    """Read each column's logical type from a Parquet footer, omitting columns without one."""
    _, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    fields = footer.getFileMetaData().getSchema().getFields()
    logical_types = {
        field.getName(): field.getLogicalTypeAnnotation() for field in fields
    }
    return {
        name: dtype.toString()
        for name, dtype in logical_types.items()
        if dtype is not None
    }


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file paths, sizes and modification times under `path` without reading file contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]
