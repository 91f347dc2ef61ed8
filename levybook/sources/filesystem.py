"""Helpers for folder listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_compression_codec(spark: SparkSession, hadoop_path):
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    return codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Join the paths in the JVM to fetch them in a single Py4J call. Paths cannot contain the NUL separator.
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        if paths
        else ""
    )
    return sorted(filter(None, listing.split("\0")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_compressed(spark: SparkSession, path: str) -> bool:
    return (
        _get_compression_codec(spark, _resolve_hadoop_path(spark, path)[1]) is not None
    )


def read_head(spark: SparkSession, path: str, byte_count: int) -> bytes:
    """Read the first `byte_count` bytes of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec = _get_compression_codec(spark, hadoop_path)
    with closing(
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    ) as stream:
        return bytes(stream.readNBytes(byte_count))


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Return the number of row groups in a Parquet file, which is its maximum read parallelism."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
        spark._jvm.java.net.URI(file_uri)
    )
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    with closing(reader):
        return reader.getRowGroups().size()


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under `parent` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it on context exit."""
    path = make_temp_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Read a JSON value written by `write_json`, or return `default` if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return default
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to `path` as JSON."""
    write_bytes(spark, path, json.dumps(value).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a temporary file and a rename, so a failure never leaves partial content at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, rename_options
    )
