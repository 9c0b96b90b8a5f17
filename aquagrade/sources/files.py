"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import io
from contextlib import closing
from typing import TextIO

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def find_data_file(spark: SparkSession, folder: str) -> str:
    """Return the path of one non-empty data file without listing the entire folder."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if fs.exists(path):
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next()
            if (
                entry.isFile()
                and entry.getLen()
                and not entry.getPath().getName().startswith(("_", "."))
            ):
                return entry.getPath().toString()
    raise FileNotFoundError(f"No data file in {folder}")


def create_empty_file(spark: SparkSession, file_path: str) -> None:
    """Create an empty file. Raises if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    fs.create(path, False).close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small UTF-8 file. Raises if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


class _HadoopStream(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def open_text(spark: SparkSession, file_path: str) -> TextIO:
    """Open an uncompressed UTF-8 file. Intended for reading its first few lines."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    return io.TextIOWrapper(
        io.BufferedReader(_HadoopStream(fs.open(path))), "utf-8", newline=""
    )
