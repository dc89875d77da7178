"""File-system steps around Spark writes, through the Hadoop FileSystem API.

These only rename or remove files that the same run's Spark write created.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class FileInfo:
    path: str
    name: str
    length: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _raw(fs):
    """The underlying file system of a checksum file system, so checksum files can be removed."""
    try:
        return fs.getRawFileSystem()
    except Exception:
        return fs


def list_folder(spark: SparkSession, folder: str) -> list[FileInfo]:
    """Direct children of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [
        FileInfo(s.getPath().toString(), s.getPath().getName(), s.getLen(), s.isDirectory())
        for s in fs.listStatus(p)
    ]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def commit_single_file(spark: SparkSession, folder: str, file_name: str) -> str:
    """Turn a folder just written by one Spark task into exactly one named file.

    The single ``part-`` file is renamed to ``file_name``; the completion
    marker and checksum files that the same write produced are removed.
    """
    jvm = spark._jvm
    fs, p = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(p, file_name)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not rename {parts[0]} to {target}")
    raw = _raw(fs)
    for s in raw.listStatus(p):
        if s.getPath().getName() != file_name:
            raw.delete(s.getPath(), False)
    return target.toString()
