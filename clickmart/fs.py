"""Small file-system helpers over the Hadoop FileSystem API.

Going through Hadoop rather than ``os`` keeps every path usable on HDFS, cloud object
stores and the local disk alike. Only metadata operations live here; data always moves
through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Folders that this process has moved into place; only these may be removed again.
_made: set[str] = set()


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def make_own(spark: SparkSession, path: str) -> None:
    """Make a new folder for this process alone, which ``remove_made`` may remove again."""
    mkdirs(spark, path)
    _made.add(path)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; False when ``dst`` already exists or the move failed."""
    fs = _fs(spark, src)
    if fs.exists(_path(spark, dst)):
        return False
    moved = bool(fs.rename(_path(spark, src), _path(spark, dst)))
    if moved:
        _made.add(dst)
    return moved


def commit(spark: SparkSession, staging: str, target: str) -> bool:
    """Make a finished folder visible by one rename; False when another attempt did so first.

    A rename that fails without the target being there raises, so that the caller's batch
    is tried again rather than taken for stored.
    """
    if rename(spark, staging, target):
        return True
    if exists(spark, target):
        return False
    raise OSError(f"could not move {staging} to {target}")


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs = _fs(spark, path)
    return bool(fs.exists(_path(spark, path)) and fs.getFileStatus(_path(spark, path)).isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    return int(_fs(spark, path).getContentSummary(_path(spark, path)).getLength())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files directly below ``path``, hidden files excluded."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def remove_made(spark: SparkSession, paths: list[str]) -> list[str]:
    """Remove those of the folders that this process made, alone or within another; returns the others."""
    left = []
    for path in paths:
        if not exists(spark, path):
            continue
        if any(path == made or path.startswith(f"{made}/") for made in _made):
            _fs(spark, path).delete(_path(spark, path), True)
        else:
            left.append(path)
    return left


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small marker or metadata file (fails if it already exists, unless told to overwrite)."""
    fs = _fs(spark, path)
    stream = fs.create(_path(spark, path), overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    _fs(spark, path).setTimes(_path(spark, path), millis, millis)
