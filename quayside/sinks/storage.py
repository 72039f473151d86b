"""File-system helpers working through the session's Hadoop file system, so
the same code runs on local disk, HDFS or object stores."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this package created in the same run.

    Never call it on a path that came from a caller, a setting or the data.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


@dataclass(frozen=True)
class DataFile:
    path: str
    size: int


def is_data_file(name: str, suffix: str = ".parquet") -> bool:
    """Data files end in the suffix; names starting with '_' or '.' are
    bookkeeping (``_SUCCESS``, checksums) and not data."""
    return name.endswith(suffix) and not name.startswith(("_", "."))


def list_data_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[DataFile]:
    """Data files below a table folder, recursively (partition folders
    included). Uses the file system listing only; no file is opened. Folders
    are listed plainly, as block locations cost a call for each file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out: list[DataFile] = []
    folders = [hpath]
    while folders:
        folder = folders.pop()
        bookkeeping = folder.getName().startswith(("_", "."))
        for status in fs.listStatus(folder):
            p = status.getPath()
            if status.isDirectory():
                folders.append(p)
            elif is_data_file(p.getName(), suffix) and not bookkeeping:
                out.append(DataFile(str(p), int(status.getLen())))
    return out


def count_files(spark: SparkSession, path: str) -> int:
    """The number of files below a folder, counted without listing them here."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getFileCount())


def publish_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file in one step; False when it exists already.

    The text is written beside the folder first and renamed into it, so a
    reader sees the whole file or none.
    """
    jvm = spark.sparkContext._jvm
    fs, target = _fs_and_path(spark, path)
    folder = target.getParent()
    draft = jvm.org.apache.hadoop.fs.Path(folder.getParent(), f"_draft-{uuid.uuid4().hex}")
    fs.mkdirs(folder)
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), spark.sparkContext._gateway.new_array(rename, 0))
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, file = _fs_and_path(spark, path)
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def last_name(spark: SparkSession, folder: str) -> str | None:
    """The greatest file name of a folder, None when there is none."""
    fs, root = _fs_and_path(spark, folder)
    if not fs.exists(root):
        return None
    return max((n for n in (f.getPath().getName() for f in fs.listStatus(root)) if not n.startswith((".", "_"))), default=None)
