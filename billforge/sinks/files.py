"""Filesystem steps through Hadoop's FileSystem, so any cluster filesystem works."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile())


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file this run wrote to its final name, replacing an older copy there."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if fs.exists(d):
        fs.delete(d, False)
    if not fs.rename(s, d):
        raise OSError(f"cannot move {src} to {dst}")


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that must not exist yet; False, and nothing written, if it does."""
    fs, p = _fs(spark, path)
    try:
        stream = fs.create(p, False)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return True


def copy(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, s, fs, d, False, True, spark.sparkContext._jsc.hadoopConfiguration())


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file (a CSV header), read without scanning the file."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return line or ""
