"""Small file-system helpers on the cluster's Hadoop file system.

Only metadata operations live here (existence, listing, renames, marker files);
data is always read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Paths of the files under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def list_sizes(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and size of every file directly in ``path`` (none when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(str(s.getPath().getName()), int(s.getLen())) for s in fs.listStatus(p) if s.isFile()]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (a metadata operation); creates the parent of ``dst``."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` in place of the file there, in one step on a cluster's file system."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, s = _fs(spark, src)
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = gateway.new_array(option, 1)
    overwrite[0] = option.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(s), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(dst)), overwrite)


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one small file."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, s, fs, d, False, spark.sparkContext._jsc.hadoopConfiguration())


def delete(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers only pass paths they created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file holding ``text``, replacing any previous one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
