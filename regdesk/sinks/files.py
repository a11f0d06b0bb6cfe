"""Raw files from a (folder, file name, content) table.

Each task writes its own rows through ``pyarrow.fs``, which opens local, HDFS
and object-store paths alike, so the files land on the shared store straight
from the executors; nothing passes through the driver.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark itself would read it: without one it lies on the cluster's default store."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString().rstrip("/")


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``root``, and the path there."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def write_files(files: DataFrame, root: str, folder_col: str = "folder",
                name_col: str = "file_name", content_col: str = "content") -> None:
    """Write every row's content to ``root/<folder>/<file name>``, replacing any
    file already there. Rows must have distinct paths."""
    root = qualified(files.sparkSession, root)

    def write_partition(rows):
        store, base = open_store(root)
        made = set()
        for row in rows:
            folder = f"{base}/{row[folder_col]}"
            if folder not in made:
                store.create_dir(folder, recursive=True)
                made.add(folder)
            with store.open_output_stream(f"{folder}/{row[name_col]}", compression=None) as out:
                out.write(bytes(row[content_col] or b""))

    files.select(folder_col, name_col, content_col).foreachPartition(write_partition)
