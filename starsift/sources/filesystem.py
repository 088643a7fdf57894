"""File and directory operations that Spark's readers and writers lack, for any Hadoop-compatible filesystem."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _path_type(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _path_type(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the names of the entries in `directory` that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def scan_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read the file or directory at `path` without glob expansion, even if Spark treats the file name as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    name = hadoop_path.getName()
    if (name.startswith(("_", ".")) or name.endswith("._COPYING_")) and fs.isFile(
        hadoop_path
    ):
        # Spark skips hidden files even when given their path, so mount the file under a ViewFs alias for this read.
        mount_table = f"starsift-{uuid.uuid4().hex}"
        alias = "/file." + re.sub(r"[^a-z0-9]", "", name.rpartition(".")[2])
        options[f"fs.viewfs.mounttable.{mount_table}.link.{alias}"] = (
            fs.makeQualified(hadoop_path).toUri().toString()
        )
        path = f"viewfs://{mount_table}{alias}"
    return spark.read.format(file_format).options(**options).load([escape_glob(path)])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class TemporaryFolder:
    """A new directory that is deleted on application exit. Raises `FileExistsError` if the path already exists."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = _path_type(spark)
        self._storage, self._location = _get_fs_and_path(spark, path)
        if self._storage.exists(self._location):
            raise FileExistsError(path)
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)

    def publish_partitions(self, partition_col: str, target_dir: str) -> None:
        """Move each partition's single file to `target_dir`, named by partition value, then delete this directory."""
        part_files = (
            self._storage.globStatus(
                self._path_type(f"{escape_glob(self.path)}/{partition_col}=*/part-*")
            )
            or ()
        )
        for part_file in part_files:
            source_path = part_file.getPath()
            partition_value = (
                source_path.toString().split("/")[-2].removeprefix(f"{partition_col}=")
            )
            if not self._storage.rename(
                source_path, self._path_type(f"{target_dir}/{partition_value}")
            ):
                raise OSError(f"cannot move {partition_value} into {target_dir}")
        self.remove()
