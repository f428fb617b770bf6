"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Files:
    """File operations on any path that Spark accepts: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """List the files and folders that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(hadoop_path)
        )
        joined_paths = paths and getattr(
            self._jvm, "scala.runtime.ScalaRunTime"
        ).genericWrapArray(paths).mkString("\0")
        return sorted(joined_paths.split("\0")) if joined_paths else []

    def find(self, folder: str, pattern: str) -> list[str]:
        """List the paths under `folder` that match a glob pattern, relative to `folder`."""
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:])
            for path in self.glob(f"{escape_glob(folder)}/{pattern}")
        ]

    def first_line(self, path: str) -> str | None:
        fs, hadoop_path = self._locate(path)
        java_io = self._jvm.java.io
        with closing(
            java_io.BufferedReader(
                java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
            )
        ) as reader:
            return reader.readLine()

    def create(self, path: str, line: str) -> None:
        """Write a new one-line file."""
        self.write(path, f"{line}\n".encode())

    def write(self, path: str, content: bytes) -> None:
        """Write a new small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def temporary_folder(self, parent: str, name: str) -> TemporaryFolder:
        fs, hadoop_path = self._locate(f"{parent}/{name}")
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{parent}/{name}")
        fs.mkdirs(hadoop_path)
        return TemporaryFolder(fs, hadoop_path)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class TemporaryFolder:
    """A temporary folder created by this process. The library never deletes any other kind of path."""

    def __init__(self, fs, hadoop_path) -> None:
        self._system, self._location = fs, hadoop_path
        self.path: str = hadoop_path.toString()

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
