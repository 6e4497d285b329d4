"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location``. For directories and small metadata files, not bulk data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def last_numbered(self, get_path: Callable[[int], str]) -> int:
        """Return the highest file number in a gapless sequence from 1, or 0. Exponential search avoids a listing."""
        step = 1
        while self.exists(get_path(step)):
            step *= 2
        last = step = step // 2
        while step := step // 2:
            if self.exists(get_path(last + step)):
                last += step
        return last

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def data_files(self, directory: str) -> list[str]:
        """Recursively list files as sorted relative paths, excluding the hidden files that Spark skips."""
        files = []
        entries = self._fs.listStatus(self._path(directory))
        for entry in (entries[index] for index in range(len(entries))):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                files += [
                    f"{name}/{file}" for file in self.data_files(f"{directory}/{name}")
                ]
            else:
                files.append(name)
        return sorted(files)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def summary(self, directory: str) -> list[int]:
        """Return the file count and total bytes under a directory, used to detect new files."""
        content_summary = self._fs.getContentSummary(self._path(directory))
        return [content_summary.getFileCount(), content_summary.getLength()]

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, record: Any, temp_path: str, path: str) -> None:
        """Atomically create a JSON file at ``path`` by writing to ``temp_path`` and renaming it."""
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.move(temp_path, path)
