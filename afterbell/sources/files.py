"""Marker file and directory listing utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFiles:
    """Thin wrapper around the Hadoop FileSystem API for operations the DataFrame API does not cover."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def any_data_name(self, directory: str) -> str | None:
        """Return the name of any entry Spark does not treat as hidden, or None. Stops listing at the first match."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return None
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def is_empty_folder(self, path: str) -> bool:
        return self.exists(path) and self.any_data_name(path) is None

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _editions(self, directory: str) -> list[str]:
        return [name for name in self.names(directory) if name.isdigit()]

    def write_latest(self, directory: str, text: str) -> None:
        """Atomically write `text` as the latest version. An interruption leaves the complete old or new version."""
        self.write_text(f"{directory}/draft", text)
        self.move(
            f"{directory}/draft", f"{directory}/{len(self._editions(directory)):09}"
        )

    def read_latest(self, directory: str) -> str | None:
        versions = self._editions(directory)
        return self.read_text(f"{directory}/{versions[-1]}") if versions else None

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._resolve(target)[1]):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller has just created."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self, directory: str) -> None:
        """Delete a directory when the application exits. Use only on directories the caller created."""
        fs, hadoop_path = self._resolve(directory)
        fs.deleteOnExit(hadoop_path)
