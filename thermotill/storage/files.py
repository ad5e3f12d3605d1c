"""File metadata via the Hadoop FileSystem API, for uniform access to anywhere Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Handles directory listings and small marker files. Never reads or writes table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def locate(self, path: str):
        """Resolve a path string to its Hadoop `FileSystem` and `Path`."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def size_of_matches(self, pattern: str) -> int:
        """Return the total size in bytes of the paths matching a Spark-style glob pattern."""
        fs, hadoop_path = self.locate(pattern)
        matches = fs.globStatus(hadoop_path) or ()
        return sum(
            fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def folders(self, path: str) -> list[str]:
        """Return the sorted subfolder names, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return []
        entries = fs.listStatus(hadoop_path)
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def text(self, path: str) -> str:
        """Read a marker file as text."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, path: str) -> None:
        """Mark an output path as owned by this library. Call this before overwriting it.

        Raises if the path exists but wasn't written by this library, so that a misconfigured path
        cannot cause data loss.
        """
        parent, _, name = path.rpartition("/")
        marker = f"{parent}/.{name}.thermotill"
        if not self.exists(marker):
            if self.exists(path):
                raise FileExistsError(
                    f"{path} was not written by thermotill and is left alone"
                )
            self.write_marker(marker)

    def write_marker(self, path: str, content: str = "") -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
