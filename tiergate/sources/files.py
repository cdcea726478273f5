"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create this file atomically. Returns False if it already exists."""
        if self.exists():
            return False
        tmp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self.file_system.create(tmp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self.file_system.rename(
            tmp_file.hadoop_path, self.hadoop_path
        )
