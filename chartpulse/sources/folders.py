"""File utilities for any file system that Spark is configured to access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def require(self, name: str) -> None:
        if not self.exists(name):
            raise FileNotFoundError(f"{self.path_of(name)} does not exist")

    def make(self, name: str) -> None:
        self._files.mkdirs(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's non-hidden entries in sorted order, or [] if it doesn't exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._locate(name))
        # Fetch all paths as one string; a JVM call per entry takes seconds in a large directory.
        paths = self._hadoop.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = [path.rpartition("/")[2] for path in listing.splitlines()]
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        self.require(name)
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        self.write_new(name, text.encode())

    def write_new(self, name: str, content: bytes) -> None:
        """Create a file atomically; fail if it already exists."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_pending-{uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(self.path_of(new_name))
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(
                f"could not move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def remove(self, name: str) -> None:
        self._files.delete(self._locate(name), True)
