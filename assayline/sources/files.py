"""Small-file I/O and directory listings on any Hadoop file system that Spark is configured for."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory, identified by a path or URI, that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def create(self, name: str = ".") -> None:
        """Create the directory or a subdirectory, including any missing parents."""
        self._fs.mkdirs(self._path(name))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._fs.exists(self._path(name))

    def partitions_in(self, name: str, depth: int) -> list[str]:
        """List the partition paths, such as ``a=1/b=2``, that are ``depth`` levels deep in a subdirectory."""
        statuses = self._fs.globStatus(self._path(name + "/*=*" * depth))
        return [
            "/".join(status.getPath().toString().rsplit("/", depth)[1:])
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file over it."""
        tmp_path = self._path(f"{name}.{uuid4().hex}.draft")
        hadoop = self._jvm.org.apache.hadoop.fs
        # Skip the checksum file so that a local file can be replaced with a single atomic rename.
        fs = self._fs.getRawFileSystem() if self.uri.startswith("file:") else self._fs
        stream = fs.create(tmp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs is self._fs or not fs.rename(tmp_path, self._path(name)):
            rename_enum = getattr(hadoop, "Options$Rename")
            opts = self._gateway.new_array(rename_enum, 1)
            opts[0] = rename_enum.OVERWRITE
            hadoop.FileContext.getFileContext(tmp_path.toUri(), fs.getConf()).rename(
                tmp_path, self._path(name), opts
            )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        if self.has(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")
