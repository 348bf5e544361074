"""File system operations that Spark's readers and writers don't provide, for any Hadoop URI."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(uri)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme and absolute path."""
        return self._fs.makeQualified(self._root).toString()

    def _path(self, name: str):
        return self._root.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._fs.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder, recursively."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(self._path(new_name).toString())
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(
                f"could not rename {self._path(name).toString()} to {new_name}"
            )

    def new_temporary(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder that is deleted on application exit at the latest."""
        return TemporaryFolder(self._fs, self._path(f"{prefix}-{uuid4().hex}"))


class TemporaryFolder:
    """A temporary folder owned by this application, which never deletes any other folders."""

    def __init__(self, fs, path):
        self._fs, self._path = fs, path
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        self.uri: str = fs.makeQualified(path).toString()

    def remove(self) -> None:
        """Delete the folder now rather than on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
