"""Folder and marker file operations through the Hadoop FileSystem API that Spark uses."""

from pyspark.sql import SparkSession


class Folder:
    """A folder of a few small files. Data files go through Spark jobs, never through this class."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(uri)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def create_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted on application exit, and return its URI."""
        child = self._new_path(self._path, name)
        if self._files.exists(child):
            raise FileExistsError(child.toString())
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    def move_child(self, name: str, target: "Folder") -> None:
        """Move an entry into `target` on the same file system, creating that folder if needed."""
        target.create()
        self.rename_child(name, f"{target.uri}/{name}")

    def rename_child(self, name: str, uri: str) -> None:
        """Move an entry to an unused path in an existing folder on the same file system."""
        if not self._files.rename(
            self._new_path(self._path, name), self._new_path(uri)
        ):
            raise OSError(f"could not move {name} to {uri}")

    def has(self, name: str) -> bool:
        """Check whether an entry exists."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetch all paths in one JVM call, since a stream adds a marker with every micro-batch.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(name for name in names if name and not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str = "") -> None:
        """Write a new file atomically."""
        target_path, temp_path = (
            self._new_path(self._path, file_name) for file_name in (name, f".{name}")
        )
        if self._files.exists(target_path):
            raise FileExistsError(target_path.toString())
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"could not write {target_path.toString()}")
