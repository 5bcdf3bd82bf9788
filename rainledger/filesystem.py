"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def children(self) -> list["Folder"]:
        return [Folder(self._spark, path) for path in self.glob("*")]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        statuses = self._store.globStatus(self.child(pattern)._location) or []
        return sorted(status.getPath().toString() for status in statuses)

    def exists(self) -> bool:
        return self._store.exists(self._location)

    def url(self) -> str:
        return self._store.makeQualified(self._location).toString().rstrip("/")

    def base_url_path(self) -> str:
        """Return the URL path of this folder, or of the nearest parent folder of a file or glob."""
        qualified_path = self._store.makeQualified(self._location)
        while not self._store.isDirectory(qualified_path):
            qualified_path = qualified_path.getParent()
        return qualified_path.toUri().getRawPath().rstrip("/")

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the folder."""
        self._store.create(self.child(marker)._location, True).close()

    def is_marked(self, marker: str) -> bool:
        return self.child(marker).exists()


class ManagedFolder(Folder):
    """A folder created and owned by this object. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._store.mkdirs(self._location)

    def unmark(self, marker: str) -> None:
        self._store.delete(self.child(marker)._location, False)

    def remove(self) -> None:
        self._store.delete(self._location, True)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise if the input is missing, for cases where Spark would read it as empty."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"input does not exist: {path}")


def require_new_folder(spark: SparkSession, output_path: str) -> None:
    """Fail fast if the output folder already exists."""
    if Folder(spark, output_path).exists():
        raise FileExistsError(f"output folder exists already: {output_path}")


def require_input_outside_output(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if overwriting the output folder would delete the job's input."""
    if f"{Folder(spark, input_path).url()}/".startswith(
        f"{Folder(spark, output_path).url()}/"
    ):
        raise FileExistsError(f"output folder holds the input: {output_path}")
