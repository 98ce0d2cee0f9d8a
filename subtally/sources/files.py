"""Helpers for small metadata files and file listings on any file system accessible to Spark."""

import re
import time
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, regexp_replace, unix_millis


class SharedPath:
    """A path on the cluster's shared storage, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and authority."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with :meth:`create_bytes`."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Raises if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}.draft")
        stream = self._fs.create(temp_path._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder. Raises if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def touch(self) -> None:
        """Set this file's modification time to the current time."""
        self._fs.setTimes(self._path, time.time_ns() // 1_000_000, -1)

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create a folder at {self}")

    def create_temporary_folder(self, name: str) -> "SharedPath":
        """Create a new subfolder that is deleted when the application exits. The parent is left in place."""
        folder = self / name
        if folder.exists():
            raise FileExistsError(str(folder))
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder


def input_files(df: DataFrame) -> DataFrame | None:
    """Return each input ``file`` of ``df`` with a ``stamp`` fingerprint that changes when the file is rewritten.

    Returns None if ``df`` is not read directly from files. The files are listed, not opened.
    """
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in df.inputFiles()
    ]
    if not paths:
        return None
    fingerprint = concat_ws(" ", "length", unix_millis("modificationTime"))
    return df.sparkSession.read.load(paths, "binaryFile").select(
        source_file_column().alias("file"), fingerprint.alias("stamp")
    )


def source_file_column() -> Column:
    """Return each row's source file path, in the same format as the ``file`` column of :func:`input_files`."""
    return regexp_replace("_metadata.file_path", ":///", ":/")
