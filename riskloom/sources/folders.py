"""Directory and small-file utilities for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from riskloom.session import get_shared_root


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self.has("")

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        (fs, source_path), (_, target_path) = self._locate(""), target._locate("")
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["Folder"]:
        """Yield a unique temporary subfolder that is deleted on exit."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            fs, path = folder._locate("")
            fs.delete(path, True)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._locate(name)
        if not fs.exists(path):
            raise FileNotFoundError((self / name).path)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Write a small file via a temporary file and a rename, so readers never see a partial write."""
        fs, temp_path = self._locate(f".{name}.{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        rename_options = self.spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(
            fs.makeQualified(temp_path),
            fs.makeQualified(self._locate(name)[1]),
            rename_options,
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_text(name))

    def write_json(self, name: str, document: Any) -> None:
        """Write a report, contract or model as JSON, serializing dates as ISO 8601 strings."""
        self.write_text(
            name,
            json.dumps(document, indent=2, default=lambda date: date.isoformat())
            + "\n",
        )

    def pin(self, **settings: Any) -> None:
        """Save a resumable job's settings on the first run, and raise ``ValueError`` if they differ on resume."""
        name = "started_with.json"
        if not self.has(name):
            self.write_json(name, settings)
        elif (saved_settings := self.read_json(name)) != json.loads(
            json.dumps(settings)
        ):
            raise ValueError(
                f"{self.path} holds work that was started with {saved_settings}; choose a new output folder"
            )

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path((self / name).path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return ``output_dir`` if given, otherwise a unique folder for this run under the shared root."""
    if output_dir is not None:
        return Folder(spark, str(output_dir))
    return Folder(spark, get_shared_root(spark)) / f"{job_name}-{uuid.uuid4().hex[:12]}"


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[Folder]:
    """Return a context manager for a temporary folder under the shared root that is deleted on exit."""
    return Folder(spark, get_shared_root(spark)).scratch(prefix)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by ``DataFrame.inputFiles()``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


def read_document(spark: SparkSession, path: str) -> Any:
    """Read and parse the JSON file at ``path``."""
    parent, separator, name = str(path).rpartition("/")
    return Folder(spark, parent if separator else ".").read_json(name)


def utc_now_iso() -> str:
    """Return the current UTC time as an ISO 8601 string, for report timestamps."""
    return datetime.now(UTC).isoformat(timespec="seconds")
