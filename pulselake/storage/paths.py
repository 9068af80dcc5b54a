"""Directory operations on any file system available through the session's Hadoop configuration."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Reader and writer options. On a mounted directory Hadoop writes a checksum sidecar for each file, which doubles
# the cost of small files and fails if the name contains a colon. Parquet has its own checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Also skip the _SUCCESS marker, for output directories that are only published to readers once complete.
DATA_FILES_ONLY_OPTIONS = NO_CHECKSUM_OPTIONS | {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class SharedFolder:
    """File system metadata operations that DataFrame readers and writers do not provide.

    Paths and patterns are relative to the directory. `location` is its fully qualified path, including
    the scheme, as Spark's file sources report it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._text_of = self._java("org.apache.commons.io.IOUtils").toString
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location = self._files.makeQualified(self._path(location)).toString()
        if self.location.startswith("file:"):
            # Without checksum sidecars, files can be replaced atomically and their names may contain colons.
            self._files = self._files.getRawFileSystem()

    def is_file(self) -> bool:
        """Return whether the location is a regular file."""
        return self._files.isFile(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._at(name))

    def make_folder(self, name: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._files.mkdirs(self._at(name))

    def names(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, sorted and without recursing."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, sorted."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def read_bytes(self, name: str = "") -> bytes:
        """Read a small file as bytes."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, name: str) -> str | None:
        """Read a small file as UTF-8 text, or return None if it does not exist."""
        if not self._files.exists(path := self._at(name)):
            return None
        with closing(self._files.open(path)) as stream:
            return self._text_of(stream, "UTF-8")

    def put_text(self, name: str, text: str) -> None:
        """Write a small file atomically via a rename, so readers see either the old or the new content."""
        target = self._at(name)
        tmp_path = self._at(f"{name}.{uuid4().hex}.draft")
        with closing(self._files.create(tmp_path, False)) as stream:
            stream.write(text.encode())
        if self.location.startswith("file:") or not self._files.exists(target):
            if not self._files.rename(tmp_path, target):
                raise OSError(f"{self.location}/{name} could not be written")
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            target.toUri(), self._files.getConf()
        )
        context.rename(tmp_path, target, options)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _at(self, name: str):
        return self._path(f"{self.location}/{name}")
