"""Basic file operations on any file system the cluster is configured for."""

from pyspark.sql import SparkSession

# Hadoop writes a checksum sidecar for every file on a local file system. Parquet pages have their
# own checksums, and Hadoop cannot build the sidecar path for a file name containing a colon.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._hadoop = sc._jvm.org.apache.hadoop
        self._settings = sc._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path
        self._system = self._path(location).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def bytes_under(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified_at(self, pattern: str) -> dict[str, float]:
        """Map each path matching a glob pattern to its modification time in epoch seconds."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return {
            s.getPath().toString(): s.getModificationTime() / 1000 for s in statuses
        }

    def named(self, folder: str, pattern: str) -> list[str]:
        """List the paths of the files in ``folder`` whose names match a glob pattern."""
        statuses = self._system.listStatus(
            self._path(folder), self._hadoop.fs.GlobFilter(pattern)
        )
        return [s.getPath().toString() for s in statuses if s.isFile()]

    def uri(self, path: str) -> str:
        """Return the path as a URI, with illegal characters escaped."""
        return self._path(path).toUri().toString()

    def first_bytes(self, path: str, length: int) -> bytes:
        """Read a file's first ``length`` bytes, decompressing if its extension matches a codec."""
        raw_fs = (
            self._system.getRawFileSystem()
            if path.startswith("file:")
            else self._system
        )
        codec_factory = self._hadoop.io.compress.CompressionCodecFactory(self._settings)
        codec = codec_factory.getCodec(self._path(path))
        stream = raw_fs.open(self._path(path))
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    length
                )
            )
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file in full."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, or move it into ``target`` if that is a directory."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove_tree(self, path: str) -> None:
        """Recursively delete a directory. Only use this on directories the caller created."""
        self._system.delete(self._path(path), True)
