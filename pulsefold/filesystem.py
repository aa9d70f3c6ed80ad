"""File system utilities, using Hadoop's FileSystem API on the driver and PyArrow on executors."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

# File name prefix for this library's in-progress writes.
TEMP_FILE_PREFIX = ".pulsefold-unfinished-"

_WRITE_BUFFER_BYTES = 1 << 16


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as Spark reports it: absolute, with a scheme and no trailing slash."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match `pattern`, relative to `folder`."""
    root = qualify_path(spark, folder)
    escaped_root = re.sub(r"[\[\]{}*?]", r"\\\g<0>", root)
    filesystem, hadoop_path = _open(spark, f"{escaped_root}/{pattern}")
    matches = filesystem.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString()[len(root) + 1 :] for match in matches)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _open(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_path = make_temp_sibling_path(path)
    filesystem, hadoop_path = _open(spark, temp_path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    filesystem, hadoop_path = _open(spark, path)
    if not filesystem.rename(hadoop_path, _open(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def replace_directory(
    spark: SparkSession, path: str, successor: str, archive: str
) -> None:
    """Replace `path` with `successor`, moving the original to `archive`. Roll back on failure."""
    if not exists(spark, path):
        rename(spark, successor, path)
        return
    filesystem, hadoop_path = _open(spark, archive)
    filesystem.mkdirs(hadoop_path.getParent())
    rename(spark, path, archive)
    try:
        rename(spark, successor, path)
    except BaseException:
        rename(spark, archive, path)
        raise


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path for PyArrow, which expects a URI and the `s3` scheme for S3."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def make_temp_sibling_path(path: str) -> str:
    """Return a unique hidden path in the same directory as `path`."""
    return f"{posixpath.dirname(path)}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"


@contextmanager
def writing(storage: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield an output stream that atomically creates or overwrites `path` from within a task."""
    storage.create_dir(posixpath.dirname(path))
    temp_path = make_temp_sibling_path(path)
    try:
        with storage.open_output_stream(
            temp_path, buffer_size=_WRITE_BUFFER_BYTES
        ) as file:
            yield file
        storage.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            storage.delete_file(temp_path)
        raise


def validate_target_outside_source(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise `ValueError` if `target` is the `source` directory or one of its subdirectories.

    A job would otherwise overwrite its input, or read its own output on the next run.
    """
    if f"{qualify_path(spark, target)}/".startswith(f"{qualify_path(spark, source)}/"):
        raise ValueError(f"{target} must lie outside the input folder {source}")


class TemporaryDirectory:
    """A directory that is created on construction and deleted no later than Spark shutdown."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._spark = path, spark
        self._filesystem, self._location = _open(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def keep_as(self, path: str) -> bool:
        """Commit the directory by renaming it to `path`. Return False if another writer did first.

        Only one concurrent writer succeeds, provided that directory renames are atomic.
        """
        target = _open(self._spark, path)[1]
        if self._filesystem.exists(target):
            return False
        rename(self._spark, self.path, path)
        # If another writer just created the target, the rename nests this directory inside it.
        nested_path = target.suffix(f"/{self._location.getName()}")
        if lost_race := self._filesystem.exists(nested_path):
            self._location = nested_path
        return not lost_race

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)


class TemporaryCheckpoint(TemporaryDirectory):
    """Checkpoints a DataFrame and manages its directory. `rows` is the checkpointed DataFrame."""

    def __init__(self, rows: DataFrame):
        self.rows = rows.checkpoint()
        self._spark = rows.sparkSession
        self.path = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        self._filesystem, self._location = _open(rows.sparkSession, self.path)
        self._filesystem.deleteOnExit(self._location)
