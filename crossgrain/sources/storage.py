"""Path utilities for any Hadoop-compatible file system."""

import itertools
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# File name prefix that identifies data files written by this library.
FILE_PREFIX = "part-crossgrain"

# Everything that a complete or partial write by this library can leave in a folder.
_OWN_OUTPUT_PATTERNS = [f"{FILE_PREFIX}-*", SUCCESS_MARKER, "_temporary"]


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with its scheme and no trailing slash."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` has the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, path: str) -> Iterator[str]:
    """List the names of a folder's direct children; empty if the folder does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return (status.getPath().getName() for status in children)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subfolder of ``parent``; only the subfolder is deleted on exit."""
    path = f"{parent}/staged-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def require_exists(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input is missing: {path}")
    return path


def is_own_output(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> bool:
    """Check whether ``path`` is a folder containing only output written by this library.

    The output may be partitioned by ``partition_cols``.
    """
    file_system, hadoop_path = _resolve_filesystem(spark, path)

    def count_matches(*segments: str) -> int:
        glob = _get_hadoop_class(spark, "Path")(
            "/".join([escape_glob(path), *segments])
        )
        return len(file_system.globStatus(glob))

    partition_globs = [f"{name}=*" for name in partition_cols]
    return file_system.isDirectory(hadoop_path) and all(
        count_matches(*partition_globs[:depth], "*")
        == count_matches(
            *partition_globs[:depth],
            "{" + ",".join([*_OWN_OUTPUT_PATTERNS, *partition_globs[depth:]]) + "}",
        )
        for depth in range(len(partition_globs) + 1)
    )


def require_replaceable(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything not written by this library."""
    if exists(spark, path) and not is_own_output(spark, path, partition_cols):
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )


def validate_paths(
    spark: SparkSession,
    reads: Sequence[str],
    replaces: Sequence[str] = (),
    creates: Sequence[str] = (),
    extends: Sequence[str] = (),
) -> None:
    """Validate a job's input and output paths before it starts.

    Args:
        reads: inputs, which must exist.
        replaces: outputs to overwrite, which may contain only this library's previous output.
        creates: outputs that must not exist yet.
        extends: outputs that the job appends to.

    No output may equal, contain or be nested in an input or another output. This keeps inputs
    immutable, so an interrupted job is safe to rerun.
    """
    inputs = [qualify_path(spark, require_exists(spark, path)) for path in reads]
    outputs = [qualify_path(spark, path) for path in (*replaces, *creates, *extends)]
    for index, output in enumerate(outputs):
        for other in itertools.chain(inputs, outputs[:index]):
            if f"{output}/".startswith(f"{other}/") or other.startswith(f"{output}/"):
                raise ValueError(f"output {output} overlaps {other}")
    for path in creates:
        if exists(spark, path):
            raise FileExistsError(f"output exists already: {path}")
    for path in replaces:
        require_replaceable(spark, path)
