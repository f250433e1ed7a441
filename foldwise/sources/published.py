"""Atomic, versioned publishing of results that never deletes user files.

Each result is written to a new version directory under its root and committed with a marker file.
Once committed, it supersedes the previous version for all readers. If a job fails partway through,
the previous version remains current, so readers never see a partially written table.

For external tools, the ``_CURRENT`` text file in the root names the latest version directory.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from foldwise.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
CURRENT_POINTER = "_CURRENT"


def list_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Return committed directories by ascending version number, keeping one per number."""
    versions = {}
    for marker in files.glob_paths(spark, f"{root}/v*/{PUBLISHED_MARKER}"):
        if match := re.fullmatch(rf"(.*/v(\d+)-\w+)/{PUBLISHED_MARKER}", marker):
            versions.setdefault(int(match[2]), match[1])
    return dict(sorted(versions.items()))


def latest(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {root}")
    return versions[max(versions)]


def read_current_version(spark: SparkSession, root: str) -> dict[int, str]:
    """Return the version that ``_CURRENT`` points to, which may be one version behind.

    Falls back to listing all versions only if the pointer is missing or unreadable.
    """
    if files.any_matches(spark, f"{root}/{CURRENT_POINTER}"):
        with suppress(
            Py4JJavaError
        ):  # A writer may be updating the pointer concurrently.
            version_name = files.read_bytes(spark, f"{root}/{CURRENT_POINTER}").decode()
            if match := re.fullmatch(r"v(\d+)-\w{8}", version_name):
                return {int(match[1]): f"{root}/{version_name}"}
    return dict(list(list_versions(spark, root).items())[-1:])


@contextmanager
def publishing(
    spark: SparkSession, root: str, number: int | None = None
) -> Iterator[str]:
    """Yield the path of a new version directory and commit it if the block exits without error."""
    if number is None:
        number = max(list_versions(spark, root), default=0) + 1
    version_name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    yield f"{root}/{version_name}"
    files.write_bytes(spark, f"{root}/{version_name}/{PUBLISHED_MARKER}", b"")
    files.write_bytes(
        spark, f"{root}/{CURRENT_POINTER}", version_name.encode(), update=True
    )
