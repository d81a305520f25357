"""Publish outputs atomically by writing each version to its own numbered folder.

The current publication is the highest version that contains `SUCCESS_MARKER`. Older and
incomplete versions are left for a retention policy to expire.
"""

import re

from pyspark.sql import SparkSession

from rosterlake.storage.folders import Folder

# The same marker that Spark's writers use for a completed output folder.
SUCCESS_MARKER = "_SUCCESS"


class NotPublishedError(FileNotFoundError):
    """Raised when there is no completed publication, or it has no files."""


def create_next_publication(spark: SparkSession, uri: str) -> Folder:
    """Create an empty version folder under `uri`, which becomes current once `SUCCESS_MARKER` is written."""
    next_version = (
        max(
            (int(name.removeprefix("v")) for name in _list_versions(spark, uri)),
            default=0,
        )
        + 1
    )
    folder = Folder(spark, f"{uri}/v{next_version:010d}")
    folder.create()
    return folder


def get_current_publication(spark: SparkSession, uri: str) -> Folder:
    """Return the latest completed version under `uri`, or `uri` itself if it contains `SUCCESS_MARKER`."""
    for candidate in (
        uri,
        *(f"{uri}/{name}" for name in reversed(_list_versions(spark, uri))),
    ):
        if (folder := Folder(spark, candidate)).has(SUCCESS_MARKER):
            return folder
    raise NotPublishedError(f"{uri} is absent, empty or unfinished")


def _list_versions(spark: SparkSession, uri: str) -> list[str]:
    folder = Folder(spark, uri)
    return (
        []
        if folder.has(SUCCESS_MARKER)
        else [name for name in folder.names() if re.fullmatch("v[0-9]{10}", name)]
    )
