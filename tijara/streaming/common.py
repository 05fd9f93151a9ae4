"""Shared settings of the streaming jobs."""

from __future__ import annotations

import zlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tijara.session import checkpoint_root


# Bumped whenever a stream's output changes shape or meaning, so a new version
# never resumes from the state or output of an older one.
STATE_VERSION = 1


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """A folder for one stream's checkpoint, keyed by job name, version and source path.

    The same job over another source gets another folder, so progress of one
    source never mixes with another's.
    """
    tag = f"{zlib.crc32(source.encode('utf-8')):08x}"
    return f"{checkpoint_root(spark)}/streams/{name}-v{STATE_VERSION}-{tag}"


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
