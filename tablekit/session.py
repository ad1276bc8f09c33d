"""Session helpers: scoped settings and the shared scratch root."""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession


@contextlib.contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, object] | None) -> Iterator[None]:
    """Apply session settings for the duration of a block and restore them afterwards.

    Settings that were unset before are unset again, also when the block fails.
    """
    saved: dict[str, object] = {}
    try:
        for key, value in (settings or {}).items():
            saved[key] = spark.conf.get(key, None)
            spark.conf.set(key, str(value).lower() if isinstance(value, bool) else str(value))
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which driver and executors share.

    Tables made by jobs live below it, so every executor can reach them and a
    lost executor never takes data with it.  Where the setting is missing, a
    local session gets a temporary folder of its own; a cluster must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark.sparkContext
        if not context.getCheckpointDir():
            if not re.match(r"local(\[[^]]*\])?$", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="tablekit-"))
        root = context.getCheckpointDir().rsplit("/", 1)[0]
    return root.rstrip("/")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]
