"""Spark session defaults for the library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of iterative jobs are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tijara",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it.  It must be
    set by whoever runs the session; this library never invents a local path.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return value.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Grouped pandas fits and per-partition decoders run functions of this
    package on executors.  When the package is not installed there, it is
    zipped once per application and added with ``addPyFile``, which Spark
    distributes to every executor.
    """
    import os
    import tempfile
    import zipfile

    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = spark.conf.get("spark.app.id", "connect")
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tijara-")
    archive = os.path.join(folder, "tijara.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) take code as artifacts.
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(app)


def materialize(df):
    """Reliable checkpoint of ``df`` (to the shared checkpoint folder), with fresh column ids.

    Checkpointing cuts the lineage of iterative jobs.  Renaming every column
    to itself gives the result new attribute ids, so it can be joined with
    other frames derived from the same source without ambiguous references.
    """
    done = df.checkpoint(eager=True)
    return done.select(*[done[c].alias(c) for c in done.columns])
