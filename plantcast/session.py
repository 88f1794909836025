"""Session helpers: settings every job relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC wall clock, adaptive execution with skew
# handling, Arrow for pandas UDFs, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "plantcast", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All timestamp arithmetic and calendar fields are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it.  A session without the
    setting (a laptop, a unit test) must set it explicitly before running such
    a job; we never fall back to a machine-local folder silently.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, run-unique folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), *parts, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``plantcast`` importable in Python workers (pandas UDFs).

    Deployments normally pass the package with ``--py-files``; this adds a
    zip of the installed package once per application when that was not
    done, the same mechanism ``--py-files`` uses.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    try:
        out_dir = scratch_path(spark, "pyfiles")
        os.makedirs(out_dir, exist_ok=True)
    except RuntimeError:
        # no shared folder configured: a single-machine session
        out_dir = tempfile.mkdtemp(prefix="plantcast-pyfiles-")
    zpath = os.path.join(out_dir, "plantcast.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)
