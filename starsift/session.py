"""Session construction and shared storage locations.

Library code never invents machine-local paths on a cluster.  Lineage cuts and
job outputs go under the folder named by ``spark.checkpoint.dir``; only a
``local[...]`` session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "starsift",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Read from the session.  A local session without one gets a fresh scratch
    folder; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="starsift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder beside the checkpoints that later sessions find under the same name."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    root = os.path.dirname(base.rstrip("/")) if "/" in base.rstrip("/") else base
    return f"{root}/starsift-output/{name}"


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's written tables, beside the checkpoints."""
    return lasting_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    When the package is not installed on the workers, a zip of it is added to
    the context once with ``addPyFile``, the standard way to ship Python code.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import importlib.util
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    site = importlib.util.find_spec("starsift")
    installed = site is not None and "site-packages" in (site.origin or "")
    if not installed:
        fd, path = tempfile.mkstemp(prefix="starsift-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(path, "w") as zf:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(path)
    _SHIPPED.add(key)
