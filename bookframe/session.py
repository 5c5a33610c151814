"""Session helpers shared by jobs: settings the operators rely on, and the
shared folder used for intermediate and output tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Session settings the operators rely on.  UTC makes day and hour buckets and
# ISO-8601 output independent of the machine; duplicate JSON keys keep their
# last value, as a streaming JSON decoder does.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to a session, make the package
    importable on executors, and return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED_KEY = "spark.bookframe.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Zip this package once per session into the shared folder and add it to
    the executors' Python path, so pandas kernels unpickle on any worker.

    When the shared folder is not a mounted path (for example an object
    store), the package is expected on the executors already, installed or
    passed with ``--py-files``, and nothing is shipped."""
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import zipfile

    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        spark.conf.set(_SHIPPED_KEY, "preinstalled")
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = run_dir(spark, "package").removeprefix("file:")
    os.makedirs(target, exist_ok=True)
    zpath = os.path.join(target, "bookframe.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("bookframe", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(zpath)
    spark.conf.set(_SHIPPED_KEY, zpath)


def build_session(app_name: str = "bookframe", master: str | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and the required settings."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below it, never to a
    machine-local folder.  Raises when the session names no such folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "bookframe", job, uuid.uuid4().hex)


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared folder and
    return a DataFrame reading it.

    This cuts the lineage (a lost executor does not recompute the upstream
    plan), lets several consumers reuse the result, and, unlike an RDD
    checkpoint, computes the input a single time and keeps column pruning and
    filter pushdown for the readers.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
