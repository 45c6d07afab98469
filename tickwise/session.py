"""Session helpers: recommended settings and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are planned for. AQE re-plans joins from runtime sizes and
# splits skewed shuffle partitions; shuffle partitions should be sized so one
# partition fits an executor's memory at the target scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Streaming state (payload ids seen) lives in RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_shipped: set[str] = set()


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Equivalent to spark-submit --py-files tickwise.zip; needed only when the
    package is not installed on the workers.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package_dir = Path(__file__).resolve().parent
    staging = Path(tempfile.mkdtemp(prefix="tickwise-pyfiles-"))
    archive = staging / "tickwise.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package_dir.rglob("*.py"):
            zf.write(path, Path("tickwise") / path.relative_to(package_dir))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(app)


def package_parent() -> str:
    return str(Path(__file__).resolve().parents[1])


def prepend_pythonpath() -> None:
    """For sessions started after this call: workers inherit the package's folder on PYTHONPATH."""
    parent = package_parent()
    current = os.environ.get("PYTHONPATH", "")
    if parent not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = parent + (os.pathsep + current if current else "")


__all__ = ["RECOMMENDED_CONF", "apply_recommended_conf", "ship_package", "prepend_pythonpath"]
