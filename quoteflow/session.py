"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or published outputs
put them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage on a cluster; only a local-mode session without
the setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_SHIPPED_KEY = "quoteflow.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Pandas functions run on executors and refer to this package's modules.
    The package is zipped into the shared checkpoint folder and added with
    ``addPyFile``, which distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    from quoteflow.sources.fs import write_bytes

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    data = buffer.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    target = os.path.join(checkpoint_root(spark), "quoteflow", "_pyfiles", digest, "quoteflow.zip")
    write_bytes(spark, target, data)
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, target)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the library's results depend on.

    Epoch conversions assume the session zone is UTC, of a JSON object's
    repeated members the last counts, and pandas functions need the package on
    the executors.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)
    return spark


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) rather than in executor memory, unless the application
    chose a provider.  A query keeps the provider recorded in its checkpoint
    when it restarts."""
    if spark.sparkContext.getConf().contains(STATE_STORE_KEY):
        return
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        root = tempfile.mkdtemp(prefix="quoteflow-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "quoteflow", f"{name}-{uuid.uuid4().hex[:12]}")
