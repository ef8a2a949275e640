"""Session helpers: the shared working folder and per-run scratch locations.

Jobs that write (tables, snapshots, layouts, stream checkpoints) put their files under
the folder the cluster names in ``spark.checkpoint.dir``.  That folder is reachable from
every executor, so a job survives the loss of any machine.  Each run takes a fresh,
uniquely named sub-folder, so reruns never collide with leftovers of a stopped run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job scratch tables.

    Read from the session: first the checkpoint folder set on the context, then the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set, since a folder local
    to one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/cinelake/{label}-{uuid.uuid4().hex[:16]}"


def use_utc(spark: SparkSession) -> None:
    """Show instants in UTC, the zone all timestamps of the marts are defined in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose last write by Spark ran to its end, sorted."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders matching a glob pattern, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Only for paths returned by ``run_dir`` in this run; never for paths that came from
    arguments, settings or the data.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
