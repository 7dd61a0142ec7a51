"""Session settings and the shared work folder.

Jobs that materialise tables (ingest, snapshots, metric tables, streams) write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
read from the session; the library never invents one, because a machine-local
folder is invisible to other executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library should carry. UTC keeps event dates
#: and hour buckets independent of the machine; AQE coalesces small shuffles
#: and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    # A payload that repeats a key keeps its last value instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str = "local[*]", app_name: str = "tallyline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line use and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    # Checkpointed intermediates are deleted once nothing refers to them.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the operators rely on (UTC above all)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate tables and checkpoints, the same for every job of a session.

    On a cluster it has to be configured. A session on a single machine gets a
    scratch folder the first time any job needs one.
    """
    root = checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for job output "
                "(or pass out_dir)")
        # A single-machine session has no shared folder to name; give it a scratch one.
        import tempfile
        root = tempfile.mkdtemp(prefix="tallyline-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``.

    With ``out_dir`` the caller chooses the location. Otherwise a new folder is
    taken under the shared checkpoint folder, so reruns never collide and no
    earlier output is touched.
    """
    if out_dir:
        return out_dir
    root = shared_root(spark)
    return f"{root.rstrip('/')}/tallyline/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where one intermediate feeds several branches of a plan, so each branch
    reads the stored rows instead of re-scanning and re-shuffling the inputs, and
    a lost executor recomputes from the checkpoint rather than from the sources.
    The rows are persisted while the checkpoint is written, so the inputs are
    computed once, not once for the job and again for the checkpoint files.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
