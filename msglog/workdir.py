"""Where jobs keep checkpoints and intermediate tables.

Streaming checkpoints, written tables and lineage cuts go below the shared
folder the cluster names in ``spark.checkpoint.dir``, so every executor sees
them and they survive the loss of any one machine. Each run takes a fresh
sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured.

    Read from the session configuration first, then from the context's
    checkpoint folder (set with ``SparkContext.setCheckpointDir``)."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        try:
            sc = spark.sparkContext
            conf = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        except Exception:
            conf = None
    if not conf:
        raise ValueError("no shared folder: set spark.checkpoint.dir to a location every executor can reach")
    return conf.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared folder for one run."""
    return f"{shared_dir(spark)}/msglog/{label}-{uuid.uuid4().hex}"
