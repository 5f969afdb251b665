"""Where jobs keep their tables and checkpoints.

Output tables and streaming checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``; each job and input gets its own sub-folder, so a rerun over the
same input finds its earlier output (and adds nothing) while other inputs never mix. The
library version is part of the path, so a release that changes results starts new tables.
"""

from __future__ import annotations

import atexit
import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_staged: list = []


def output_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Where it is unset, a local session (one machine, as
    in tests) gets a temporary folder; a cluster must name a shared one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="thermoflow-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output and checkpoints")
    return root.rstrip("/")


def job_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder of one job over one set of inputs: ``<root>/thermoflow/<version>/<job>/<digest>``."""
    from thermoflow import __version__

    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/thermoflow/{__version__}/{job}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a parquet table in the shared checkpoint folder, and read it back.

    For results that several later steps read. The table cuts the lineage, survives the loss
    of executors and is deleted when the process ends, since lazily returned results may
    still read it until then."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/thermoflow/staged/{uuid.uuid4().hex}")
    _staged.append((path, path.getFileSystem(spark._jsc.hadoopConfiguration())))
    df.write.parquet(path.toString())
    return spark.read.schema(df.schema).parquet(path.toString())


@atexit.register
def _drop_staged() -> None:
    """Delete the tables this process staged."""
    while _staged:
        path, files = _staged.pop()
        files.delete(path, True)
