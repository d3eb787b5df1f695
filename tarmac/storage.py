"""Where jobs keep models, checkpoints and intermediate topics.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so executors and restarted drivers see the same
files. A local session that names no such folder gets a fresh temporary one,
registered as the checkpoint directory; on a cluster that is an error.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from urllib.request import url2pathname

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tarmac-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            pass
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of ``name`` (not created here)."""
    return f"{shared_root(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder path that is the same for the same ``parts``: lets a later job
    find what an earlier one saved for the same inputs and settings."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/tarmac/{name}-{digest}"


def input_fingerprint(df: DataFrame) -> str:
    """Identity of a file-backed frame's input: the path, length and modification
    time of its files on any file system. Changes when the input is rewritten."""
    files = df.inputFiles()
    if not files:
        return hashlib.sha1(b"").hexdigest()
    paths = [url2pathname(f) if f.startswith("file:") else f for f in files]
    listed = df.sparkSession.read.format("binaryFile").load(paths).select("path", "length", F.unix_micros("modificationTime").alias("time"))
    count, digest = listed.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "time").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{count}:{digest}".encode()).hexdigest()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's file systems."""
    try:
        # Two copies of the path: Spark then skips its streaming-metadata probe,
        # which logs a stack-trace warning for every missing single path.
        spark.read.format("binaryFile").load([path, path])
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")
