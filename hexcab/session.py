"""Where jobs keep the tables and checkpoints they write.

Everything lands under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting (tests,
a laptop) gets a fresh private folder instead; a cluster session without it
is an error, because executors would not see a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_local_roots: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        key = id(spark.sparkContext)
        if key not in _local_roots:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
            _local_roots[key] = tempfile.mkdtemp(prefix="hexcab-")
        root = _local_roots[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root.rstrip("/")


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Stable location of a job's output table for one input folder.

    Rerunning a job over the same input replaces the table in place.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tables/{tag}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


# HotSpot does not JIT-compile a method above 8000 bytecodes.  Spark's default
# limit for whole-stage generated code is far higher, so a long arithmetic
# pipeline (such as the cell index) can end up in one huge method that then
# runs in the bytecode interpreter, many times slower.  At 8000 Spark falls
# back to per-operator generated code, which the JIT does compile.
_SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"
JIT_METHOD_LIMIT = "8000"


def prefer_compiled_methods(spark: SparkSession) -> None:
    """Lower the whole-stage method limit to the JIT's, unless set by the user."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_HUGE_METHOD_LIMIT) == _SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, JIT_METHOD_LIMIT)
