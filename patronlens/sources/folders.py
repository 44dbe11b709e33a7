"""Shared storage utilities, built on the Hadoop FileSystem API to support any URI scheme."""

from __future__ import annotations

import tempfile
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return JavaClass(name, spark.sparkContext._gateway._gateway_client)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    if not matches:
        return []
    # Concatenate the paths in the JVM to keep the number of Py4J calls constant.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    path_seq = _java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(path_seq.mkString("\n").split("\n"))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, raising ``OSError`` if the target exists or the rename fails."""
    file_system, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, path)[1], target
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path, then rename it so readers never see a partial write."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{path}.{uuid.uuid4().hex}.draft"
    )
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    hadoop.FileUtil.write(file_system, temp_path, text)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, _resolve_hadoop_path(spark, path)[1], rename_options)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/patronlens-{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a shared scratch directory as Parquet and read it back.

    This truncates lineage and survives executor loss. Unlike ``checkpoint()``, the output is
    columnar and has size statistics, enabling column pruning and accurate join planning. The
    directory is created here and deleted when the application exits.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    frame.write.parquet(scratch_dir, compression=compression)
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(scratch_dir)
