"""Tables that a job writes for itself between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.session import job_folder

#: Whether Spark removes shuffle files as soon as the query that wrote them has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared job folder, read back; see ``written_to``."""
    return written_to(df, name)[0]


def written_to(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` as a Parquet table in the shared job folder, read back, and its folder.

    This cuts the lineage: later steps see the same rows however often they
    read them, and a lost executor costs no step before this one.  So the
    shuffle files of this step are removed at once.  The folder is new for
    each call and goes when the Spark application ends.
    """
    spark = df.sparkSession
    folder, clean_up = job_folder(spark, name), spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(CLEAN_UP, clean_up)
    delete_at_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Have the file system remove ``folder`` (made by this run) when the application ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    prefix = "_"
    while any(prefix + name.lower() in taken for name in names):
        prefix += "_"
    return [prefix + name for name in names]
