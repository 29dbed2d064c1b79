"""SequenceFile hand-off of packed records.

The risk job reads the summary job's records from a Hadoop SequenceFile of
``Text`` keys and ``IntWritable`` values. Spark has no DataFrame source or
sink for SequenceFiles, so these two functions are the library's only RDD
code; everything else passes DataFrames or Parquet.

Layout: the pairs live in ``<folder>/pairs/part-*``. The folder itself is
created or replaced by Spark's DataFrame writer in the requested mode, so an
``overwrite`` run replaces the previous output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAIRS = "pairs"


def sequencefile_sink(records: DataFrame, folder: str, mode: str = "errorifexists") -> str:
    """Write ``(key string, value int)`` rows as a SequenceFile; returns the
    glob of the written part files."""
    spark = records.sparkSession
    # The writer applies ``mode`` to the folder (replace, fail if present, ...).
    spark.createDataFrame([], "marker string").write.mode(mode).text(folder)
    pairs = records.select("key", "value").rdd.map(lambda r: (r[0], int(r[1])))
    # Declaring the Writable classes spares Spark a sampling job to infer them.
    pairs.saveAsNewAPIHadoopFile(
        f"{folder.rstrip('/')}/{PAIRS}",
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text", valueClass="org.apache.hadoop.io.IntWritable")
    return sequencefile_glob(folder)


def sequencefile_glob(folder: str) -> str:
    return f"{folder.rstrip('/')}/{PAIRS}/part-*"


def sequencefile_scan(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read key/value SequenceFile parts matching ``path_glob``."""
    pairs = spark.sparkContext.sequenceFile(path_glob, "org.apache.hadoop.io.Text",
                                            "org.apache.hadoop.io.IntWritable")
    # Text and IntWritable already fix the types, so rows skip per-row checks.
    return spark.createDataFrame(pairs, "key string, value int", verifySchema=False)
