"""Keep intermediate results that one job reads several times.

A job that derives several outputs from one expensive intermediate (the
parsed records of an inbox feed raw sales, raw stores and the outcomes)
persists it once and releases it when the job ends. Persisted blocks lost
with an executor are recomputed from lineage, so this is safe under
executor loss; it is an optimisation, never a correctness requirement.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


class Materializer:
    """Persist frames on request and unpersist all of them on release."""

    def __init__(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.level = level
        self.frames: list[DataFrame] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        kept = df.persist(self.level)
        self.frames.append(kept)
        return kept

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames.clear()

    def __enter__(self) -> "Materializer":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def keep_as_is(df: DataFrame) -> DataFrame:
    """The default for pure plans: no persistence, one lazy plan."""
    return df


class CheckpointTables:
    """Cut lineage by writing intermediates to the shared checkpoint folder.

    Each call writes its frame once as Parquet under a fresh folder below
    `spark.checkpoint.dir` and returns a frame reading it back, so every
    later consumer scans the written rows instead of recomputing (and
    re-reading the inputs of) the whole plan behind them. The written
    tables survive executor loss, unlike cached blocks. In a `with` block the
    folder is removed at the end; otherwise it stays for frames still to be read.
    """

    def __init__(self, spark: SparkSession, purpose: str = "staged"):
        from salesflow.session import work_folder

        self.spark = spark
        self.root = work_folder(spark, purpose)
        self.count = 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/part-{self.count}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def release(self) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def __enter__(self) -> "CheckpointTables":
        return self

    def __exit__(self, *exc) -> None:
        self.release()
