"""Tables that a job writes in the shared folder and reads again.

They cut lineage: a lost executor costs the running stage, not the whole job,
and later stages see one fixed version of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premium_recon.session import work_dir


class Scratch:
    """Parquet tables in a new folder under the session's shared checkpoint folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, work_dir(spark, name), 0

    def save(self, rows: DataFrame, narrow: bool = False) -> DataFrame:
        """Write the rows and return them as read back.

        Set `narrow` for rows of a few numbers: shuffle partitions are sized
        for texts, so one task then writes eight of them, one after the other.
        """
        if narrow:
            rows = rows.coalesce(max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 8))
        self.count += 1
        path = f"{self.folder}/{self.count}"
        rows.write.option("compression", "zstd").parquet(path)
        out = self.spark.read.schema(rows.schema).parquet(path)
        out.scratch_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that `save` wrote, once nothing reads them any more."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table.scratch_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
