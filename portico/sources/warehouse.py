"""A folder of Parquet result tables whose versions replace each other safely.

Every version of a table is written to a folder of its own. Only when it is complete, and its
key checked, is it published, by creating one small marker file; the latest marker names the
current version. A write that fails at any step leaves the old version current and readable,
and jobs that still read an old version keep their files. Old versions are not deleted here.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


#: Ends the name of a published version's marker file.
MARKER = ".current"


class KeyViolation(ValueError):
    """Raised when a table would be written with a repeated or null key."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _current(self, name: str) -> str | None:
        """The folder of the latest published version."""
        fs, p = self._fs(self.path(name))
        if not fs.exists(p):
            return None
        names = [f.getPath().getName() for f in fs.listStatus(p)]
        marked = [n.removesuffix(MARKER) for n in names if n.endswith(MARKER)]
        return f"{self.path(name)}/{max(marked)}" if marked else None

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def has_folder(self, name: str) -> bool:
        """Whether a table folder exists that a stream writes to directly."""
        fs, p = self._fs(self.path(name))
        return bool(fs.exists(p))

    def read(self, name: str) -> DataFrame:
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(current)

    def _remove_own(self, path: str) -> None:
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def replace(
        self,
        df: DataFrame,
        name: str,
        *,
        key: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Publish `df` as the new version of table `name` and return the stored table.

        With `key`, the written rows are checked before they are published, so a
        KeyViolation leaves the old version in place.
        """
        last = self._current(name)
        number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
        version = f"{self.path(name)}/{number:08d}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(version)
            if key:
                check_unique_key(self.spark.read.parquet(version), key, name)
            self._publish(version)
        except BaseException:
            self._remove_own(version)
            raise
        return self.spark.read.parquet(version)

    def _publish(self, version: str) -> None:
        fs, marker = self._fs(version + MARKER)
        if not fs.createNewFile(marker):
            raise FileExistsError(version)

    def stage(self, df: DataFrame, name: str) -> tuple[str, DataFrame]:
        """Write a staging table owned by this run; returns its path and contents."""
        path = f"{self.path(name)}.__stage_{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.parquet(path)

    def drop_stage(self, path: str) -> None:
        self._remove_own(path)


def check_unique_key(df: DataFrame, key: Sequence[str], name: str = "table") -> None:
    """Raise KeyViolation when a key value is null or held by more than one row."""
    from pyspark.sql import functions as F

    null_any = F.lit(False)
    for k in key:
        null_any = null_any | F.col(k).isNull()
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    bad = grouped.agg(
        F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1).otherwise(0)).alias("surplus"),
        F.count_if(null_any).alias("null_keys"),
    ).first()
    surplus = int(bad["surplus"] or 0)
    nulls = int(bad["null_keys"] or 0)
    if surplus or nulls:
        raise KeyViolation(
            f"{name}: key {list(key)} has {surplus} repeated rows and {nulls} null values"
        )
