"""Load shop tables from a folder of Parquet files under declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shoplens.model import SHOP_SCHEMAS, schema_of


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred."""
    if name in SHOP_SCHEMAS:
        return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazily loaded DataFrames of one data folder, by table name.

    ``t.orders`` style access is avoided on purpose: tables are looked up by
    their stored names, ``t["order_headers"]``, or ``t.get(name)``.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._small: dict[str, bool] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)

    def names(self) -> Iterable[str]:
        return self._frames.keys()

    def is_small(self, name: str, max_rows: int) -> bool:
        """Whether table ``name`` provably holds at most ``max_rows`` rows (a
        bounded count, run once per table and bundle)."""
        if name not in self._small:
            self._small[name] = self[name].limit(max_rows + 1).count() <= max_rows
        return self._small[name]

    def has(self, name: str) -> bool:
        """Whether a frame was supplied for ``name`` (tables on disk are not probed)."""
        return name in self._frames


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Tables of ``data_dir``, each read on first use."""
    return Tables(spark, data_dir)
