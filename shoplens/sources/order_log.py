"""Current orders kept as a log of order versions.

A batch of the order feed is written beside what is there, as it came, so its cost
follows its own size. Readers take each order's latest version from the last
compacted base and the batches after it. Compaction is a job of its own that writes
such a base; as later versions win wherever they lie, readers see the same rows
before, during and after it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.model import column_names, schema_of
from shoplens.operators.versions import current_orders
from shoplens.sources.folders import complete_folder, subfolders

ORDER_FIELDS = column_names("order_headers")


class OrderLog:
    """The log in the shared folder ``root``, which the first batch creates.

    Nothing is changed in place. Batches and bases that a later base has replaced stay
    until the storage's own retention removes them; reads no longer touch them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _rows(self, paths: list[str]) -> DataFrame:
        schema = schema_of("order_headers")
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def append(self, batch: DataFrame, name: str) -> bool:
        """Add a batch of order versions. A name that is already there is skipped, so a batch can be repeated."""
        folder = f"{self.root}/batches/{name}"
        if complete_folder(self.spark, folder):
            return False
        batch.select(*ORDER_FIELDS).write.parquet(f"{folder}/{uuid.uuid4().hex}")
        return True

    def _base(self) -> tuple[str | None, set[str]]:
        """The rows of the last complete base, and the names of the batches in it."""
        for name in sorted(subfolders(self.spark, f"{self.root}/bases"), reverse=True):
            base = f"{self.root}/bases/{name}"
            # The list is written last, so where it is complete the rows are too.
            if complete_folder(self.spark, f"{base}/list"):
                return f"{base}/rows", {r[0] for r in self.spark.read.schema("batch string").parquet(f"{base}/list/names").collect()}
        return None, set()

    def _later(self, known: set[str]) -> dict[str, str]:
        """Names and paths of the complete batches that are not in the base."""
        names = [n for n in subfolders(self.spark, f"{self.root}/batches") if n not in known]
        found = {n: complete_folder(self.spark, f"{self.root}/batches/{n}") for n in names}
        return {n: path for n, path in found.items() if path}

    def current(self) -> DataFrame:
        """One row for each order: its version with the greatest ``loaded_at``.

        Only orders in later batches are compared with the base. While those batches
        are small, Spark broadcasts their ids, and the base isn't shuffled.
        """
        base, known = self._base()
        later = self._rows(list(self._later(known).values()))
        if base is None:
            return current_orders(later)
        rows, touched = self._rows([base]), later.select("order_id").distinct()
        changed = rows.join(touched, "order_id", "left_semi").select(*ORDER_FIELDS).unionByName(later)
        kept = rows.join(touched, "order_id", "left_anti").select(*ORDER_FIELDS)
        return kept.unionByName(current_orders(changed))

    def versions_of(self, orders: DataFrame) -> DataFrame:
        """The current version of each order whose ``order_id`` is in ``orders``."""
        base, known = self._base()
        paths = [*self._later(known).values(), *([base] if base else [])]
        return current_orders(self._rows(paths).join(orders.select("order_id").distinct(), "order_id", "left_semi"))

    def compact(self) -> None:
        """Write the current orders as the new base, sorted by order so that lookups skip files."""
        _, known = self._base()
        names = sorted(known | set(self._later(known)))
        base = f"{self.root}/bases/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.current().repartitionByRange("order_id").sortWithinPartitions("order_id").write.parquet(f"{base}/rows")
        self.spark.createDataFrame([(n,) for n in names], "batch string").coalesce(1).write.parquet(f"{base}/list/names")
