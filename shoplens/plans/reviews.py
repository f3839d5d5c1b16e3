"""Loading batches of product reviews that another system has exported."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import ts_lit
from shoplens.model import DEFAULT_AS_OF, schema_of
from shoplens.plans.common import dimension
from shoplens.sources.catalog import conform_table
from shoplens.sources.folders import complete_folder, subfolders
from shoplens.sources.tables import Tables

LONGEST_TEXT = 2000
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _known(keys: DataFrame, column: str, name: str) -> DataFrame:
    return keys.select(F.col(column).alias(f"_{name}")).distinct()


def checked_reviews(batch: DataFrame, reviews: DataFrame, t: Tables) -> DataFrame:
    """The batch with ``reasons``, an array that says why a row can't be loaded, empty if it can.

    ``Rating``, ``ReviewDate`` and ``IsVerifiedPurchase`` lose outer spaces and are NULL
    where nothing is left.
    """
    texts = {c: F.nullif(F.trim(c), F.lit("")) for c in ("Rating", "ReviewDate", "IsVerifiedPurchase")}
    rows = batch.withColumns(texts)
    for column, known, name in (
        ("ProductID", _known(dimension(t, "products", ("product_id",)), "product_id", "product"), "product"),
        ("CustomerID", _known(t["customers"], "customer_id", "customer"), "customer"),
        ("ReviewID", _known(reviews, "review_id", "review"), "review"),
    ):
        rows = rows.join(known, F.col(column) == F.col(f"_{name}"), "left")

    def bad(condition: Column, reason: str) -> Column:
        return F.when(F.coalesce(condition, F.lit(False)), F.lit(reason))

    when = F.col("ReviewDate")
    reasons = F.array_compact(F.array(
        bad(~F.col("Rating").rlike(r"\A[1-5]\z"), "rating is not 1 to 5"),
        bad(~when.rlike(_TIME) | when.try_cast("timestamp_ntz").isNull() & when.isNotNull(), "date is not a time"),
        bad(~F.col("IsVerifiedPurchase").isin("0", "1"), "flag is not 0 or 1"),
        bad(F.length("ReviewText") > LONGEST_TEXT, "text is too long"),
        bad(F.col("_product").isNull(), "unknown product"),
        bad(F.col("_customer").isNull(), "unknown customer"),
        bad(F.col("_review").isNotNull(), "already loaded"),
    ))
    first = F.row_number().over(Window.partitionBy("ReviewID", F.size("_reasons") == 0).orderBy("ImportLine"))
    return (
        rows.withColumn("_reasons", reasons).withColumn("_place", first)
        .withColumn("reasons", F.when((F.size("_reasons") == 0) & (F.col("_place") > 1), F.array(F.lit("repeated in the batch")))
                    .otherwise(F.col("_reasons")))
        .select(*batch.columns, "reasons")
    )


class ReviewTable:
    """The declared review table: given reviews, and the batches loaded into the shared folder ``root`` since."""

    def __init__(self, t: Tables, root: str):
        self.t, self.spark, self.root = t, t.spark, root

    def rows(self) -> DataFrame:
        names = subfolders(self.spark, f"{self.root}/loaded")
        paths = [p for p in (complete_folder(self.spark, f"{self.root}/loaded/{n}") for n in names) if p]
        given = self.t["product_reviews"]
        if not paths:
            return given
        return given.unionByName(self.spark.read.schema(schema_of("product_reviews")).parquet(*paths))

    def load(self, batch: DataFrame, name: str, as_of=DEFAULT_AS_OF) -> None:
        """Append the good rows of a batch, and keep the others with their reasons in ``rejected``.

        Of good rows with one review id, the first line is loaded. A missing date becomes
        ``as_of`` and a missing flag false. A batch that is already there changes nothing.
        """
        target = f"{self.root}/loaded/{name}"
        if complete_folder(self.spark, target):
            return
        attempt = uuid.uuid4().hex
        checked = f"{self.root}/checked/{name}/{attempt}"
        checked_reviews(batch, self.rows(), self.t).write.parquet(checked)
        found = self.spark.read.parquet(checked)
        found.filter(F.size("reasons") > 0).write.parquet(f"{self.root}/rejected/{name}/{attempt}")
        good = conform_table(found.filter(F.size("reasons") == 0), "product_reviews").fillna({"is_verified_purchase": False})
        # Written last: where these rows are complete, the load is.
        good.withColumn("review_date", F.coalesce("review_date", ts_lit(as_of))).write.parquet(f"{target}/{attempt}")

    def rejected(self, name: str) -> DataFrame:
        return self.spark.read.parquet(complete_folder(self.spark, f"{self.root}/rejected/{name}"))
