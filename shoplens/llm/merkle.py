"""A Merkle manifest of a documents table: one digest for each row, source and the whole
table, and for every row a proof that its present content belongs to that table.

The levels of the tree are built bottom up and stored as runs: a run is a node's up to
three children with their digests, and a link to the run and place where the node itself
stands. A recursive query then climbs from every row to the root along these links. At
each run it notes the row's siblings and folds its digest with theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.context import scratch_path, stored
from shoplens.operators.ranking import global_row_number

# Nodes that share a parent.
FANOUT = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# A run's id holds its level above these bits. Levels of the tree over all sources follow those within sources.
_LEVEL_BITS = 50
_SOURCES_LEVEL = 64

# A climb has a row for each document and level, so Spark's limit on the rows of a recursion must not apply.
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
_CLIMB = """
WITH RECURSIVE climb (leaf, run, place, step, folded, siblings) AS (
    SELECT leaf, run, place, 0, folded, CAST(ARRAY() AS ARRAY<BINARY>) FROM {leaves}
    UNION ALL
    SELECT
        leaf, r.parent, r.parent_place, step + 1,
        unhex(sha2(array_join(transform(r.digests, (d, i) -> lower(hex(if(i = c.place, c.folded, d)))), ''), 256)),
        filter(r.digests, (d, i) -> i != c.place)
    FROM climb c JOIN {runs} r ON c.run = r.run
)
SELECT leaf, run, step, folded, siblings FROM climb
"""


def hashed(digests: Column) -> Column:
    """The digest (32 bytes) of an array of digests, joined as hexadecimal text."""
    return F.unhex(F.sha2(F.array_join(F.transform(digests, as_text), ""), 256))


def as_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(columns: dict[str, Column]) -> Column:
    """The digest of one row's values: each as its length in bytes, a colon and the value, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _run_id(level: Column | int, number: Column) -> Column:
    return F.shiftleft((F.lit(level) if isinstance(level, int) else level).cast("long"), _LEVEL_BITS) + number


def _up(size: Column) -> Column:
    return F.floor((size + FANOUT - 1) / FANOUT).cast("long")


def build_levels(nodes: DataFrame, folder: str, first_level: int) -> tuple[DataFrame, list[str]]:
    """Build trees over ``nodes`` and store their runs, level by level, in ``folder``.

    ``nodes`` has ``start`` (a number below which no other tree has runs), ``place`` in
    the tree from 0, ``size`` (nodes of the tree on this level), ``digest``, and
    ``above`` and ``above_place``, where the tree's top stands in its turn. Returns the
    top of every tree (``start``, ``digest``) and the paths of the runs.
    """
    spark = nodes.sparkSession
    paths, tops, level = [], [nodes.filter("size = 1").select("start", "digest")], first_level
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = nodes.filter("size > 1").groupBy("start", F.floor(F.col("place") / FANOUT).cast("long").alias("number")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests"),
            *[F.first(c).alias(c) for c in ("size", "above", "above_place")],
        ).withColumn("size", _up(F.col("size")))
        is_top = F.col("size") == 1
        next_run = _run_id(level + 1, F.col("start") + F.floor(F.col("number") / FANOUT).cast("long"))
        linked = runs.select(
            _run_id(level, F.col("start") + F.col("number")).alias("run"),
            F.when(is_top, F.col("above")).otherwise(next_run).alias("parent"),
            F.when(is_top, F.col("above_place")).otherwise((F.col("number") % FANOUT).cast("int")).alias("parent_place"),
            "digests", "start", F.col("number").alias("place"), "size", "above", "above_place",
        )
        paths.append(f"{folder}/level-{level}")
        linked.write.parquet(paths[-1])
        nodes = spark.read.schema(linked.schema).parquet(paths[-1]).withColumn("digest", hashed(F.col("digests")))
        tops.append(nodes.filter("size = 1").select("start", "digest"))
        largest, level = -(-largest // FANOUT), level + 1
    top = tops[0]
    for more in tops[1:]:
        top = top.unionAll(more)
    return top, paths


def climb(leaves: DataFrame, runs: DataFrame) -> DataFrame:
    """Ascend from every leaf (``leaf``, ``run``, ``place``, ``folded``) to the root.

    Returns ``leaf``, ``folded`` at the root, and ``siblings``, the digests beside the path from bottom to top.
    """
    spark = leaves.sparkSession
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        steps = stored(spark.sql(_CLIMB, leaves=leaves, runs=runs), "merkle-climb")
    finally:
        spark.conf.set(_ROW_LIMIT, before)
    return steps.groupBy("leaf").agg(
        F.max(F.when(F.col("run").isNull(), F.col("folded"))).alias("folded"),
        F.flatten(F.sort_array(F.collect_list(F.struct("step", "siblings")))["siblings"]).alias("siblings"),
    )


def verify_manifest(original: DataFrame, present_text: Column, text_col: str = "text") -> DataFrame:
    """Build the manifest of ``original`` and verify every row with its present text.

    ``present_text`` is an expression on the table's columns: what a reader now finds in
    place of ``text_col``. Leaves stand by source, then by ``doc_id``. Returns for each
    row ``doc_id``, the digests ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof_sha256`` (of its siblings) and ``folded_root`` as hexadecimal text, and
    ``verified``, whether the present text leads to the root.

    NULLs are values of their own and stand first, also as a source or an id. Rows that
    share an id are ordered by their digests, so equal rows may change places without
    effect. An empty table has no rows here. A long text is hashed where it lies.
    """
    spark = original.sparkSession
    columns = {c: F.col(text_col if c == "text" else c) for c in LEAF_COLUMNS}
    digests = original.select(
        "doc_id", "source", leaf_digest(columns).alias("leaf"), leaf_digest(columns | {"text": present_text}).alias("present")
    )
    ordered = global_row_number(digests, [("source", True), ("doc_id", True), ("leaf", True), ("present", True)], "number")
    by_source = ordered.groupBy("source").agg(F.min("number").alias("start"), F.count("*").alias("size"))
    sources = stored(global_row_number(by_source, [("source", True)], "source_number", "n_sources"), "merkle-sources")
    index, many = F.col("source_number") - 1, F.col("n_sources") > 1
    trees = sources.select(
        F.col("source").alias("_source"), "start", "size",
        F.when(many, _run_id(_SOURCES_LEVEL, F.floor(index / FANOUT).cast("long"))).alias("above"),
        F.when(many, (index % FANOUT).cast("int")).alias("above_place"),
    )
    leaves = stored(
        ordered.join(trees, F.col("source").eqNullSafe(F.col("_source"))).select(
            "doc_id", "leaf", "present", "start", "size", "above", "above_place", (F.col("number") - F.col("start")).alias("place")
        ),
        "merkle-leaves",
    )
    folder = scratch_path(spark, "merkle-runs")
    subroots, lower = build_levels(leaves.withColumnRenamed("leaf", "digest"), folder, 0)
    subroots = stored(subroots, "merkle-subroots")
    tops = subroots.join(sources, "start").select(
        F.lit(0).cast("long").alias("start"), index.alias("place"), F.col("n_sources").alias("size"), "digest",
        F.lit(None).cast("long").alias("above"), F.lit(None).cast("int").alias("above_place"),
    )
    root, upper = build_levels(tops, folder, _SOURCES_LEVEL)

    alone = F.col("size") == 1
    number = F.col("start") + F.col("place")
    starts = leaves.select(
        number.alias("leaf"),
        F.when(alone, F.col("above")).otherwise(_run_id(0, F.col("start") + F.floor(F.col("place") / FANOUT).cast("long"))).alias("run"),
        F.when(alone, F.col("above_place")).otherwise((F.col("place") % FANOUT).cast("int")).alias("place"),
        F.col("present").alias("folded"),
    )
    run_kind = "run long, parent long, parent_place int, digests array<binary>"
    runs = spark.read.schema(run_kind).parquet(*lower, *upper) if lower or upper else spark.createDataFrame([], run_kind)
    climbed = climb(starts, runs).withColumnRenamed("leaf", "number")
    proven = leaves.withColumn("number", number).join(climbed, "number").join(
        subroots.select("start", F.col("digest").alias("subroot")), "start"
    ).crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))
    return proven.select(
        "doc_id",
        *[as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
        as_text(hashed(F.col("siblings"))).alias("proof_sha256"),
        as_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
