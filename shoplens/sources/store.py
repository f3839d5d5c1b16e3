"""Versioned tables: write a new version beside the old one, then switch the
table name to it in one catalog operation.

Readers that resolve the name before the switch keep reading the previous,
complete version; readers after it see the new one. Nothing is ever
overwritten in place, so a failed write leaves the current version intact.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.context import store_root
from shoplens.functions.dates import parse_ts
from shoplens.sources.folders import is_complete, subfolders

DATABASE = "shoplens"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, root: str | None = None, database: str = DATABASE) -> str:
    """Create a catalog database for stored tables, located under the store root.

    A catalog that lives as long as the session gets a folder of its own each time.
    """
    root = root or store_root(spark)
    location = f"{root}/_catalog/{spark.sparkContext.applicationId}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database


def _stamp(as_of) -> str:
    return parse_ts(as_of).strftime("%Y%m%dT%H%M%S")


def version_path(root: str, name: str, as_of=None) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    part = f"/as_of={_stamp(as_of)}" if as_of is not None else ""
    return f"{root}/{name}{part}/v{stamp}-{uuid.uuid4().hex[:8]}"


def dated_name(name: str, as_of) -> str:
    """The name under which a report for one date is stored."""
    return f"{name}__as_of_{_stamp(as_of)}"


def publish(spark: SparkSession, name: str, path: str, partitioned: bool = False,
            database: str = DATABASE, aliases: Sequence[str] = ()) -> str:
    """Register the version at ``path`` as its own table and point the view
    ``name``, and any ``aliases``, at it, each in one catalog step
    (``CREATE OR REPLACE VIEW``).

    Readers that resolved the previous version keep reading its files, which
    are left in place; new readers see the new version. Returns the version's table.
    """
    database = ensure_database(spark, database=database)
    version = f"{name}__{path.rstrip('/').rsplit('/', 1)[-1].replace('-', '_')}"
    version_table = f"{database}.{_quote(version)}"
    spark.sql(f"CREATE TABLE {version_table} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {version_table} RECOVER PARTITIONS")
    for view in (name, *aliases):
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{_quote(view)} AS SELECT * FROM {version_table}")
    return version_table


def write_version(
    df: DataFrame,
    name: str,
    as_of=None,
    root: str | None = None,
    sort_within: Sequence[str] = (),
    database: str = DATABASE,
) -> str:
    """Write ``df`` as a new version of table ``name`` and switch the name to it.

    With ``as_of``, the rows are stored under the :func:`dated_name` for that
    moment, and ``name`` itself follows only if no later moment is stored: a report
    computed for a past date leaves the current one in place.

    Returns the new version's table. The previous version's files stay where
    they are and remain readable by anyone who resolved the old location.
    """
    spark = df.sparkSession
    root = root or store_root(spark)
    folder = name if database == DATABASE else f"{database}/{name}"
    path = version_path(root, folder, as_of)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    if as_of is None:
        return publish(spark, name, path, database=database)
    newest = latest_version(spark, folder, root=root) == path
    return publish(spark, dated_name(name, as_of), path, database=database, aliases=[name] if newest else [])


def latest_version(spark: SparkSession, name: str, as_of=None, root: str | None = None) -> str | None:
    """The path of the last complete version on storage, for ``as_of`` or the latest moment stored."""
    folder = f"{root or store_root(spark)}/{name}"
    moments = [f"as_of={_stamp(as_of)}"] if as_of is not None else reversed(subfolders(spark, folder))
    for moment in moments:
        if not moment.startswith("as_of="):
            if is_complete(spark, f"{folder}/{moment}"):
                return f"{folder}/{moment}"
            continue
        for version in reversed(subfolders(spark, f"{folder}/{moment}")):
            if is_complete(spark, f"{folder}/{moment}/{version}"):
                return f"{folder}/{moment}/{version}"
    return None


def read_stored(spark: SparkSession, name: str, as_of=None) -> DataFrame:
    """A stored table or report, found on storage, so in any session: the version
    for ``as_of``, or that of the latest moment."""
    path = latest_version(spark, name, as_of)
    if path is None:
        raise LookupError(f"nothing is stored as {name}" + (f" for {as_of}" if as_of is not None else ""))
    return spark.read.parquet(path)


def store_report(df: DataFrame, name: str, as_of) -> DataFrame:
    """Store a report computed for ``as_of`` and return the stored rows."""
    return df.sparkSession.table(write_version(df, name, as_of=as_of))
