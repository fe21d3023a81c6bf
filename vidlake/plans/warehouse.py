"""Jobs on the named tables of a :class:`~vidlake.sources.warehouse.Warehouse`: set-up, loads and merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.keys import not_in_target
from vidlake.plans import migrate
from vidlake.plans.ingest import LANDED_TABLES, harvest_segments
from vidlake.session import new_scratch_dir, store_once
from vidlake.sources.schemas import WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from vidlake.sources.tables import TableSet
from vidlake.sources.warehouse import KEYS, SLICE, Warehouse, buckets_for

LOADED = "loaded_harvests"


# ---- set-up ----------------------------------------------------------------------------------------
def fill_warehouse(warehouse: Warehouse, tables: TableSet, names=tuple(WAREHOUSE_SCHEMAS)) -> dict[str, int]:
    """Add the given tables' rows that the warehouse lacks; the number added to each table."""
    return {name: warehouse.append(name, warehouse.missing(name, getattr(tables, name))) for name in names}


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """One row for each column of the four tables: type, the table's rows and the column's filled values.

    Rows are counted by the tables' plain names, values by their names with the database.
    """
    catalog, found = warehouse.spark.catalog, None
    before = catalog.currentDatabase()
    catalog.setCurrentDatabase(warehouse.database)
    try:
        plain = {name: warehouse.spark.table(name) for name in WAREHOUSE_SCHEMAS}
    finally:
        catalog.setCurrentDatabase(before)
    for name, rows in plain.items():
        stored = warehouse.read(name)
        columns = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().upper()).alias("data_type"), F.count(f.name).alias("filled"))
            for f in stored.schema
        ]
        filled = stored.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c"))
        counted = rows.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        part = filled.join(counted, "table_name").select("table_name", "column_name", "data_type", "row_count", "filled")
        found = part if found is None else found.unionByName(part)
    return found


# ---- lake -> warehouse, new documents only ------------------------------------------------------------
def new_documents(warehouse: Warehouse) -> DataFrame:
    """Lake documents that no load has taken yet.

    Their harvest numbers come from one narrow column; the documents themselves are then read only from the lake's partitions
    between the first and the last of them.
    """
    spark, lake = warehouse.spark, warehouse.spark.table(warehouse.name_of("lake_harvests"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.name_of(LOADED)} (harvest_seq BIGINT) USING parquet")
    loaded = spark.table(warehouse.name_of(LOADED))
    new = store_once(lake.select("harvest_seq", SLICE).join(loaded, "harvest_seq", "left_anti"), "new-documents")
    first, last = new.agg(F.min(SLICE), F.max(SLICE)).first()
    documents = lake.where(F.col(SLICE).between(first or 0, -1 if last is None else last))
    return documents.join(new.select("harvest_seq"), "harvest_seq", "left_semi").drop(SLICE)


def load_documents(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Add what the four tables lack of these documents, or segments of documents; one row per table with rows added."""
    loads = {
        "channels": lambda: migrate.new_channels(documents, warehouse.channels),
        "playlists": lambda: migrate.new_playlists(warehouse.channels, warehouse.playlists),
        "videos": lambda: migrate.new_videos(documents, warehouse.videos),
        "comments": lambda: migrate.new_comments(documents, warehouse.comments),
    }
    added = []
    for name, load in loads.items():
        if name == "playlists":
            migrate.check_playlist_owners(warehouse.channels, warehouse.playlists)
        added.append((name, warehouse.append(name, load())))
    return warehouse.spark.createDataFrame(added, "table_name string, rows_added long")


def migrate_new_documents(warehouse: Warehouse) -> DataFrame:
    """Load the lake's new documents into the four tables, insert-only; one row per table with rows added.

    The tables are those that one load of the whole lake would leave, if documents arrive in the order of their harvests.  A
    load that was stopped takes the same documents again and adds what was missing.
    """
    documents = new_documents(warehouse)
    added = load_documents(warehouse, documents)
    documents.select("harvest_seq").write.insertInto(warehouse.name_of(LOADED))
    return added


def migrate_landed_segments(warehouse: Warehouse, landed: TableSet) -> DataFrame:
    """Load landed responses through bounded segments; the tables are those that whole documents would give.

    No row or task ever holds all comments of a video, however many there are.
    """
    place = new_scratch_dir(warehouse.spark, "segments")
    harvest_segments(*(getattr(landed, name) for name in LANDED_TABLES)).write.parquet(place)
    return load_documents(warehouse, warehouse.spark.read.parquet(place))


# ---- harvests that should never have been stored ----------------------------------------------------------
def withdraw_harvests(warehouse: Warehouse, harvests: DataFrame, given: TableSet) -> DataFrame:
    """Take harvests out of the lake, and out of the tables what only they had brought; one row per table.

    ``given`` holds the rows that didn't come from the lake; they stay as they are.  A key that a remaining document holds too takes
    its values from the first of those.  Withdrawing the same harvests again changes nothing.
    """
    harvests = store_once(harvests.select("harvest_seq").distinct(), "withdrawn")
    lake, firsts = warehouse.read("lake_harvests"), {"channels": migrate.first_channels, "videos": migrate.first_videos, "comments": migrate.first_comments}
    bad, rest = (lake.join(harvests, "harvest_seq", how) for how in ("left_semi", "left_anti"))
    changes = {}
    for name, first in firsts.items():
        key = KEYS[name]
        touched = store_once(not_in_target(first(bad).select(key), getattr(given, name), key), f"touched-{name}")
        changes[name] = touched, store_once(first(rest).join(touched, key, "left_semi"), f"changed-{name}")
    # A playlist row belongs to its channel: it goes, stays or changes with it.
    before = warehouse.channels.join(changes["channels"][0], "channel_id", "left_semi")
    touched = before.select("playlist_id").union(changes["channels"][1].select("playlist_id")).where("playlist_id is not null").distinct()
    touched = store_once(not_in_target(touched, given.playlists, "playlist_id"), "touched-playlists")
    channels = not_in_target(warehouse.channels, changes["channels"][0], "channel_id").unionByName(changes["channels"][1])
    owners = channels.join(touched, "playlist_id", "left_semi").select("playlist_id", "channel_id").distinct()
    changes["playlists"] = touched, store_once(owners, "changed-playlists")

    found = []
    for name in WAREHOUSE_SCHEMAS:
        (touched, rows), key, columns = changes[name], KEYS[name], WAREHOUSE_SCHEMAS[name].names
        old = warehouse.read(name).join(touched, key, "left_semi").select(key, F.struct(*columns).alias("old"))
        both = old.join(rows.select(key, F.struct(*columns).alias("new")), key, "left")
        counts = both.agg(F.count_if(F.col("new").isNull()), F.count_if(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))).first()
        found.append((name, *counts))
    for name in WAREHOUSE_SCHEMAS:
        warehouse.replace(name, changes[name][0], rows=changes[name][1])
    warehouse.replace("lake_harvests", harvests)
    left = [(*row, warehouse.read(row[0]).count()) for row in found]
    return warehouse.spark.createDataFrame(left, "table_name string, rows_deleted long, rows_changed long, rows_left long")


# ---- merges ---------------------------------------------------------------------------------------------
def merge_latest(warehouse: Warehouse, name: str, latest: DataFrame) -> list[int]:
    """Give ``channels`` or ``videos`` the values of ``latest``, one row per key; the slices that were rewritten.

    Rows that are stored as they are in ``latest`` cost no rewrite.
    """
    key, columns = KEYS[name], WAREHOUSE_SCHEMAS[name].names
    stored = warehouse.read(name).select(key, F.struct(*columns).alias("_stored"))
    changed = latest.select(*columns).join(stored, key, "left").where(~F.struct(*columns).eqNullSafe(F.col("_stored")))
    changed = changed.select(*columns).checkpoint()
    return [*warehouse.replace(name, changed.select(key), rows=changed)]


# ---- runners: each works on a new database, filled with the given tables -----------------------------------
def scratch_database(spark: SparkSession, root: str, names=(), slices: int = 16) -> Warehouse:
    """A new database in the scratch folder that holds the named tables' rows."""
    tables = TableSet(spark, root)
    largest = max((getattr(tables, name).count() for name in names if name in WAREHOUSE_KEYS), default=0)
    warehouse = Warehouse(spark, f"vidlake_{uuid.uuid4().hex[:12]}", slices=slices, buckets=buckets_for(spark, largest))
    warehouse.create(new_scratch_dir(spark, "database"))
    fill_warehouse(warehouse, tables, names)
    return warehouse


def run_create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Declare the warehouse in a new database, fill it with the given tables and describe it."""
    return describe_tables(scratch_database(spark, root, tuple(WAREHOUSE_KEYS), slices=0))


def run_migrate_new_documents(spark: SparkSession, root: str) -> DataFrame:
    """Load the given lake into the given tables, both held as named tables."""
    return migrate_new_documents(scratch_database(spark, root, KEYS))


def run_migrate_landed_segments(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed responses into the given tables, by way of segments."""
    return migrate_landed_segments(scratch_database(spark, root, WAREHOUSE_KEYS), TableSet(spark, root))


def run_withdraw_harvests(spark: SparkSession, root: str) -> DataFrame:
    """Load the given lake, then withdraw each channel's first harvest."""
    warehouse, given = scratch_database(spark, root, KEYS), TableSet(spark, root)
    migrate_new_documents(warehouse)
    documents = given.lake_harvests.where("channel.Channel_Id is not null")
    return withdraw_harvests(warehouse, documents.groupBy("channel.Channel_Id").agg(F.min("harvest_seq").alias("harvest_seq")), given)


# ---- expected-result SQL (DuckDB dialect) --------------------------------------------------------------------
CREATE_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString().upper()}' AS data_type,"
    f" count(*) AS row_count, count({f.name}) AS filled FROM {table}"
    for table, schema in WAREHOUSE_SCHEMAS.items()
    for f in schema
)
