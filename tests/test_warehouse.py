"""Named tables: declared once, joined without moving stored rows, changed slice by slice."""

from __future__ import annotations

import uuid

import pytest
from conftest import  spark_rows

from vidlake.plans import migrate, warehouse
from vidlake.sources.schemas import WAREHOUSE_SCHEMAS
from vidlake.sources.store import DuplicateKeyError
from vidlake.sources.tables import TableSet


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def _files(wh, name):
    return set(wh.spark.table(wh.name_of(name)).inputFiles())


def test_loads_that_repeat_a_key_are_refused(spark):
    wh = warehouse.scratch_database(spark, "")
    row = lambda *ids: spark.createDataFrame([(i, f"C{n}") for n, i in enumerate(ids)], WAREHOUSE_SCHEMAS["playlists"])
    assert wh.append("playlists", row("a", "A", None, None)) == 4
    for bad in (row("b", "b"), row("c", "a")):
        with pytest.raises(DuplicateKeyError):
            wh.append("playlists", bad)
    assert wh.playlists.count() == 4
    assert wh.append("playlists", wh.missing("playlists", row("a", "A", None, "new"))) == 1
    with pytest.raises(DuplicateKeyError):
        wh.replace("playlists", row("a").select("playlist_id"), rows=row("z", "z"))
    assert wh.playlists.where("playlist_id = 'a'").count() == 1


def test_a_load_leaves_stored_rows_where_they_are(spark, sf_small):
    """Only the incoming side of the anti-join has an exchange."""
    wh = warehouse.scratch_database(spark, sf_small, ["comments"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = migrate.new_comments(TableSet(spark, sf_small).lake_harvests, wh.comments)
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = plan.index("LeftAnti")
    stored = plan[plan.rindex("\n", 0, plan.index(f"{wh.database}.comments")) :]
    between = plan[join : plan.index(f"{wh.database}.comments")]
    assert "Bucketed: true" in stored
    assert "Exchange" not in between[between.rindex("+- Sort") :] and "LeftAnti" in plan
