"""Fields that were not declared are kept and reported."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlake.plans.drift import field_drift, land_json
from vidlake.session import new_scratch_dir


def test_new_and_retyped_fields(spark):
    schema = StructType.fromDDL("items array<struct<id: string, statistics: struct<viewCount: string>>>, nextPageToken string")
    # made-up responses: a number instead of text, a field that nobody declared, and a line cut short
    lines = [
        {"items": [{"id": "a", "statistics": {"viewCount": "12"}}], "nextPageToken": None},
        {"items": [{"id": "b", "statistics": {"viewCount": 13, "shares": 4}, "labels": ["x"]}]},
        {"items": []},
    ]
    rows = [(n, json.dumps(x)) for n, x in enumerate(lines)] + [(3, '{"items": [{"id"'), (4, None)]
    landed = land_json(spark.createDataFrame(rows, "harvest_seq long, line string"), schema)
    place = new_scratch_dir(spark, "landed")
    landed.write.parquet(place)
    stored = spark.read.parquet(place)
    views = {r.harvest_seq: r.v for r in stored.select("harvest_seq", F.col("response.items")[0]["statistics"]["viewCount"].alias("v")).where("harvest_seq < 2").collect()}
    assert views == {0: "12", 1: "13"}
    assert stored.where("raw is null").count() == 2
    found = {r.path: (r.found, r.declared) for r in field_drift(stored, schema).collect()}
    assert found == {"items[].statistics.viewCount": ("variant", "string"), "items[].statistics.shares": ("bigint", None), "items[].labels": ("array<string>", None)}
    kept = stored.select(F.try_variant_get("raw", "$.items[0].statistics.shares", "long").alias("n")).where("n is not null").collect()
    assert [r.n for r in kept] == [4]
    assert field_drift(stored.limit(0), schema).collect() == []
