"""Audits of the landing tables: redelivered pages, failed requests and late fetches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.plans.ingest import PAGE_KEY, distinct_pages
from vidlake.session import new_scratch_dir
from vidlake.sources.schemas import LANDING_KINDS
from vidlake.sources.tables import TableSet, table_path


def _landing(tables: TableSet) -> dict[str, DataFrame]:
    return {kind: getattr(tables, name) for kind, (name, _) in LANDING_KINDS.items()}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dedupe_landed_pages(landing: dict[str, DataFrame]) -> DataFrame:
    """Page keys landed two or more times, per response kind, with their number of copies."""
    return _union(
        [
            df.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2).select(
                F.lit(kind).alias("kind"), "harvest_seq", "request_id", "page_no", "copies"
            )
            for kind, df in landing.items()
        ]
    )


def write_clean_landing(tables: TableSet, out_root: str) -> dict[str, str]:
    """Write one copy of each landed page per table under ``out_root``; returns the paths written."""
    written = {}
    for _, (name, _) in LANDING_KINDS.items():
        path = table_path(out_root, name)
        distinct_pages(getattr(tables, name)).write.mode("errorifexists").parquet(path)
        written[name] = path
    return written


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def landing_error_summary(landing: dict[str, DataFrame]) -> DataFrame:
    """Failed requests per response kind, error text and UTC fetch day."""
    failed = _union(
        [
            distinct_pages(df)
            .where(F.col("error").isNotNull())
            .select(F.lit(kind).alias("kind"), "error", _utc_day(F.col("fetched_at")).alias("day"), *PAGE_KEY)
            for kind, df in landing.items()
        ]
    )
    return failed.groupBy("kind", "error", "day").agg(
        F.count_distinct(*PAGE_KEY).alias("failures"), F.count_distinct("harvest_seq").alias("harvests")
    )


def late_landed_responses(requests: DataFrame, landing: dict[str, DataFrame], late_seconds: int = 3600) -> DataFrame:
    """Landed pages fetched more than ``late_seconds`` after their harvest was requested."""
    asked = requests.select("harvest_seq", "requested_at")
    rows = _union(
        [
            distinct_pages(df).select(F.lit(kind).alias("kind"), *PAGE_KEY, "fetched_at")
            for kind, df in landing.items()
        ]
    ).join(asked, "harvest_seq")
    micros = F.unix_micros("fetched_at") - F.unix_micros("requested_at")
    return rows.where(micros > late_seconds * 1_000_000).select(
        "kind", "harvest_seq", "request_id", "page_no", F.floor(micros / 1_000_000).cast("bigint").alias("lateness_seconds")
    )


# ---- runners --------------------------------------------------------------------------------------
def run_dedupe_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Report redelivered pages and write a clean copy of each landing table to scratch storage."""
    tables = TableSet(spark, root)
    write_clean_landing(tables, new_scratch_dir(spark, "clean-landing"))
    return dedupe_landed_pages(_landing(tables))


def run_landing_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return landing_error_summary(_landing(TableSet(spark, root)))


def run_late_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return late_landed_responses(t.harvest_requests, _landing(t))


DEDUPE_LANDED_PAGES_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, harvest_seq, request_id, page_no, count(*) AS copies FROM {name} "
    f"GROUP BY harvest_seq, request_id, page_no HAVING count(*) >= 2"
    for kind, (name, _) in LANDING_KINDS.items()
)

LANDING_ERROR_SUMMARY_SQL = (
    "SELECT kind, error, day, count(DISTINCT (harvest_seq, request_id, page_no)) AS failures, "
    "count(DISTINCT harvest_seq) AS harvests FROM ("
    + " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, error, CAST(timezone('UTC', fetched_at) AS DATE) AS day, harvest_seq, request_id, page_no "
        f"FROM {name} WHERE error IS NOT NULL"
        for kind, (name, _) in LANDING_KINDS.items()
    )
    + ") GROUP BY kind, error, day"
)

LATE_LANDED_RESPONSES_SQL = (
    "SELECT kind, r.harvest_seq, request_id, page_no, "
    "CAST(floor((epoch_us(fetched_at) - epoch_us(q.requested_at)) / 1000000) AS BIGINT) AS lateness_seconds FROM ("
    + " UNION ".join(
        f"SELECT DISTINCT '{kind}' AS kind, harvest_seq, request_id, page_no, fetched_at FROM {name}"
        for kind, (name, _) in LANDING_KINDS.items()
    )
    + ") r JOIN harvest_requests q ON r.harvest_seq = q.harvest_seq "
    "WHERE epoch_us(fetched_at) - epoch_us(q.requested_at) > 3600000000"
)
