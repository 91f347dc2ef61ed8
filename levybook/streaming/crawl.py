"""Streaming views of a running crawl, built from the Parquet files of its fetch log.

Rows can arrive arbitrarily late, so state is never evicted. All state is stored in partitioned tables, and each batch
touches only the ID ranges, days and books it contains, so its cost doesn't grow with the size of the log.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levybook.functions.numbers import (
    exceeds_tolerance,
    is_zero_amount,
    percent_difference,
)
from levybook.operators.skew import salted_join
from levybook.plans.charges import load_net_taxes
from levybook.plans.pages import parse_fetch_outcomes
from levybook.plans.validation import TOLERANCE_PERCENT, get_expected_taxes
from levybook.runtime import cached, create_scratch_folder
from levybook.sources.batches import PartitionedTable
from levybook.sources.files import store_parquet
from levybook.sources.tables import SCHEMAS, read_table
from levybook.streaming.jobs import (
    BOOK_BUCKETS,
    StreamJob,
    book_partition_sql,
    inbox_reader,
    replay_as_stream,
)

SESSION_GAP = "10 minutes"
# Fetch IDs are partitioned in ranges of 2**20. Ranges wrap around so that sparse IDs don't each get a partition.
ID_RANGE_BITS, ID_RANGES = 20, 10_000

FETCH_COLUMNS = ["fetch_id", "parcel_no", "fetched_at", "amount"]
FAILURE_SCHEMA = "fetch_id bigint, parcel_no string, fetched_at timestamp_ntz"
STATE_SCHEMA = (
    "parcel_no string, fetch_count bigint, "
    "good struct<fetched_at: timestamp_ntz, fetch_id: bigint, amount: string>, failures_since bigint"
)
ALERT_SCHEMA = f"{FAILURE_SCHEMA}, amount string, treasurer_tax decimal(18,4), diff_percentage double"
SESSION_SCHEMA = "parcel_no string, first_at timestamp_ntz, last_at timestamp_ntz, fetch_count bigint, failed_count bigint"


def follow_fetch_state(
    spark: SparkSession, inbox: str, output: str, buckets: int = BOOK_BUCKETS
) -> StreamJob:
    """Maintain a retry queue with each parcel's last successfully fetched amount and the failure count since then.

    A late-arriving success can fall between those failures, so each is stored as a row until a success supersedes it.
    """
    state = PartitionedTable(
        spark, f"{output}/parcels", STATE_SCHEMA, book_partition_sql(buckets)
    )
    failures = PartitionedTable(
        spark, f"{output}/failures", FAILURE_SCHEMA, book_partition_sql(buckets)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = state.touched_by(batch)
        success_expr = (
            "if(amount IS NULL, NULL, struct(fetched_at, fetch_id, amount)) AS good"
        )
        previous_state = state.read(partitions, before=batch_id).drop("failures_since")
        parcels = previous_state.union(
            batch.selectExpr("parcel_no", "1", success_expr)
        ).groupBy("parcel_no")
        with cached(
            parcels.agg(
                F.sum("fetch_count").alias("fetch_count"), F.max("good").alias("good")
            )
        ) as parcels:
            failed = failures.read(partitions, before=batch_id).union(
                batch.filter("amount IS NULL").drop("amount")
            )
            unresolved = salted_join(
                failed, parcels.select("parcel_no", "good"), "parcel_no"
            )
            unresolved = unresolved.filter(
                "good IS NULL OR (fetched_at, fetch_id) > (good.fetched_at, good.fetch_id)"
            )
            counts = (
                failures.replace(partitions, unresolved.drop("good"), batch_id)
                .groupBy("parcel_no")
                .count()
            )
            updated_state = parcels.join(
                counts.toDF("parcel_no", "failures_since"), "parcel_no", "left"
            )
            state.replace(
                partitions, updated_state.fillna({"failures_since": 0}), batch_id
            )

    def read_result() -> DataFrame:
        return state.read().selectExpr(
            "parcel_no",
            "fetch_count",
            "good.amount",
            "good.fetched_at AS good_at",
            "failures_since",
            "failures_since > 0 AS needs_retry",
        )

    fetches = (
        _read_fetch_stream(spark, inbox)
        .filter("parcel_no IS NOT NULL")
        .select(FETCH_COLUMNS)
    )
    return _deduplicate_fetches(StreamJob(fetches, process_batch, read_result, output))


def follow_health(spark: SparkSession, inbox: str, output: str) -> StreamJob:
    """Maintain hourly fetch counts by crawl round and outcome. Late rows update their event-time hour."""
    outcomes = {
        "ok_count": "amount IS NOT NULL",
        "no_answer_count": "http_status IS NULL",
        "http_error_count": "http_status != 200",
        "no_amount_count": "true",
    }
    schema = ", ".join(
        [
            "crawl_round int, hour_start timestamp_ntz",
            *(f"{name} bigint" for name in outcomes),
        ]
    )
    hourly = PartitionedTable(
        spark, f"{output}/hours", schema, f"{_epoch_day_sql('hour_start')} DIV 7"
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("crawl_round", "hour_start").agg(
            *(F.sum(name).alias(name) for name in outcomes)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in outcomes.items()
        )
        indicators = (
            F.expr(f"bigint(CASE {when_clauses} END = '{name}') AS {name}")
            for name in outcomes
        )
        hour_start = F.window("fetched_at", "1 hour").start.alias("hour_start")
        hourly.merge(
            batch.select("crawl_round", hour_start, *indicators), batch_id, sum_counts
        )

    def read_result() -> DataFrame:
        total = f"{' + '.join(outcomes)} AS fetch_count"
        failure_rate = "(fetch_count - ok_count) / fetch_count"
        return hourly.read().selectExpr(
            "crawl_round",
            "hour_start",
            total,
            *outcomes,
            f"{failure_rate} AS failure_rate",
        )

    fetches = _read_fetch_stream(spark, inbox).select(
        "fetch_id", "crawl_round", "fetched_at", "http_status", "amount"
    )
    return _deduplicate_fetches(StreamJob(fetches, process_batch, read_result, output))


def follow_discrepancies(
    spark: SparkSession,
    inbox: str,
    output: str,
    expected: DataFrame,
    tolerance: int = TOLERANCE_PERCENT,
) -> StreamJob:
    """Append an alert for each page whose amount differs from `expected` by more than `tolerance` percent.

    `expected` is the materialized output of `get_expected_taxes`. Deduplication uses the existing alerts in the same
    ID range, since there are far fewer alerts than fetches.
    """
    alerts = PartitionedTable(
        spark, f"{output}/alerts", ALERT_SCHEMA, _id_bucket_sql("fetch_id")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as fetches:
            joined = salted_join(fetches, expected, "parcel_no", "inner")
            flagged = joined.filter(
                exceeds_tolerance("treasurer_tax", "amount", tolerance)
            )
            with cached(
                flagged.withColumn(
                    "diff_percentage", percent_difference("treasurer_tax", "amount")
                )
            ) as updates:
                alerts.merge(updates, batch_id, DataFrame.distinct)

    nonzero_fetches = _read_fetch_stream(spark, inbox).filter(~is_zero_amount("amount"))
    return StreamJob(
        nonzero_fetches.select(FETCH_COLUMNS), process_batch, alerts.read, output
    )


def follow_bursts(
    spark: SparkSession, inbox: str, output: str, gap: str = SESSION_GAP
) -> StreamJob:
    """Sessionize each parcel's fetches that are at most `gap` apart, and report sessions with two or more fetches.

    Sessions are partitioned by day. Single-fetch sessions are stored too, since a late row can extend or merge any
    session. Only sessions near midnight are merged at read time. Even for a heavily polled parcel, no step sorts
    more than a few of its rows per `gap` within one day, or two per day across days.
    """
    sessions = PartitionedTable(
        spark, f"{output}/runs", SESSION_SCHEMA, _epoch_day_sql("first_at")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.selectExpr(
            "parcel_no",
            "fetched_at AS first_at",
            "first_at AS last_at",
            "1 AS fetch_count",
            "failed_count",
        )
        windowed = _aggregate_sessions(
            events.withColumn(
                "run", F.struct(F.window("first_at", gap), F.to_date("first_at"))
            )
        )
        sessions.merge(
            windowed,
            batch_id,
            lambda df: _merge_sessions(df, gap, within=_epoch_day_sql("first_at")),
        )

    def read_result() -> DataFrame:
        stored = sessions.read()
        is_intraday = F.expr(
            f"date(first_at - INTERVAL {gap}) = date(last_at + INTERVAL {gap})"
        )
        overnight = _merge_sessions(stored.filter(~is_intraday), gap, within="true")
        return stored.filter(is_intraday).union(overnight).filter("fetch_count > 1")

    fetches = _read_fetch_stream(spark, inbox).filter("parcel_no IS NOT NULL")
    fetches = fetches.selectExpr(
        "fetch_id", "parcel_no", "fetched_at", "int(amount IS NULL) AS failed_count"
    )
    return _deduplicate_fetches(StreamJob(fetches, process_batch, read_result, output))


def stream_parcel_fetch_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetch log and return each parcel's last successfully fetched amount and whether it needs a retry."""
    return _replay_log(spark, tables_dir, follow_fetch_state)


def stream_crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetch log and return hourly counts of timeouts, server errors and empty pages."""
    return _replay_log(spark, tables_dir, follow_health)


def stream_discrepancy_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetch log and return pages whose amount differs from the treasurer's net tax by more than 10%."""
    path = f"{create_scratch_folder(spark, 'net-taxes')}/expected"
    expected = store_parquet(
        get_expected_taxes(load_net_taxes(spark, tables_dir)), path
    ).rows
    return _replay_log(
        spark, tables_dir, partial(follow_discrepancies, expected=expected)
    )


def stream_fetch_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetch log and return per-parcel request bursts, which indicate retry storms."""
    return _replay_log(spark, tables_dir, follow_bursts)


def _replay_log(
    spark: SparkSession, tables_dir: str, job_factory: Callable[..., StreamJob]
) -> DataFrame:
    fetch_log = read_table(spark, tables_dir, "bill_pages")
    return replay_as_stream(
        fetch_log,
        "fetch_id",
        lambda df: df.write.format("parquet"),
        partial(job_factory, spark),
    )


def _read_fetch_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return parse_fetch_outcomes(
        inbox_reader(spark).schema(SCHEMAS["bill_pages"]).parquet(inbox)
    )


def _epoch_day_sql(timestamp_column: str) -> str:
    return f"unix_date(date({timestamp_column}))"


def _id_bucket_sql(id_column: str) -> str:
    return f"pmod(shiftright({id_column}, {ID_RANGE_BITS}), {ID_RANGES})"


def _deduplicate_fetches(job: StreamJob) -> StreamJob:
    """Deduplicate the job's fetches across batches, however late they arrive. Seen IDs are stored as a bitmap."""
    schema = "block bigint, ids bigint"
    seen_ids = PartitionedTable(
        job.changes.sparkSession, f"{job.output}/ids", schema, _id_bucket_sql("block")
    )
    bitmap = {
        "block": F.expr("fetch_id & ~63L"),
        "ids": F.expr("shiftleft(1L, int(fetch_id & 63))"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct().withColumns(bitmap)) as fetches:
            partitions = seen_ids.touched_by(fetches)
            seen = seen_ids.read(partitions, before=batch_id)
            is_duplicate = F.expr("block = seen_block AND ids & seen_ids != 0")
            with cached(
                fetches.join(
                    seen.toDF("seen_block", "seen_ids"), is_duplicate, "anti"
                ).drop(*bitmap)
            ) as unseen:
                job.store(unseen, batch_id)
            updated_ids = (
                seen.union(fetches.select(*bitmap))
                .groupBy("block")
                .agg(F.bit_or("ids").alias("ids"))
            )
            seen_ids.replace(partitions, updated_ids, batch_id)

    return job._replace(store=process_batch)


def _merge_sessions(df: DataFrame, gap: str, within: str) -> DataFrame:
    """Merge sessions that overlap or are at most `gap` apart, partitioned by parcel and the `within` expression."""
    window = Window.partitionBy("parcel_no", F.expr(within)).orderBy("first_at")
    expires_at = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.expr(f"INTERVAL {gap}")
    with_starts = df.withColumn(
        "opens",
        F.when(F.col("first_at") <= expires_at, None).otherwise(F.col("first_at")),
    )
    return _aggregate_sessions(
        with_starts.withColumn("run", F.max("opens").over(window))
    )


def _aggregate_sessions(df: DataFrame) -> DataFrame:
    bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    counts = (F.sum(name).alias(name) for name in ("fetch_count", "failed_count"))
    return df.groupBy("parcel_no", "run").agg(*bounds, *counts).drop("run")
