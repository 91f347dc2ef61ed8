"""Streaming job that maintains running totals from the treasurer's text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.fixed_width import Layouts, load_record_layouts
from levybook.operators.keys import latest_per_key
from levybook.plans.charges import to_dollars_sql, with_record_totals
from levybook.plans.treasurer import RECORD_TYPES, filter_by_record_type, tag_records
from levybook.runtime import cached
from levybook.sources.batches import PartitionedTable
from levybook.sources.deliveries import format_extract_line
from levybook.sources.tables import read_tables
from levybook.streaming.jobs import (
    DELIVERY_COLUMN,
    StreamJob,
    inbox_reader,
    replay_as_stream,
)


def follow_extract(
    spark: SparkSession, inbox: str, output: str, layouts: Layouts
) -> StreamJob:
    """Build a job that aggregates record count, gross tax, state aid and net tax by tax area and record type."""
    lines_df = inbox_reader(spark).text(inbox, lineSep="\n").toDF("line_text")
    levied_sql, aid_sql = (
        f"sum(cast({column} AS decimal(19,0)))" for column in ("levied", "aid")
    )
    amount_exprs = {
        "gross_tax": levied_sql,
        "state_aid": aid_sql,
        "net_tax": f"{levied_sql} - {aid_sql}",
    }
    totals_df = (
        with_record_totals(
            filter_by_record_type(tag_records(lines_df), *RECORD_TYPES),
            layouts,
            ["area_code"],
        )
        .groupBy("area_code", "rec_type")
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.expr(to_dollars_sql(expr, "decimal(28,4)")).alias(name)
                for name, expr in amount_exprs.items()
            ),
        )
    )
    table = PartitionedTable(
        spark, f"{output}/totals", totals_df.schema.toDDL(), "ascii(right(rec_type, 1))"
    )
    get_latest_totals = partial(
        latest_per_key,
        keys=totals_df.columns[:2],
        order=["record_count"],
        columns=totals_df.columns[2:],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            table.merge(updates_df, batch_id, get_latest_totals)

    return StreamJob(totals_df, upsert_batch, table.read, output)


def stream_treasurer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the extract as text files and return the totals per tax area and record type."""
    lines_df, layouts_df = read_tables(
        spark, tables_dir, "treasurer_extract", "record_layouts"
    )
    return replay_as_stream(
        lines_df,
        "line_id",
        lambda deliveries_df: deliveries_df.select(
            format_extract_line(), DELIVERY_COLUMN
        ).write.format("text"),
        lambda inbox, output: follow_extract(
            spark, inbox, output, load_record_layouts(layouts_df)
        ),
    )
