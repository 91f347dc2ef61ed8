"""Convert chat logs to training text using only DataFrame functions.

Services log the whole conversation with every request, so a ten-turn chat appears in the log along with all its
shorter snapshots. To deduplicate them, a rolling hash is computed after every turn. A conversation whose final hash
matches an earlier hash of another is a snapshot. An anti-join drops those, so only maximal conversations are rendered.

The rolling hash is a pair of running sums of 64-bit hashes of position, role and text. Sums can be carried across
tasks, so no conversation, however long, has to be collected in a single task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm.tables import materialize_for_application, read_corpus
from levybook.operators.keys import anti_join_by_key
from levybook.operators.ordering import ordered_scan
from levybook.operators.skew import broadcast_or_salted_join
from levybook.sources.files import WriteResult

TURNS_PER_PART = 1000
UNKNOWN_ROLE = "unknown"
UNNUMBERED_TURN = (1 << 63) - 1
TURN_KEY_COLUMNS = ["turn", "hash_a", "hash_b"]
PREFIX_HASH_COLUMNS = ["running_step_a", "running_step_b"]

# DuckDB equivalent of `chat_snapshot_collapse` for single-part conversations with distinct turn numbers.
MAXIMAL_CONVERSATIONS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
),
chats AS (
    SELECT conv_id,
        list('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) ORDER BY turn) AS rendered,
        sum(if(role = 'assistant', length(text) + 11, 0))::BIGINT AS n_trained_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, 0::BIGINT AS part, len(rendered)::INT AS n_turns, array_to_string(rendered, '') AS text, n_trained_chars
FROM chats chat WHERE NOT EXISTS (
    FROM chats other WHERE other.rendered[:len(chat.rendered)] = chat.rendered
        AND (len(other.rendered) > len(chat.rendered) OR other.conv_id < chat.conv_id)
)
"""


class ChatTemplate(NamedTuple):
    """The delimiters around each turn's role and text, and the role whose turns the model is trained on."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from `conv_id`, `turn`, `role` and `text` rows, dropping any that prefix a longer one.

    Duplicate conversations keep the smallest id. Only the relative order of turn numbers matters. Each output row holds
    up to `turns_per_part` turns and has `conv_id`, a zero-based `part`, `n_turns`, `text` and `trained`. `trained` lists
    the `start` and `end` code point offsets of the trained role's messages, including the closing delimiter.

    A null role becomes "unknown", null text becomes empty, and text is never truncated. Null turn numbers sort last,
    and ties are broken by hash. Duplicate rows count once. Rows with a null id form one conversation, which loses
    ties. Other columns are ignored. Empty input produces empty output.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    turns = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(UNNUMBERED_TURN)).alias("turn"),
        *(
            F.xxhash64(F.lit(suffix), role, text).alias(f"hash_{suffix}")
            for suffix in "ab"
        ),
        role.alias("role"),
        text.alias("text"),
    )
    distinct_turns = (
        turns.select("conv_id", *TURN_KEY_COLUMNS)
        .distinct()
        .withColumn("turns", F.lit(1))
    )
    numbered_turns = materialize_for_application(
        ordered_scan(distinct_turns, ["conv_id"], TURN_KEY_COLUMNS, sums=["turns"]),
        "turns",
    ).rows
    parts = numbered_turns.selectExpr(
        "conv_id",
        *TURN_KEY_COLUMNS,
        f"div(running_turns - 1, {turns_per_part}) AS part",
    )

    maximal = broadcast_or_salted_join(
        turns, *_snapshots(numbered_turns), ["conv_id"], "anti"
    )
    with_parts = broadcast_or_salted_join(
        maximal,
        *materialize_for_application(parts.filter("part > 0"), "later-parts"),
        ["conv_id", *TURN_KEY_COLUMNS],
    )
    grouped = with_parts.fillna({"part": 0}).groupBy("conv_id", "part")
    grouped = grouped.agg(
        F.sort_array(F.collect_set(F.struct(*TURN_KEY_COLUMNS, "role", "text"))).alias(
            "turns"
        )
    )
    return grouped.select(
        "conv_id", "part", F.size("turns").alias("n_turns"), *_render_columns(template)
    )


def chat_snapshot_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the logged snapshots of longer conversations and render the rest as training text."""
    rendered = format_conversations(read_corpus(spark, tables_dir, "conversations"))
    trained_chars = F.expr(
        "aggregate(trained, 0L, (total, span) -> total + span.end - span.start)"
    )
    return rendered.select(
        "conv_id", "part", "n_turns", "text", trained_chars.alias("n_trained_chars")
    )


def _snapshots(numbered_turns: DataFrame) -> WriteResult:
    """Materialize the ids of conversations that are a prefix of a longer one or duplicate one with a smaller id."""
    turn_hashes = numbered_turns.select(
        "conv_id",
        F.col("running_turns").alias("position"),
        F.expr("running_turns = total_turns").alias("is_last"),
        *(
            F.xxhash64("running_turns", f"hash_{suffix}")
            .cast("decimal(20)")
            .alias(f"step_{suffix}")
            for suffix in "ab"
        ),
    )
    prefixes = ordered_scan(
        turn_hashes, ["conv_id"], ["position"], sums=["step_a", "step_b"]
    )
    deduplicated = (
        prefixes.filter("is_last")
        .groupBy(*PREFIX_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    maximal = anti_join_by_key(
        deduplicated,
        prefixes.filter("NOT is_last").select(*PREFIX_HASH_COLUMNS).distinct(),
        PREFIX_HASH_COLUMNS,
    )
    all_ids = turn_hashes.filter("is_last").select("conv_id")
    return materialize_for_application(
        anti_join_by_key(all_ids, maximal.select("conv_id"), ["conv_id"]), "snapshots"
    )


def _render_columns(template: ChatTemplate) -> list[Column]:
    def render_turn(turn: Column) -> Column:
        delimiters = [
            F.lit(delimiter)
            for delimiter in (template.opening, template.after_role, template.closing)
        ]
        return F.concat(
            delimiters[0], turn.role, delimiters[1], turn.text, delimiters[2]
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.end
            + len(template.opening)
            + F.length(turn.role)
            + len(template.after_role)
        )
        end = start + F.length(turn.text) + len(template.closing)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_value = F.expr(
        "named_struct('end', 0L, 'spans', cast(array() AS array<struct<start: bigint, end: bigint>>))"
    )
    return [
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate("turns", initial_value, accumulate_spans).spans.alias("trained"),
    ]
