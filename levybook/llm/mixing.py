"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining 0.4 is a sample
with a fixed word count: each document has an inclusion probability, which rises with its preference, and is ranked by
the odds of a uniform draw divided by its inclusion odds. The lowest ranks are selected until the word count is reached.

This never sorts or collects a whole source. A histogram of the ranks locates each source's cutoff bin, only that bin
is sorted, and each document's rank is then compared with the resulting cutoff in place. Source targets are computed
from distributed running totals, so `source` can be a high-cardinality column such as the web host.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levybook.llm.hashing import WORD_PATTERN
from levybook.llm.tables import (
    Store,
    materialize_for_application,
    read_corpus,
    workspace,
)
from levybook.operators.keys import join_lookup
from levybook.operators.ordering import ordered_scan
from levybook.operators.skew import broadcast_or_salted_join
from levybook.sources.files import WriteResult

# DuckDB reference query for the sizes and targets from `pareto_source_mix`. It caps and redistributes iteratively.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels(level) AS (
    SELECT 0::DOUBLE UNION
    SELECT (sum(source_size) - sum(if(level * weight > 3 * source_size, 3 * source_size, 0)))
        / sum(if(level * weight > 3 * source_size, 0, weight))
    FROM levels, sources GROUP BY level
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


class MixConfig(NamedTuple):
    """Configuration for source mixing.

    `weights` is either a mapping from source to weight, where unlisted sources get 0, or a sequence cycled over the
    sources in code point order, nulls last. The total word budget is `volume` times the corpus size. Each source is
    capped at `max_epochs` times its own size, and the excess is redistributed by weight. `preference` is a SQL
    expression over the document columns and `size` that returns a number from 0 to 1. The default makes very short
    documents the least likely to be sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    volume: float = 1.0
    max_epochs: int = 3
    preference: str = "size / (size + 200)"
    seed: int = 0


def allocate_copies(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times each (`doc_id`, `text`, `source`) row appears in the mix.

    Returns one row per input row with `doc_id`, `source`, its `size` in words, its source's `source_size` and `target`,
    its `inclusion` probability for a sampled copy, and its `copies`. Each source is within half a document of its
    target. Results are deterministic regardless of partitioning.

    Null or blank texts have size 0 and are never selected, and long texts are never truncated. A null source is treated
    like any other. The draw hashes both id and text, so null ids are safe. Duplicate rows are all counted, tie on rank,
    and are selected or skipped together as one document. Other columns are ignored. Empty input produces empty output.
    """
    doc_stats = materialize_for_application(
        _with_sampling_columns(docs, config, "doc_id"), "sizes"
    ).rows
    allocated = _with_copies(doc_stats, _build_sampling_plan(doc_stats, config))
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "inclusion", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus with all columns, replicating each row by its copy count from `allocate_copies`."""
    with workspace(docs.sparkSession, "sizes") as store:
        plan = _build_sampling_plan(
            store(_with_sampling_columns(docs, config)).rows, config
        )
    allocated = _with_copies(_with_sampling_columns(docs, config, "row"), plan)
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def pareto_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2, 3, and report the word count each document contributes."""
    allocated = allocate_copies(read_corpus(spark, tables_dir, "documents"))
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _with_sampling_columns(
    docs: DataFrame, config: MixConfig, *extra_columns: str
) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    preference = F.least(
        F.greatest(F.expr(config.preference).cast("double"), F.lit(0.0)), F.lit(1.0)
    )
    return docs.withColumns({"row": F.struct("*"), "size": size}).select(
        *extra_columns,
        "source",
        "size",
        preference.alias("preference"),
        draw.alias("draw"),
    )


def _build_sampling_plan(doc_stats: DataFrame, config: MixConfig) -> WriteResult:
    """Return one row per source with its target, guaranteed copy count and cutoff rank."""
    with workspace(doc_stats.sparkSession, "mixing") as store:
        sources = store(_compute_targets(doc_stats, config, store))
        ranked = _with_ranks(doc_stats, sources).filter("rank IS NOT NULL")
        bins = ranked.groupBy("source", "sample_size", "bin").agg(
            F.sum("size").alias("size")
        )
        bins = bins.withColumn("wanted", F.col("sample_size") - _preceding_size("bin"))
        cutoff_bins = store(
            bins.filter("wanted >= 0 AND wanted < size").select(
                "source", "bin", "wanted"
            )
        )

        candidates = broadcast_or_salted_join(
            ranked, *cutoff_bins, ["source", "bin"], "inner"
        )
        candidates = candidates.groupBy("source", "bin", "wanted", "rank").agg(
            F.sum("size").alias("size")
        )
        is_closer_to_target = _preceding_size("rank") + F.col("size") / 2 <= F.col(
            "wanted"
        )
        cutoffs = candidates.withColumn(
            "taken", F.when(is_closer_to_target, F.col("rank"))
        ).groupBy("source")
        cutoffs = cutoffs.agg(
            F.max("bin").alias("last_bin"), F.max("taken").alias("last_rank")
        )
        return materialize_for_application(
            join_lookup(sources.rows, cutoffs, ["source"]), "mixing-plan"
        )


def _compute_targets(
    doc_stats: DataFrame, config: MixConfig, store: Store
) -> DataFrame:
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so the result does not depend on row order.
        F.expr("sum(cast(size * preference AS decimal(18, 6)))").alias(
            "preferred_size"
        ),
        F.ceil(F.sqrt(F.count("*"))).alias("bins"),
    )
    cap = F.expr(f"if(weight > 0, source_size * {config.max_epochs}, 0)")
    sources = store(_with_weights(sources, config.weights).withColumn("cap", cap)).rows
    return sources.withColumn(
        "target",
        F.least(
            "cap", _solve_words_per_weight(sources, config.volume) * F.col("weight")
        ),
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "bins",
        "nvl(int(try_divide(target, source_size)), 0) AS certain",
        "target - certain * source_size AS sample_size",
        "nvl(try_divide(sample_size, source_size), 0) AS share",
        "nvl(try_divide(double(preferred_size), source_size), 0) AS mean_preference",
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    is_null = F.col("source").isNull()
    if isinstance(weights, Mapping):
        map_literals = [
            F.lit(item)
            for name in weights.keys() - {None}
            for item in (name, float(weights[name]))
        ]
        mapped_weight = F.coalesce(
            F.create_map(*map_literals).cast("map<string, double>")[F.col("source")],
            F.lit(0.0),
        )
        return sources.withColumn(
            "weight",
            F.when(is_null, float(weights.get(None, 0))).otherwise(mapped_weight),
        )
    numbered = sources.withColumns({"is_null": is_null, "turns": F.lit(1)})
    numbered = ordered_scan(numbered, [], ["is_null", "source"], sums=["turns"])
    weight_cycle = F.lit([float(weight) for weight in weights])
    return numbered.select(
        *sources.columns,
        weight_cycle[(F.col("running_turns") - 1) % len(weights)].alias("weight"),
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Return the words per unit of weight that uncapped sources contribute (the water-filling level).

    Scans the sources by descending cap-to-weight ratio, assuming at each step that all remaining sources are capped.
    Capping too few or too many underestimates the level, so the maximum is the solution.
    """
    exact_weight = F.col("weight").cast("decimal(28, 14)")
    scan_input = sources.withColumns(
        {"tightness": -F.try_divide("cap", "weight"), "open": exact_weight}
    )
    running_totals = ordered_scan(
        scan_input, [], ["tightness", "source"], sums=["cap", "open", "source_size"]
    )
    remaining_budget = F.col("total_source_size") * float(volume) - (
        F.col("total_cap") - F.col("running_cap")
    )
    level = F.try_divide(remaining_budget, F.col("running_open").cast("double"))
    return running_totals.filter("weight > 0").agg(F.max(level)).first()[0] or 0.0


def _with_ranks(doc_stats: DataFrame, sources: WriteResult) -> DataFrame:
    """Add the `inclusion` probability, the Pareto `rank` and its `bin`, all null for rows not eligible for sampling.

    The probabilities lie between 0 and 1 and make the expected word count equal the sample size. Ranks are mapped
    monotonically to [0, 1] so that they fill the bins roughly evenly at any sampling fraction.
    """
    return broadcast_or_salted_join(doc_stats, *sources, ["source"]).selectExpr(
        "*",
        "if(size > 0 AND share > 0, share + share * (1 - share) * (preference - mean_preference), NULL) AS inclusion",
        "draw / (1 - draw) * (1 - inclusion) / inclusion AS odds_ratio",
        "try_divide(odds_ratio * share, odds_ratio * share + (1 - share)) AS rank",
        "floor(rank * bins) AS bin",
    )


def _with_copies(doc_stats: DataFrame, plan: WriteResult) -> DataFrame:
    is_sampled = "bin < last_bin OR rank <= last_rank"
    return _with_ranks(doc_stats, plan).withColumn(
        "copies", F.expr(f"if(size > 0, certain + if({is_sampled}, 1, 0), 0)")
    )


def _preceding_size(order: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col(
        "size"
    )
