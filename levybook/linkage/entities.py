"""Entity resolution: identify the owner names that refer to the same person or company.

A name's match key is its set of words, ignoring order, accents, punctuation and legal form. Names with the same key
always match if the key is distinctive. Single-word keys, and common keys that unrelated owners are likely to share,
also require a shared mailing address or deed. Fuzzy matches always require a shared address. Matches are transitive,
so an owner is tracked across address changes. A shared address alone is not a match; see
`owners.build_owner_networks` for that.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.text import empty_to_null, tidied
from levybook.linkage.owners import MAX_TYPO_EDITS, select_owner_rows
from levybook.operators.columns import with_columns_once
from levybook.operators.components import with_component
from levybook.operators.edit_join import find_similar_pairs
from levybook.operators.skew import salted_join
from levybook.plans.roll import load_roll
from levybook.runtime import materialize, materialize_and_count

# Terms that describe the form of ownership rather than the owner, plus "DBA" and everything after it.
OWNERSHIP_TERMS_PATTERN = r"\b(?:TRUST(?:EES?)?|TRS?|REVOCABLE|LIVING|FAMILY|ET ?AL|LLC|LL?P|INC|CORP|LTD|THE|SHARE \d+| DBA .*)\b"
# Tokens that distinguish otherwise identical names, such as JR and SR, or fund A and fund B.
DISTINGUISHING_WORDS_PATTERN = r"\b(?:JR|SR|I{2,3}|IV|[A-Z])\b|\d+"
# Endings that indicate a different given name rather than a typo, as in Maria and Mario, or Daniel and Daniela.
NAME_ENDING_PATTERN = r"[AO]\b"
MIN_TYPO_LENGTH = 10
# A key is common if each of its words appears in at least COMMON_WORD_KEYS keys, and the words are expected to
# co-occur by chance in at least COMMON_NAMESAKES keys.
COMMON_WORD_KEYS, COMMON_NAMESAKES = 10, 0.05
ADDRESS_COLUMNS = ["street", "mail_zip"]

# Accented uppercase Latin letters and their unaccented equivalents.
_DECOMPOSED = {
    letter: unicodedata.normalize("NFD", letter)
    for letter in map(chr, range(0xC0, 0x180))
}
_ACCENTED = "".join(
    letter
    for letter, parts in _DECOMPOSED.items()
    if letter.isupper() and len(parts) > 1
)
_UNACCENTED = "".join(_DECOMPOSED[letter][0] for letter in _ACCENTED)


def normalize_spelling(name: Column) -> Column:
    """Strip accents, periods and apostrophes from an uppercase name, and collapse other punctuation to one space."""
    unaccented = F.when(F.length(name) == F.octet_length(name), name).otherwise(
        F.translate(name, _ACCENTED, _UNACCENTED)
    )
    cleaned = F.regexp_replace(
        F.regexp_replace(unaccented, "[.']", ""), r"[^\p{L}\p{N}]+", " "
    )
    return F.coalesce(empty_to_null(F.trim(cleaned)), name)


def name_key(normalized_name: Column) -> Column:
    """Build a match key from the sorted, distinct words of a normalized name, excluding ownership terms."""
    words = F.array_remove(
        F.split(F.regexp_replace(normalized_name, OWNERSHIP_TERMS_PATTERN, ""), " "), ""
    )
    return F.coalesce(
        empty_to_null(F.array_join(F.sort_array(F.array_distinct(words)), " ")),
        normalized_name,
    )


def resolve_entities(roll_df: DataFrame) -> DataFrame:
    """Map each normalized `owner` name to its `entity`, identified by the entity's most frequent name.

    `name_count` and `row_count` are the number of names and the number of roll rows for that entity.
    """
    mention_counts_df = (
        select_owner_rows(roll_df, tidied("owners_deed_number").alias("deed"))
        .groupBy("owner", *ADDRESS_COLUMNS, "deed")
        .count()
    )
    mentions_df = materialize(
        mention_counts_df.withColumn(
            "spelling", normalize_spelling(F.col("owner"))
        ).withColumn("key", name_key(F.col("spelling")))
    )
    names_df = materialize(
        mentions_df.groupBy("owner", "key").agg(F.sum("count").alias("rows"))
    )
    edges_df = (
        salted_join(names_df, _find_distinctive_keys(names_df), "key", "semi")
        .select("owner", _match_key_node("key"))
        .union(
            mentions_df.dropna(subset=ADDRESS_COLUMNS).select(
                "owner", _match_key_node("key", *ADDRESS_COLUMNS)
            )
        )
        .union(
            mentions_df.dropna(subset="deed").select(
                "owner", _match_key_node("key", "deed")
            )
        )
        .union(_build_typo_edges(mentions_df))
    )
    resolved_df = materialize(
        with_component(names_df, "owner", edges_df.toDF("a", "b"))
    )
    entities_df = resolved_df.groupBy("component").agg(
        F.expr("min_by(owner, struct(-rows, owner)) AS entity"),
        F.count("*").alias("name_count"),
        F.sum("rows").alias("row_count"),
    )
    return salted_join(resolved_df, entities_df, "component").select(
        "owner", "entity", "name_count", "row_count"
    )


def owner_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map every variant of an owner's name to a canonical name."""
    return resolve_entities(load_roll(spark, tables_dir))


def _match_key_node(key_col: str, *match_cols: str) -> Column:
    """Build the ID of the graph node that links names with the same key and `match_cols` values.

    Its lowercase JSON field names prevent collisions with owner names, which are uppercase.
    """
    return F.to_json(F.struct(F.col(key_col).alias("key"), *match_cols))


def _find_distinctive_keys(names_df: DataFrame) -> DataFrame:
    keys_df, key_count = materialize_and_count(names_df.select("key").distinct())
    words_df = keys_df.withColumn("word", F.explode(F.split("key", " ")))
    word_counts_by_key = salted_join(
        words_df, words_df.groupBy("word").count(), "word"
    ).groupBy("key")
    expected_collisions = key_count * F.exp(
        F.sum(F.log(F.try_divide("count", F.lit(key_count))))
    )
    is_common = (F.min("count") >= COMMON_WORD_KEYS) & (
        expected_collisions >= COMMON_NAMESAKES
    )
    return word_counts_by_key.agg(
        ((F.count("*") > 1) & ~is_common).alias("is_distinctive")
    ).filter("is_distinctive")


def _build_typo_edges(mentions_df: DataFrame) -> DataFrame:
    """Build edges between the keys of fuzzy-matched names at the same address.

    A typo in a word's first letter can reorder the key, while swapped words change the normalized name, so both
    forms are compared.
    """
    addresses_df = (
        mentions_df.dropna(subset=ADDRESS_COLUMNS)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.expr("min(key) < max(key) AS shared"))
    )
    candidates_df = salted_join(
        mentions_df, addresses_df.filter("shared"), ADDRESS_COLUMNS, "semi"
    ).select(
        *ADDRESS_COLUMNS,
        F.array_join(
            F.regexp_extract_all("key", F.lit(DISTINGUISHING_WORDS_PATTERN), 0), " "
        ).alias("marks"),
        F.explode(F.array("spelling", "key")).alias("form"),
    )
    pairs_df = find_similar_pairs(
        candidates_df.filter(F.length("form") >= MIN_TYPO_LENGTH),
        [*ADDRESS_COLUMNS, "marks"],
        "form",
        MAX_TYPO_EDITS,
    )
    typo_pairs_df = pairs_df.filter(
        F.regexp_replace("a", NAME_ENDING_PATTERN, "")
        != F.regexp_replace("b", NAME_ENDING_PATTERN, "")
    )
    key_exprs = {f"key_{side}": name_key(F.col(side)) for side in ("a", "b")}
    return with_columns_once(typo_pairs_df, key_exprs).select(
        *(_match_key_node(key_col, *ADDRESS_COLUMNS) for key_col in key_exprs)
    )
