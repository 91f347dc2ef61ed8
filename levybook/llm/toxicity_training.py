"""Learn the toxicity lexicon and its log odds from labelled documents."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm.batches import Ragged, changes, with_batch_columns
from levybook.llm.fuzzy_lexicon import MAX_TERM_LETTERS, Trie
from levybook.llm.hashing import mix
from levybook.llm.jaccard import SHINGLE_WORDS, build_shingle_sets
from levybook.llm.tables import Store, read_corpus, workspace
from levybook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    context_features,
    score_toxicity,
    sigmoid,
    decode_hit_kinds,
    tokenize,
)

MAX_EXAMPLES = 30_000
MAX_TERMS = 2000
MAX_HARMLESS = 20_000
# With this many MinHash values, near-duplicates almost always match on at least one.
NUM_MINHASHES = 6
# Terms are selected by the likelihood ratio of a word's labels, comparing a word that is toxic 90% of the time with an
# ordinary one. It must reach MIN_EVIDENCE and be high enough that at most CHANCE_TERMS false positives are expected.
TERM_PRECISION = 0.9
MIN_EVIDENCE = 50
CHANCE_TERMS = 20
# Standard deviations of the Gaussian priors on the term, window and base rate log odds.
TERM_SPREAD = 3.0
WINDOW_SPREAD = 1.0
BASE_SPREAD = 2.0
FIT_STEPS = 300


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents with a `toxic` label in `labels`, sampled by a hash of `doc_id`.

    The lexicon contains `known_terms` plus learned terms, up to MAX_TERMS. Null ids, labels and texts are ignored. Each
    id counts once, and is toxic if any of its labels is. Near-duplicates with the same label also count once. If there
    are no examples, the untrained model for `known_terms` is returned.
    """
    with workspace(docs.sparkSession, "toxicity") as store:
        examples = _sample_training_examples(docs, labels, max_examples, store)
        texts = F.make_valid_utf8("text")
        tokenized = store(
            with_batch_columns(
                examples, _distinct_words, "words array<string>", texts
            ).drop("text")
        ).rows
        vocabulary = word_counts = store(_count_words(tokenized)).rows
        terms = list(known_terms)
        # Few documents remain unmatched by any term, so rarer terms are easier to detect among them in the next pass.
        while new_terms := [
            term
            for term in _select_discriminative_words(
                word_counts, MAX_TERMS - len(terms)
            )
            if term not in terms
        ]:
            terms += new_terms
            unmatched_docs = tokenized.filter(
                ~F.exists("words", lambda word: word.isin(terms))
            )
            word_counts = store(_count_words(unmatched_docs)).rows
        model = ToxicityModel.of_terms(terms, _build_allowlist(vocabulary, terms))
        kinds = F.array_sort(F.array_distinct("toxicity.hits.kind")).alias("kinds")
        patterns = score_toxicity(examples, model).groupBy("toxic", kinds).count()
        return _fit_odds(model, sorted(patterns.collect()))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of documents held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus(spark, tables_dir, "labels").filter(~is_held_out())


def lexicon_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn toxic terms from two thirds of the labels, and score every document."""
    docs = read_corpus(spark, tables_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, tables_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxicity.hits").alias("n_hits"),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, store: Store
) -> DataFrame:
    """Sample `text` and `toxic` rows, dropping near-duplicates so their rare words aren't mistaken for terms."""
    labelled = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    candidates = labelled.filter(sample_key * labelled.count() <= 2 * max_examples)
    sampled_labels = F.broadcast(candidates.orderBy(sample_key).limit(max_examples))
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    sample = store(sample.agg(F.max("text").alias("text"))).rows
    hashed = with_batch_columns(
        sample, _compute_minhashes, "hashes array<bigint>", F.col("text").cast("binary")
    )
    buckets = hashed.select("doc_id", "toxic", F.posexplode("hashes")).groupBy(
        "toxic", "pos", "col"
    )
    canonical_ids = (
        buckets.agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(f"count = {NUM_MINHASHES}")
    )
    return sample.join(
        F.broadcast(store(canonical_ids.select("doc_id")).rows), "doc_id"
    ).select("text", "toxic")


def _count_words(tokenized: DataFrame) -> DataFrame:
    words = tokenized.select(F.explode("words").alias("word"), "toxic").groupBy("word")
    return words.agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )


def _select_discriminative_words(word_counts: DataFrame, limit: int) -> list[str]:
    vocab_size, toxic_total, clean_total = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_total or not clean_total or limit <= 0:
        return []
    toxic_weight = math.log(1 + TERM_PRECISION * clean_total / toxic_total)
    log_likelihood_ratio = F.col("toxic") * toxic_weight + F.col("clean") * math.log(
        1 - TERM_PRECISION
    )
    candidates = word_counts.filter(
        log_likelihood_ratio >= math.log(max(vocab_size / CHANCE_TERMS, MIN_EVIDENCE))
    )
    candidates = candidates.filter(
        f"toxic > 1 AND length(word) BETWEEN 1 AND {MAX_TERM_LETTERS}"
    )
    return [
        row.word
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "word").take(limit)
    ]


def _build_allowlist(vocabulary: DataFrame, terms: list[str]) -> list[str]:
    """Return words that fuzzy-match a term but are used in clean documents, and so are not misspellings of it."""
    clean_words = vocabulary.filter("clean > 1 AND clean >= toxic")
    with_edits = with_batch_columns(
        clean_words,
        partial(_count_edits, trie=Trie.of_terms(terms)),
        "edits bigint",
        "word",
    )
    return [
        row.word
        for row in with_edits.filter("edits > 0")
        .orderBy(F.desc("clean"), "word")
        .take(MAX_HARMLESS)
    ]


def _fit_odds(model: ToxicityModel, patterns: list[tuple]) -> ToxicityModel:
    """Fit maximum a posteriori log odds to (label, hit kinds, count) rows using resilient gradient ascent (Rprop)."""
    labels, counts = (
        np.array([pattern[field] for pattern in patterns], float) for field in (0, 2)
    )
    rows = np.array(
        [row for row, pattern in enumerate(patterns) for _ in pattern[1]], np.int64
    )
    kinds = np.array([kind for pattern in patterns for kind in pattern[1]], np.int64)
    (spellings, contexts), features = decode_hit_kinds(kinds), context_features()
    sizes = [len(model.term_odds), len(model.window_odds), 1]
    prior = np.concatenate([model.term_odds, model.window_odds, [model.base_odds]])
    variances = np.repeat([TERM_SPREAD, WINDOW_SPREAD, BASE_SPREAD], sizes) ** 2

    log_odds = prior
    step_sizes = np.full(len(prior), 0.1)
    directions = np.zeros(len(prior))
    for _ in range(FIT_STEPS):
        (term_probs, window_scores), base_rate = model.chances(kinds), sigmoid(
            model.base_odds
        )
        abuse_probs = term_probs * window_scores
        clean_probs = np.exp(
            np.bincount(rows, np.log1p(-abuse_probs), len(patterns))
        ) * (1 - base_rate)
        residuals = counts * (labels * clean_probs / (1 - clean_probs) - (1 - labels))
        hit_gradients = residuals[rows] * abuse_probs / (1 - abuse_probs)
        gradients = [
            np.bincount(spellings, hit_gradients * (1 - term_probs), sizes[0]),
            np.bincount(contexts, hit_gradients * (1 - window_scores), len(features))
            @ features,
            [residuals.sum() * base_rate],
        ]
        previous_directions = directions
        directions = np.sign(np.concatenate(gradients) - (log_odds - prior) / variances)
        step_sizes = np.minimum(
            step_sizes * np.where(previous_directions * directions < 0, 0.5, 1.2), 0.5
        )
        log_odds = log_odds + step_sizes * directions
        model = model._replace(
            term_odds=log_odds[: sizes[0]],
            window_odds=log_odds[sizes[0] : -1],
            base_odds=log_odds[-1],
        )
    return model


def _distinct_words(text: pa.Array) -> list:
    tokens = tokenize(text)
    words = tokens.words.dictionary_encode()
    pairs = np.sort(
        tokens.numbers.rows << 32 | words.indices.to_numpy()[tokens.numbers.values]
    )
    pairs = pairs[changes(pairs)]
    offsets = np.searchsorted(pairs, np.arange(len(text) + 1) << 32).astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, words.dictionary.take(pairs & 0xFFFFFFFF))
    ]


def _compute_minhashes(text: pa.Array) -> list:
    shingle_sets = build_shingle_sets(text, SHINGLE_WORDS)
    minhashes = np.zeros((len(text), NUM_MINHASHES), np.uint64)
    has_words = shingle_sets.lengths > 0
    for seed in range(NUM_MINHASHES):
        hashes = mix(shingle_sets.values + np.uint64(seed))
        minhashes[has_words, seed] = np.minimum.reduceat(
            hashes, shingle_sets.offsets[:-1][has_words]
        )
    return [
        Ragged(
            minhashes.ravel().view(np.int64), np.arange(len(text) + 1) * NUM_MINHASHES
        ).to_list()
    ]


def _count_edits(words: pa.Array, trie: Trie) -> list:
    return [trie.nearest(words)[1]]
