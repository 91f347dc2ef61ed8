"""Score documents for toxicity using fuzzy lexicon matching, weighting each hit by its context.

A hit's abuse probability is the probability that its term was intended, given the edit distance, times the score of its
context window. Quotation marks and reporting cues lower that score; addressing the reader and nearby hits raise it.
A document is toxic if any of its distinct hit kinds is abusive (a noisy OR). See `toxicity_training` for model fitting.
"""

import string
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm.batches import Ragged, changes, lengths_to_offsets, with_batch_columns
from levybook.llm.fuzzy_lexicon import Trie

TOXICITY_THRESHOLD = 0.7
# Context size on each side of a hit, and the maximum distance to a cue, both in words.
WINDOW_WORDS, CUE_WORDS = 12, 4
CONTEXTS = ("quoted", "reported", "addressed", "clustered")
# Prior log odds for a term (by edit distance), a window (intercept, then one weight per context) and a text with no hits.
PRIOR_TERM_ODDS = (2.5, 1.25, 0.0)
PRIOR_WINDOW_ODDS = (3.0, -4.0, -2.0, 2.0, 1.0)
PRIOR_BASE_ODDS = -3.0

# English cue words for reported speech and for addressing the reader.
REPORTING_CUES = "said says wrote writes called calling quoted quote described labelled word term slur phrase".split()
ADDRESSING_CUES = "you your youre yours yourself".split()
# Characters treated as whitespace, followed by leetspeak characters and the letters they map to.
SEPARATORS = b",;:/|()[]{}<>?"
LEETSPEAK_CHARS = b"013457@$!"
LEETSPEAK_REPLACEMENTS = b"oieastasi"
OUTER_PUNCTUATION = string.punctuation + "“”„‘’«»…"
OPENS_QUOTE = r"""^(["'“‘].|[„«])"""
CLOSES_QUOTE = r"""(["'”“’»])[.!…]*$"""

HITS_SCHEMA = "array<struct<place: bigint, word: string, term: string, edits: bigint, kind: bigint, abuse: double>>"


class ToxicityModel(NamedTuple):
    """A lexicon, an allowlist of harmless words that resemble its terms, and log odds (see the PRIOR_* constants)."""

    terms: list[str]
    harmless: list[str]
    term_odds: np.ndarray
    window_odds: np.ndarray
    base_odds: float

    @classmethod
    def of_terms(
        cls, terms: Sequence[str], harmless: Sequence[str] = ()
    ) -> "ToxicityModel":
        """Build an untrained model from a lexicon of lowercase words, using the prior log odds."""
        term_odds = np.tile(PRIOR_TERM_ODDS, len(terms))
        return cls(
            list(terms),
            list(harmless),
            term_odds,
            np.array(PRIOR_WINDOW_ODDS),
            PRIOR_BASE_ODDS,
        )

    def chances(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each hit kind, the probability that the term was intended and the context window score."""
        spellings, contexts = decode_hit_kinds(kinds)
        return (
            sigmoid(self.term_odds)[spellings],
            sigmoid(context_features() @ self.window_odds)[contexts],
        )


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: ids per text (`numbers`), and each id's raw (`written`) and normalized (`words`) form."""

    numbers: Ragged
    written: pa.Array
    words: pa.Array


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column with the toxicity `score` of `text`, from 0 to 1, and the `hits` that contributed to it.

    Texts with no hits, including null and empty ones, get the model's base rate. Texts are never truncated. The score
    depends only on the text, so duplicate rows score the same. Other columns pass through, except one named
    `output_col`. Empty input produces empty output.
    """
    score_batch = partial(_score_batch, model=model, trie=Trie.of_terms(model.terms))
    schema = f"`{output_col}` struct<score: double, hits: {HITS_SCHEMA}>"
    return with_batch_columns(docs, score_batch, schema, F.make_valid_utf8("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("toxicity.score") < threshold).select("row.*")


def tokenize(text: pa.Array) -> Tokens:
    """Tokenize and normalize texts: lowercase, decode leetspeak, cap repeated letters at two and drop non-letters."""
    spaced = _translate_bytes(Ragged.of_texts(text), SEPARATORS, b" " * len(SEPARATORS))
    tokens_by_doc = pc.utf8_split_whitespace(spaced.to_binary().view(pa.string()))
    tokens = tokens_by_doc.flatten().dictionary_encode()
    trimmed = pc.utf8_trim(pc.utf8_lower(tokens.dictionary), OUTER_PUNCTUATION)
    letters = _translate_bytes(
        Ragged.of_texts(trimmed), LEETSPEAK_CHARS, LEETSPEAK_REPLACEMENTS
    )
    is_repeat = ~changes(letters.values) & (letters.values < 0x80)
    is_repeat[letters.offsets[:-1][letters.lengths > 0]] = False
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))
    words = (
        Ragged(
            letters.values[keep_mask], lengths_to_offsets(keep_mask)[letters.offsets]
        )
        .to_binary()
        .view(pa.string())
    )
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    words = pc.replace_with_mask(
        words,
        is_non_alpha,
        pc.replace_substring_regex(words.filter(is_non_alpha), r"[^\pL\pM]+", ""),
    )
    return Tokens(
        Ragged(tokens.indices.to_numpy(), tokens_by_doc.offsets.to_numpy()),
        tokens.dictionary,
        words,
    )


def decode_hit_kinds(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each hit kind into its `term_odds` index (term and edit distance) and its context bitmask."""
    return np.divmod(kinds, 1 << len(CONTEXTS))


def context_features() -> np.ndarray:
    """Return the design matrix for `window_odds`, with one row per combination of contexts."""
    return (
        2 * np.arange(1 << len(CONTEXTS))[:, None] + 1 >> np.arange(len(CONTEXTS) + 1)
    ) & 1


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _translate_bytes(texts: Ragged, old: bytes, new: bytes) -> Ragged:
    return Ragged(
        np.frombuffer(
            texts.values.tobytes().translate(bytes.maketrans(old, new)), np.uint8
        ),
        texts.offsets,
    )


def _score_batch(text: pa.Array, model: ToxicityModel, trie: Trie) -> list:
    tokens = tokenize(text)
    encoded_words = tokens.words.dictionary_encode()
    term_ids, edits = trie.nearest(encoded_words.dictionary)
    term_ids[
        np.asarray(
            pc.is_in(encoded_words.dictionary, pa.array(model.harmless, pa.string()))
        )
    ] = -1
    term_ids = term_ids[encoded_words.indices]
    edits = edits[encoded_words.indices]

    positions = np.flatnonzero((term_ids >= 0)[tokens.numbers.values])
    hit_token_ids = tokens.numbers.values[positions]
    rows = np.searchsorted(tokens.numbers.offsets, positions, "right") - 1
    contexts = _compute_context_flags(
        tokens, positions, rows, is_term=(term_ids >= 0) & (edits == 0)
    )
    kinds = (
        term_ids[hit_token_ids] * len(PRIOR_TERM_ODDS) + edits[hit_token_ids]
    ) << len(CONTEXTS) | contexts
    abuse_probs = np.multiply(*model.chances(kinds))

    distinct_hits = np.unique(rows << 32 | kinds, return_index=True)[1]
    clean_probs = np.exp(
        np.bincount(
            rows[distinct_hits], np.log1p(-abuse_probs[distinct_hits]), len(text)
        )
    ) * sigmoid(-model.base_odds)
    hits = {
        "place": positions - tokens.numbers.offsets[rows],
        "word": tokens.words.take(hit_token_ids),
        "term": pa.array(model.terms, pa.string()).take(term_ids[hit_token_ids]),
        "edits": edits[hit_token_ids],
        "kind": kinds,
        "abuse": abuse_probs,
    }
    offsets = np.searchsorted(positions, tokens.numbers.offsets).astype(np.int32)
    hits_by_doc = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(hits.values()), list(hits))
    )
    return [
        pa.StructArray.from_arrays([1 - clean_probs, hits_by_doc], ["score", "hits"])
    ]


def _compute_context_flags(
    tokens: Tokens, positions: np.ndarray, rows: np.ndarray, is_term: np.ndarray
) -> np.ndarray:
    """Return a bitmask of the CONTEXTS that apply to the hit at each position."""
    out_of_range = WINDOW_WORDS + 1

    def nearest_distances(
        flags: pa.Array | np.ndarray, skip: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances to the previous and next flagged tokens in the same text, at least `skip` tokens away."""
        flagged = np.concatenate(
            [[-1], np.flatnonzero(np.asarray(flags)[tokens.numbers.values]), [1 << 40]]
        )
        before = flagged[
            np.maximum(np.searchsorted(flagged, positions - skip, "right") - 1, 0)
        ]
        after = flagged[np.searchsorted(flagged, positions + skip)]
        return (
            np.where(
                before >= tokens.numbers.offsets[rows],
                np.minimum(positions - before, out_of_range),
                out_of_range,
            ),
            np.where(
                after < tokens.numbers.offsets[rows + 1],
                np.minimum(after - positions, out_of_range),
                out_of_range,
            ),
        )

    opens_quote, closes_quote = (
        pc.match_substring_regex(tokens.written, pattern)
        for pattern in (OPENS_QUOTE, CLOSES_QUOTE)
    )
    context_masks = {
        "quoted": (
            nearest_distances(opens_quote, 0)[0] < nearest_distances(closes_quote)[0]
        )
        & (nearest_distances(closes_quote, 0)[1] < out_of_range),
        "reported": nearest_distances(pc.is_in(tokens.words, pa.array(REPORTING_CUES)))[
            0
        ]
        <= 2 * CUE_WORDS,
        "addressed": np.minimum(
            *nearest_distances(pc.is_in(tokens.words, pa.array(ADDRESSING_CUES)))
        )
        <= CUE_WORDS,
        "clustered": np.minimum(*nearest_distances(is_term)) < out_of_range,
    }
    return sum(
        context_masks[context].astype(np.int64) << bit
        for bit, context in enumerate(CONTEXTS)
    )
