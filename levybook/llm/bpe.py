"""Byte-pair encoding (BPE) using a precomputed lexicon of the corpus's most frequent words.

Spark counts the words, and the most frequent are compiled with their token IDs into a minimal acyclic transducer. The
file is distributed once to each node and memory-mapped by its tasks. A task looks up each distinct word in a batch and
falls back to the tokenizer's merges for words not in the lexicon. Both paths give the same IDs as `tokenizers`.

Supports `tokenizers` files for byte-level BPE that use an end-of-word suffix and drop whitespace.
"""

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from levybook.llm.batches import Ragged, changes, map_batches, with_batch_columns
from levybook.llm.tables import read_corpus, workspace
from levybook.llm.transducer import Transducer
from levybook.runtime import create_scratch_folder
from levybook.sources import filesystem

TOKENIZER_FILE = "word_bpe_49k.json"
LEXICON_WORDS, LEXICON_WORD_BYTES = 100_000, 64
# Words made of these letters are unchanged by normalization and pre-tokenization. This is validated on tokenizer load.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
NO_MERGE = np.iinfo(np.int32).max

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
BYTE_OF_CHARACTER = {
    **{byte: byte for byte in _PRINTABLE},
    **dict(enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 256)),
}


class MergeTable(NamedTuple):
    """BPE lookup arrays: each byte's word-internal and word-final ID, sorted ID pairs, ranks and merged IDs by rank."""

    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    def apply(self, words: Ragged) -> Ragged:
        """Encode non-empty words with vectorized BPE. Each step merges each word's lowest-rank pair, leftmost first."""
        ids = self.inner_ids[words.values]
        row_indices = words.rows
        ids[words.offsets[1:] - 1] = self.final_ids[words.values[words.offsets[1:] - 1]]
        ranks = np.empty(len(ids), np.int32)
        is_stale = np.ones(len(ids), bool)
        finished_chunks = [np.empty((2, 0), np.int64)]
        while len(ids):
            word_starts = np.flatnonzero(changes(row_indices))
            stale_indices = np.flatnonzero(is_stale[:-1])
            pair_keys = (
                ids[stale_indices].astype(np.int64) << 32 | ids[stale_indices + 1]
            )
            pair_indices = np.minimum(
                np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
            )
            ranks[stale_indices] = np.where(
                self.pairs[pair_indices] == pair_keys,
                self.ranks[pair_indices],
                NO_MERGE,
            )
            ranks[word_starts - 1] = NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ids)),
            )
            is_active = min_ranks != NO_MERGE
            finished_chunks.append(np.stack([row_indices[~is_active], ids[~is_active]]))

            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                merge_indices * (np.diff(merge_indices, prepend=-2) > 1)
            )
            merge_indices = merge_indices[(merge_indices - run_starts) % 2 == 0]
            ids[merge_indices], is_active[merge_indices + 1] = (
                self.results[ranks[merge_indices]],
                False,
            )
            is_merged = np.zeros(len(ids), bool)
            is_merged[merge_indices] = True
            ids = ids[is_active]
            row_indices = row_indices[is_active]
            ranks = ranks[is_active]
            is_merged = is_merged[is_active]
            is_stale = is_merged | np.roll(is_merged, -1)
        row_indices, ids = np.concatenate(finished_chunks, axis=1)
        return Ragged.of_unordered(
            row_indices, ids.astype(np.int32), len(words.lengths)
        )


class Splitter(NamedTuple):
    """The tokenizer's normalization and pre-tokenization rules, which split text into pieces for BPE merging."""

    normalizer: Normalizer
    pre_tokenizer: PreTokenizer
    special_ids: dict[str, int]

    def pieces(self, text: str) -> list[bytes]:
        pre_tokens = self.pre_tokenizer.pre_tokenize_str(
            self.normalizer.normalize_str(text)
        )
        return [_token_to_bytes(piece) for piece, _ in pre_tokens]

    def encode(self, words: pa.Array, merge_table: MergeTable) -> Ragged:
        """Encode whitespace-free words as token IDs using only the merge table, without the lexicon."""
        is_plain = np.asarray(pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$"))
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        special_regex = re.compile(f"({special_pattern or '(?!)'})")
        row_indices = []
        pieces = []
        special_id_by_index = {}
        for row_index, word in zip(
            np.flatnonzero(~is_plain).tolist(), words.filter(~is_plain).to_pylist()
        ):
            for part in special_regex.split(word):
                if part in self.special_ids:
                    # Use a single-byte placeholder for the special token, since it encodes to exactly one ID.
                    special_id_by_index[len(pieces)] = self.special_ids[part]
                    pieces.append(b"?")
                else:
                    pieces += self.pieces(part)
            row_indices += [row_index] * (len(pieces) - len(row_indices))
        plain_words = words.filter(is_plain).cast(pa.binary())
        ids = merge_table.apply(
            Ragged.of_texts(
                pa.concat_arrays([pa.array(pieces, pa.binary()), plain_words])
            )
        )
        ids.values[ids.offsets[list(special_id_by_index)]] = list(
            special_id_by_index.values()
        )
        row_indices = np.concatenate(
            [np.array(row_indices, np.int64), np.flatnonzero(is_plain)]
        )
        return Ragged.of_unordered(
            np.repeat(row_indices, ids.lengths), ids.values, len(words)
        )


class Codec(NamedTuple):
    """A compiled tokenizer for use on executors: the name of its distributed Arrow file and its splitting rules."""

    file_name: str
    splitter: Splitter

    def mapped(self) -> dict[str, pa.Array]:
        batch = pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(self.file_name))
        ).get_batch(0)
        return {name: batch[name].values for name in batch.schema.names}


def compile_codec(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    lexicon_words: int = LEXICON_WORDS,
) -> Codec:
    """Compile a lexicon of the most frequent words in the `text` column and distribute it to the executors.

    `tokenizer_path` defaults to TOKENIZER_FILE in the directory set by the TOKENIZER_DIR environment variable. The
    lexicon only affects performance, so the codec can encode any other DataFrame, even if compiled from an empty one.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")
    splitter, merge_table, decode_tables = _load_tokenizer(tokenizer_json)
    words = _find_frequent_words(docs_df, lexicon_words)
    entries = zip(
        words.cast(pa.binary()).to_pylist(),
        splitter.encode(words, merge_table).to_list().to_pylist(),
    )

    arrays = {
        **Transducer.compile(dict(entries))._asdict(),
        **merge_table._asdict(),
        **decode_tables,
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    spark = docs_df.sparkSession
    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    path = f"{create_scratch_folder(spark, 'lexicon')}/{file_name}"
    filesystem.write_bytes(spark, path, sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(filesystem.qualify_path(spark, path))
    return Codec(file_name, splitter)


def encode(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize `text` into an `ids` column. No special tokens are added, but any in the text map to their IDs.

    Null or blank text yields no IDs, long text is never truncated, and invalid UTF-8 is replaced with U+FFFD. Duplicate
    rows and other columns are preserved, but an existing `ids` column is overwritten. Empty input gives empty output.
    """
    return with_batch_columns(
        docs_df,
        partial(_encode, codec=codec),
        "ids array<int>",
        F.make_valid_utf8("text"),
    )


def decode(docs_df: DataFrame, codec: Codec, readable: bool = False) -> DataFrame:
    """Decode `ids` into a `decoded` column of space-separated tokens, matching `tokenizers` without a decoder.

    If `readable` is set, tokens are joined into words instead. A null array is treated as empty, and null or
    out-of-vocabulary IDs are skipped. Other columns are preserved, but an existing `decoded` column is overwritten.
    """
    decoded_df = with_batch_columns(
        docs_df,
        partial(_decode, codec=codec, readable=readable),
        "decoded binary",
        "ids",
    )
    text = F.col("decoded").cast("string")
    return decoded_df.withColumn(
        "decoded", F.rtrim(F.make_valid_utf8(text)) if readable else text
    )


def transducer_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and the SHA-256 hashes of both results."""
    docs_df = read_corpus(spark, tables_dir, "documents")
    codec = compile_codec(docs_df)
    return decode(encode(docs_df, codec), codec).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_tokenizer(
    tokenizer_json: str,
) -> tuple[Splitter, MergeTable, dict[str, pa.Array]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    model = config["model"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    splitter = Splitter(tokenizer.normalizer, tokenizer.pre_tokenizer, special_ids)
    suffix = model.get("end_of_word_suffix")
    is_supported = (
        suffix and tokenizer.normalizer is not None and tokenizer.decoder is None
    )
    if not is_supported or splitter.pieces(f" {PLAIN_LETTERS}\n") != [
        PLAIN_LETTERS.encode()
    ]:
        raise ValueError(
            "expected byte-level BPE that marks word ends and drops white space"
        )

    vocab = tokenizer.get_vocab()
    characters = [
        chr(code_point)
        for code_point in sorted(BYTE_OF_CHARACTER, key=BYTE_OF_CHARACTER.get)
    ]
    merge_rules = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pair_keys = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merge_rules]
    )
    merged_ids = np.array(
        [vocab[left + right] for left, right in merge_rules], np.int32
    )
    if len(np.unique(merged_ids)) < len(merged_ids):
        raise ValueError("expected every token to result from one merge only")
    byte_ids = (
        np.array([vocab[character + ending] for character in characters], np.int32)
        for ending in ("", suffix)
    )
    tokens = sorted(vocab, key=vocab.get)
    readable_tokens = [
        _token_to_bytes(
            f"{token} " if token in special_ids else token.replace(suffix, " ")
        )
        for token in tokens
    ]
    decode_tables = {
        "tokens": pa.array(tokens).cast(pa.binary()),
        "readable_tokens": pa.array(readable_tokens),
    }
    return (
        splitter,
        MergeTable(
            *byte_ids,
            np.sort(pair_keys),
            np.argsort(pair_keys).astype(np.int32),
            merged_ids,
        ),
        decode_tables,
    )


def _find_frequent_words(docs_df: DataFrame, max_words: int) -> pa.Array:
    """Return the words above the lowest frequency threshold that at most `max_words` words exceed.

    The threshold is computed from a histogram to avoid sorting the words.
    """
    word_counts_df = map_batches(
        docs_df.select(F.make_valid_utf8("text").alias("text")),
        _count_words,
        "word string, uses bigint",
    )
    word_counts_df = (
        word_counts_df.filter(F.octet_length("word") <= LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    with workspace(docs_df.sparkSession, "words") as store:
        word_counts_df = store(word_counts_df).rows
        histogram = (
            word_counts_df.groupBy("uses")
            .count()
            .orderBy(F.desc("uses"))
            .take(max_words + 1)
        )
        running_totals = accumulate(word_count for _, word_count in histogram)
        threshold = next(
            (
                frequency
                for (frequency, _), total in zip(histogram, running_totals)
                if total > max_words
            ),
            0,
        )
        return (
            word_counts_df.filter(F.col("uses") > threshold)
            .select("word")
            .toArrow()["word"]
            .combine_chunks()
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(BYTE_OF_CHARACTER).encode("latin-1")


def _count_words(batch: pa.RecordBatch) -> Iterator[list]:
    yield pc.ascii_split_whitespace(batch["text"]).flatten().value_counts().flatten()


def _encode(text: pa.Array, codec: Codec) -> list:
    arrays = codec.mapped()
    lexicon, merge_table = (
        tuple_cls(*(arrays[name].to_numpy() for name in tuple_cls._fields))
        for tuple_cls in (Transducer, MergeTable)
    )
    words_by_doc = pc.ascii_split_whitespace(text.fill_null(""))
    words = words_by_doc.flatten().dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(Ragged.of_texts(words.dictionary))
    fallback_ids = codec.splitter.encode(
        words.dictionary.filter(~in_lexicon), merge_table
    )
    row_indices = np.concatenate(
        [lexicon_ids.rows, np.flatnonzero(~in_lexicon)[fallback_ids.rows]]
    )
    ids_by_word = Ragged.of_unordered(
        row_indices,
        np.concatenate([lexicon_ids.values, fallback_ids.values]),
        len(in_lexicon),
    )
    ids = ids_by_word.take(words.indices.to_numpy())
    return [Ragged(ids.values, ids.offsets[words_by_doc.offsets.to_numpy()]).to_list()]


def _decode(ids: pa.ListArray, codec: Codec, readable: bool) -> list:
    tokens = codec.mapped()["readable_tokens" if readable else "tokens"]
    ids = ids.fill_null([])
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_valid = (flat_ids >= 0) & (flat_ids < len(tokens))
    offsets = np.concatenate([[0], np.cumsum(is_valid)])[
        ids.offsets.to_numpy() - ids.offsets[0].as_py()
    ]
    tokens_by_doc = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens.take(flat_ids[is_valid])
    )
    return [pc.binary_join(tokens_by_doc, pa.scalar(b"" if readable else b" "))]
