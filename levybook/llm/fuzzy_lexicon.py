"""Fuzzy matching of words against lexicon terms by edit distance.

Each word's Levenshtein automaton is intersected with a trie of the terms: the trie is traversed from the root, and a
branch is pruned once the automaton has no active states. The automaton is stored as one bitmask of word positions per
edit count (Wu and Manber, 1992), so the automata of thousands of words advance in one vectorized operation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from levybook.llm.batches import Ragged, changes, lengths_to_offsets, concat_ranges

# Minimum term lengths for allowing one and two edits. Shorter terms would produce too many false positives.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# Word positions must fit in a 32-bit mask. Longer words exceed the allowed edit distance of every term.
MAX_WORD_LETTERS = 31
MAX_TERM_LETTERS = MAX_WORD_LETTERS - len(EDIT_LENGTH_THRESHOLDS)
WORDS_PER_BATCH = 2048


class Trie(NamedTuple):
    """A trie in breadth-first order. Each node has a letter, a term index or -1, and its subtree's max edits (`slack`)."""

    alphabet: np.ndarray
    letters: np.ndarray
    child_offsets: np.ndarray
    terms: np.ndarray
    slack: np.ndarray

    @classmethod
    def of_terms(cls, terms: Sequence[str]) -> "Trie":
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term has 1 to {MAX_TERM_LETTERS} letters")
        max_edits = {"": 0}
        for term in sorted(terms, key=len):
            max_edits.update(
                (term[:end], allowed_edits(len(term))) for end in range(len(term) + 1)
            )
        prefixes = sorted(max_edits, key=lambda prefix: (len(prefix), prefix))
        node_ids, term_ids = (
            {text: index for index, text in enumerate(texts)}
            for texts in (prefixes, terms)
        )
        alphabet, letters = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in prefixes], return_inverse=True
        )
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        return cls(
            alphabet,
            letters,
            lengths_to_offsets(np.bincount(parents, minlength=len(prefixes))) + 1,
            np.array([term_ids.get(prefix, -1) for prefix in prefixes]),
            np.array([max_edits[prefix] for prefix in prefixes]),
        )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if no term is within its allowed edits) and the edit distance.

        Ties are broken by the lowest term index.
        """
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            Ragged.of_texts(words).values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        letter_ids = np.full(self.alphabet[-1] + 2, len(self.alphabet))
        letter_ids[self.alphabet] = np.arange(len(self.alphabet))
        encoded_words = Ragged(
            letter_ids.take(code_points, mode="clip"), lengths_to_offsets(lengths)
        )

        terms = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        candidates = np.flatnonzero(lengths <= MAX_WORD_LETTERS)
        for start in range(0, len(candidates), WORDS_PER_BATCH):
            batch = candidates[start : start + WORDS_PER_BATCH]
            matches = self._intersect(encoded_words.take(batch))
            matches = matches[:, np.lexsort(matches)]
            term, edit_count, word = matches[:, changes(matches[2])]
            terms[batch[word]], edits[batch[word]] = term, edit_count
        return terms, edits

    def _intersect(self, words: Ragged) -> np.ndarray:
        """Return the term index, edit count and word index of every match."""
        num_words = len(words.lengths)
        row_size = len(self.alphabet) + 1
        letter_masks = np.zeros(num_words * row_size, np.uint32)
        bits = (
            2 << concat_ranges(np.zeros(num_words, np.int64), words.lengths)
        ).astype(np.uint32)
        np.add.at(letter_masks, words.rows * row_size + words.values, bits)
        accept_masks = (1 << words.lengths).astype(np.uint32)

        word = np.arange(num_words)
        node = np.zeros(num_words, np.int64)
        depth = 0
        states = [
            np.full(num_words, (2 << edits) - 1, np.uint32)
            for edits in range(self.slack[0] + 1)
        ]
        child_counts = np.diff(self.child_offsets)
        matches = [np.empty((3, 0), np.int64)]
        while len(word):
            fanout = child_counts[node]
            word = np.repeat(word, fanout)
            node = concat_ranges(self.child_offsets[node], fanout)
            depth = depth + 1
            prev_states = [np.repeat(state, fanout) for state in states]
            match_mask = letter_masks[word * row_size + self.letters[node]]
            states = [(prev_states[0] << 1) & match_mask]
            for fewer_edits, same_edits in zip(prev_states, prev_states[1:]):
                # Combine the match, deletion, substitution and insertion transitions.
                states.append(
                    (same_edits << 1) & match_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )
            max_edit_states = np.concatenate(states)[
                self.slack[node] * len(word) + np.arange(len(word))
            ]
            active = np.flatnonzero(max_edit_states & (2 * accept_masks[word] - 1))
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )
            terminals = np.flatnonzero(self.terms[node] >= 0)
            for edits, state in enumerate(states[: allowed_edits(depth) + 1]):
                accepted = terminals[
                    (state[terminals] & accept_masks[word[terminals]]) > 0
                ]
                matches.append(
                    np.stack(
                        [
                            self.terms[node[accepted]],
                            np.full(len(accepted), edits),
                            word[accepted],
                        ]
                    )
                )
        return np.concatenate(matches, axis=1)


def allowed_edits(term_length: int) -> int:
    return sum(term_length >= threshold for threshold in EDIT_LENGTH_THRESHOLDS)
