"""Word-level edit distance: locality-sensitive hashing and exact computation.

The hash family embeds edit distance in Hamming distance by a random walk (Chakraborty, Goldenberg
and Koucký, 2016) and samples positions of the embedding, as in Zhang and Zhang,
"EmbedJoin" (2017).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import mix64

WINDOW_WORDS = 64
TABLES_PER_WALK, PLACES_PER_TABLE = 4, 4
MAX_WALKS, TRIALS = 128, 1_000
_STEPS = 2 * WINDOW_WORDS
_WALKS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class WalkHasher:
    """Hashes word windows so that those within a small edit distance are likely to share a key.

    At each step, a walk emits the word at its pointer, then advances or stays based on a random
    bit derived from the word and the step. Walks over similar windows diverge at an edit and soon
    realign. Each hash table keys a window by one walk's output at a few sampled steps.
    """

    walks: int

    @classmethod
    def for_recall(cls, edit_share: float, recall: float) -> "WalkHasher":
        """Return a hasher with the fewest walks that achieve `recall` on randomly edited windows.

        The trials apply the full `edit_share` of edits. Recall is higher with fewer edits, and
        unedited windows always match.
        """
        rng, required_walks = np.random.default_rng(0), 1
        for length in (WINDOW_WORDS // 4, WINDOW_WORDS):
            originals = rng.integers(1, 2**63, (TRIALS, 2 * length), np.uint64)
            num_edits = math.ceil(edit_share * length)
            edited = np.stack(
                [
                    _apply_random_edits(words, length, num_edits, rng)
                    for words in originals
                ]
            )
            starts, lengths = np.arange(TRIALS) * length, np.full(TRIALS, length)
            original_keys, edited_keys = (
                cls(MAX_WALKS).keys(words.ravel(), starts, lengths, lengths)
                for words in (originals[:, :length], edited)
            )
            cumulative_recall = np.logical_or.accumulate(
                original_keys == edited_keys, axis=1
            ).mean(axis=0)
            if cumulative_recall[-1] < recall:
                raise ValueError(
                    f"a recall of {recall} is out of reach with {edit_share:.0%} edits"
                )
            required_walks = max(
                required_walks,
                int((cumulative_recall >= recall).argmax()) // TABLES_PER_WALK + 1,
            )
        return cls(required_walks)

    def keys(
        self,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        available: np.ndarray,
    ) -> np.ndarray:
        """Return one key per hash table for each window, padding it after `available` words."""
        batch_size = max(_WALKS_PER_BATCH // self.walks, 1)
        key_batches = [np.empty((0, self.walks * TABLES_PER_WALK), np.uint64)]
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            positions = np.arange(lengths[batch].max() + 1)
            windows = (
                word_hashes.take(starts[batch, None] + positions, mode="clip").astype(
                    np.uint32
                )
                | 1
            )
            windows[
                positions >= np.minimum(lengths[batch], available[batch])[:, None]
            ] = 0
            key_batches.append(self._sample(self._embed(windows), lengths[batch]))
        return np.concatenate(key_batches)

    def _embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted words, indexed by (step, window, walk). Walks stop at padding."""
        num_windows, width = windows.shape
        multipliers = (self._random(0, _STEPS).astype(np.uint32) | 1).T.copy()
        pointers = np.repeat(np.arange(num_windows) * width, self.walks).reshape(
            num_windows, self.walks
        )
        embedded = np.empty((2 * (width - 1), num_windows, self.walks), np.uint32)
        for step_words, step_multipliers in zip(embedded, multipliers):
            windows.take(pointers, out=step_words, mode="clip")
            pointers += (step_words * step_multipliers) >> 31
        return embedded

    def _sample(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash sampled steps of the embedding into one key per table.

        A walk takes about `2 * length` steps to traverse a window, so that range is sampled.
        """
        random_values = self._random(1, TABLES_PER_WALK * PLACES_PER_TABLE)
        steps = (random_values >> 48).astype(np.int64) * 2 * lengths[
            :, None, None
        ] >> 16
        window_idx = np.arange(len(lengths))[:, None, None]
        walk_idx = np.arange(self.walks)[:, None]
        sampled = embedded[steps, window_idx, walk_idx] + (
            lengths[:, None, None] << 32
        ).astype(np.uint64)
        return mix64(
            (sampled * (random_values | 1))
            .reshape(len(lengths), -1, PLACES_PER_TABLE)
            .sum(axis=2)
        )

    def _random(self, stream: int, per_walk: int) -> np.ndarray:
        """Return deterministic pseudorandom values per walk, independent of the number of walks."""
        counter = np.arange(self.walks * per_walk, dtype=np.uint64) + np.uint64(
            (stream + 1) << 32
        )
        return mix64(mix64(counter)).reshape(self.walks, per_walk)


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `pattern` in `text`.

    Uses the bit-vector algorithm of Myers (1999), with one bit per word of the pattern.
    """
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _apply_random_edits(
    words: np.ndarray, length: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly substitute, insert and delete within the first `length` words, then truncate."""
    edited = words.tolist()
    for pos in sorted(rng.choice(length, num_edits, replace=False), reverse=True):
        new_word = int(rng.integers(1, 2**63))
        edited[pos : pos + 1] = ([new_word], [new_word, edited[pos]], [])[
            rng.integers(3)
        ]
    return np.array(edited[:length], np.uint64)
