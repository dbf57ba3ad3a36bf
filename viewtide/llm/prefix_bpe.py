"""Count the byte-pair encoding (BPE) tokens of every prefix of a word, by dynamic programming over its bytes.

The table stores the last token of each prefix's encoding; the prefix's count is one more than that of the
prefix preceding this token. Each new byte starts as a single-byte token and merges leftward. Until it
does, the bytes to its left merge exactly as they would without it, so its possible left neighbours are
the last token of their prefix and, recursively, that token's right parts, each until it is merged into its
parent. Which one it merges with depends only on that last token, so the result is precomputed for all pairs.

Token ids follow the order in which tokens can be created: the 256 bytes, the 256 end-of-word
bytes, and then the merges by rank.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from viewtide.llm.batches import lengths_to_offsets, concat_ranges, slice_by_weight

_WORD_END, _FIRST_MERGE, _NONE = 256, 512, -1
# With fewer unfinished words than this, a Python loop is faster than vectorized operations.
_MIN_LOCKSTEP_WORDS = 32
_STEP_BYTES = 200_000
_PAGE_BITS = 6


class MergeTable:
    """Merge rules of a byte-level BPE vocabulary that marks the last token of each word with ``suffix``."""

    def __init__(self, merges: Sequence[Sequence[str]], suffix: str):
        alphabet = _byte_level_alphabet()
        tokens = [
            *alphabet,
            *(char + suffix for char in alphabet),
            *(left + right for left, right in merges),
        ]
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        parts = np.array(
            [[token_to_id[part] for part in merge] for merge in merges], np.int64
        ).reshape(-1, 2)
        if (
            len(token_to_id) < len(tokens)
            or (parts.max(axis=1) >= np.arange(_FIRST_MERGE, len(tokens))).any()
        ):
            raise ValueError("every token must come from one merge of earlier tokens")
        lengths = [1] * _FIRST_MERGE
        for left, right in parts.tolist():
            lengths.append(lengths[left] + lengths[right])
        self._size = len(tokens)
        self._lengths = np.array(lengths)
        self._right_parts = np.append(np.full(_FIRST_MERGE, _NONE), parts[:, 1])
        self._pairs = parts[:, 0] * self._size + parts[:, 1]
        self._outcomes = _PagedMergeLookup(parts[:, 0], self._right_parts)

    def prefix_counts(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each byte of the concatenated words, return the token count its word would have if it ended there."""
        offsets = lengths_to_offsets(lengths)
        batches = slice_by_weight(lengths, _STEP_BYTES)
        return np.concatenate(
            [
                self._solve(
                    words[offsets[batch.start] : offsets[batch.stop]], lengths[batch]
                )
                for batch in batches
            ]
        )

    def _solve(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        # Each word has one slot for its empty prefix, followed by one per byte.
        data = np.insert(words, lengths_to_offsets(lengths)[:-1], 0).astype(np.int64)
        starts = lengths_to_offsets(lengths + 1)[:-1]
        last_tokens = np.full(len(data), _NONE)
        counts = np.zeros(len(data), np.int32)
        unfinished = np.flatnonzero(lengths)
        prefix_len = 0
        while len(unfinished) >= _MIN_LOCKSTEP_WORDS:
            prefix_len += 1
            slots = starts[unfinished] + prefix_len
            last_tokens[slots] = tokens = self._grow(data[slots], slots, last_tokens)
            counts[slots] = counts[slots - self._lengths[tokens]] + 1
            unfinished = unfinished[lengths[unfinished] > prefix_len]
        for word in unfinished:
            span = slice(starts[word], starts[word] + lengths[word] + 1)
            last_tokens[span], counts[span] = self._finish(
                data[span].tolist(),
                last_tokens[span].tolist(),
                counts[span].tolist(),
                prefix_len,
            )
        slots = concat_ranges(starts + 1, lengths)
        return (
            counts[
                slots
                - self._lengths[self._grow(data[slots] + _WORD_END, slots, last_tokens)]
            ]
            + 1
        )

    def _grow(
        self, tokens: np.ndarray, slots: np.ndarray, last_tokens: np.ndarray
    ) -> np.ndarray:
        """Merge the tokens ending at ``slots`` with their left neighbours until no merge applies."""
        active, current = np.arange(len(tokens)), tokens
        while len(active):
            merged = self._outcomes.of(
                last_tokens[slots - self._lengths[current]], current
            )
            (hits,) = (merged != 0).nonzero()
            active = active[hits]
            slots = slots[hits]
            current = merged[hits].astype(np.int64)
            tokens[active] = current
        return tokens

    def _finish(
        self,
        data: list[int],
        last_tokens: list[int],
        counts: list[int],
        prefix_len: int,
    ) -> tuple[list[int], list[int]]:
        """Apply the same recurrence to the remaining bytes of a single word, in a scalar loop."""
        merges, lengths, right_parts = self._as_lists
        for slot in range(prefix_len + 1, len(data)):
            current, token = _NONE, data[slot]
            while token != current:
                current = token
                neighbour = last_tokens[slot - lengths[token]]
                rank_limit = self._size
                while neighbour != _NONE:
                    if (
                        merged := merges.get(
                            neighbour * self._size + current, self._size
                        )
                    ) < rank_limit:
                        token = merged
                    neighbour, rank_limit = right_parts[neighbour], neighbour
            last_tokens[slot], counts[slot] = token, counts[slot - lengths[token]] + 1
        return last_tokens, counts

    @cached_property
    def _as_lists(self) -> tuple[dict[int, int], list[int], list[int]]:
        merges = {
            pair: token_id
            for token_id, pair in enumerate(self._pairs.tolist(), _FIRST_MERGE)
        }
        return merges, self._lengths.tolist(), self._right_parts.tolist()


class _PagedMergeLookup:
    """Lookup table of each token's earliest merge with the preceding last token or one of its right parts.

    The matrix is sparse, so it is stored in pages, and all pages without a merge share one empty page.
    """

    def __init__(self, left_parts: np.ndarray, right_parts: np.ndarray):
        vocab_size = len(right_parts)
        suffix_chains = [np.arange(vocab_size)]
        while suffix_chains[-1].max() >= _FIRST_MERGE:
            suffix_chains.append(
                np.where(
                    suffix_chains[-1] < _FIRST_MERGE,
                    suffix_chains[-1],
                    right_parts[suffix_chains[-1]],
                )
            )
        # Tokens with a common suffix share merges, so sorting them together fills fewer pages.
        last_tokens = np.lexsort(suffix_chains)
        last_tokens = last_tokens[suffix_chains[-1][last_tokens] < _WORD_END]
        right_tokens = np.unique(right_parts[_FIRST_MERGE:])
        width = ((len(last_tokens) >> _PAGE_BITS) + 1) << _PAGE_BITS
        # Row 0 stays empty for tokens that never merge leftward, and column 0 for the start of a word.
        self._rows = np.zeros(vocab_size, np.int64)
        self._columns = np.zeros(vocab_size + 1, np.int64)
        self._rows[right_tokens] = np.arange(1, len(right_tokens) + 1) * width
        self._columns[last_tokens] = np.arange(1, len(last_tokens) + 1)

        last_tokens, merged = _find_eligible_merges(
            last_tokens, left_parts, right_parts
        )
        cells = self._rows[right_parts[merged]] + self._columns[last_tokens]
        used_pages = np.flatnonzero(np.bincount(cells >> _PAGE_BITS))
        self._pages = np.zeros(
            ((len(right_tokens) + 1) * width) >> _PAGE_BITS,
            np.min_scalar_type(len(used_pages)),
        )
        self._pages[used_pages] = np.arange(1, len(used_pages) + 1)
        earliest = np.full((len(used_pages) + 1) << _PAGE_BITS, vocab_size)
        np.minimum.at(earliest, self._places(cells), merged)
        self._merged = np.where(earliest < vocab_size, earliest, 0).astype(
            np.min_scalar_type(vocab_size)
        )

    def of(self, last_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the merged token for each pair, or 0 if no merge applies."""
        return self._merged.take(
            self._places(self._rows[tokens] + self._columns[last_tokens])
        )

    def _places(self, cells: np.ndarray) -> np.ndarray:
        pages = self._pages.take(cells >> _PAGE_BITS).astype(np.int64)
        return pages << _PAGE_BITS | cells & ((1 << _PAGE_BITS) - 1)


def _find_eligible_merges(
    last_tokens: np.ndarray, left_parts: np.ndarray, right_parts: np.ndarray
) -> np.ndarray:
    """Return a two-row array pairing each last token with its eligible merges.

    A merge is eligible if its left part is the token itself, or a right part not yet merged into its parent.
    """
    vocab_size, eligible = len(right_parts), []
    merges_by_left = np.sort(
        left_parts * vocab_size + np.arange(_FIRST_MERGE, vocab_size)
    )
    neighbours, rank_limits = last_tokens, vocab_size
    while len(last_tokens):
        starts = np.searchsorted(merges_by_left, neighbours * vocab_size)
        counts = (
            np.searchsorted(merges_by_left, neighbours * vocab_size + rank_limits)
            - starts
        )
        eligible.append(
            np.stack(
                [
                    np.repeat(last_tokens, counts),
                    merges_by_left[concat_ranges(starts, counts)] % vocab_size,
                ]
            )
        )
        last_tokens = last_tokens[neighbours >= _FIRST_MERGE]
        rank_limits = neighbours[neighbours >= _FIRST_MERGE]
        neighbours = right_parts[rank_limits]
    return np.hstack(eligible)


def _byte_level_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, and the rest to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
