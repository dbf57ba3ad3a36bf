"""Compute exact token counts for every prefix of a text, for a lowercasing BPE tokenizer with an end-of-word suffix."""

import json
import re
import sys
import unicodedata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from viewtide.llm.batches import lengths_to_offsets, concat_ranges, slice_by_weight
from viewtide.llm.prefix_bpe import MergeTable

# Pre-tokenization and normalization rules of the supported tokenizers.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT = {"Regex": "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNKNOWN, _SPACE, _LETTER, _DIGIT, _SYMBOL = range(5)
# The only character that lowercases to two characters.
_DOTTED_I = "İ"
_MAX_REMEMBERED_CHARS = 4_000_000
# Batch size in characters, small enough for the arrays to fit in the CPU cache.
_RUN_CHARS = 1 << 16
# Cached words are looked up by hash slot. A word evicted by a collision is recomputed.
_SLOT_BITS = 22
_ODD_MULTIPLIER = 0x9E3779B1
# Flag bit for the last character of a word. No code point uses this bit.
_LAST = np.uint32(1 << 21)


class Vocabulary(NamedTuple):
    """A parsed tokenizer file: its merges, its special tokens, and the remaining configuration as JSON."""

    merges: MergeTable
    specials: list[str]
    rules: str


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raises ValueError if counts wouldn't be exact for this kind of tokenizer."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [(step["type"], step.get("pattern")) for step in pre_tokenizers]
        == [("Split", _SPLIT), ("ByteLevel", None)]
        and not any(
            pre_tokenizers[1][option] for option in ("add_prefix_space", "use_regex")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("normalized", "lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            f"{path} isn't a lower-casing byte-pair tokenizer with word ends"
        )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    rules = json.dumps(
        spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
    )
    return Vocabulary(
        MergeTable(merges, model["end_of_word_suffix"]),
        [token["content"] for token in added_tokens],
        rules,
    )


class _CacheLookupResult(NamedTuple):
    """The result of looking up a text's words in the cache.

    ``steps`` holds per-character token count deltas and is invalid where ``is_new`` marks a cache miss.
    ``chars``, ``lengths`` and ``slots`` describe the uncached words.
    """

    steps: np.ndarray
    is_new: np.ndarray
    chars: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray


class PrefixCounter:
    """Builds prefix token count tables for one task, keeping per-word results in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._rules = Tokenizer.from_str(vocabulary.rules)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._lowered = np.zeros(sys.maxunicode + 1, "<u4")
        self._powers = self._inverse_powers = np.zeros(0, np.uint32)
        self._forget()

    def tables(self, texts: list[str]) -> list[tuple[str, np.ndarray]]:
        """Return each NFC-normalized text with the token counts of its first 0, 1, 2, ... characters."""
        split_texts = [
            [_normalize_nfc(part) for part in self._specials.split(text)]
            for text in texts
        ]
        # An incomplete special token is tokenized as ordinary text, together with the text before it.
        segments_by_text = [
            ["".join(parts[start : start + 2]) for start in range(0, len(parts), 2)]
            for parts in split_texts
        ]
        segment_tables = iter(
            self._plain_tables(
                [segment for segments in segments_by_text for segment in segments]
            )
        )
        tables = []
        for segments in segments_by_text:
            pieces, total = [np.zeros(1, np.int32)], 0
            for segment in segments[:-1]:
                table = next(segment_tables) + total
                total = table[-1] = table[self._specials.search(segment).start()] + 1
                pieces.append(table[1:])
            table = next(segment_tables)
            tables.append(
                (
                    "".join(segments),
                    np.concatenate([*pieces, table[1:] + total]) if total else table,
                )
            )
        return tables

    def _plain_tables(self, texts: list[str]) -> list[np.ndarray]:
        expanded_texts = [text.replace(_DOTTED_I, _DOTTED_I.lower()) for text in texts]
        deltas = self._steps_of(expanded_texts)
        tables, start = [], 0
        for text, expanded in zip(texts, expanded_texts):
            table = deltas[start : start + len(expanded) + 1].cumsum(dtype=np.int32)
            if len(expanded) > len(text):
                table = table[
                    lengths_to_offsets(1 + (_code_points(text) == ord(_DOTTED_I)))
                ]
            tables.append(table)
            start += len(expanded) + 1
        return tables

    def _steps_of(self, texts: list[str]) -> np.ndarray:
        """Return the token count delta at each character of the concatenated texts, each preceded by a space."""
        if self._remembered > _MAX_REMEMBERED_CHARS:
            self._forget()
        batches = [
            " ".join(texts[span])
            for span in slice_by_weight(
                np.array([len(text) + 1 for text in texts]), _RUN_CHARS
            )
        ]
        deltas, is_new, chars, lengths, slots = map(
            np.concatenate, zip(*map(self._recall, batches or [""]))
        )
        if len(lengths):
            deltas[is_new] = self._learn(chars, lengths, slots)
        return deltas

    def _recall(self, text: str) -> _CacheLookupResult:
        """Prepend a space to the text and look up its words in the cache.

        Every character is compared, so hash collisions can't produce false hits.
        """
        kinds, chars = self._classify(_code_points(f" {text}  "))
        is_boundary = _find_word_boundaries(chars, kinds)
        in_word = kinds != _SPACE
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word)
        marked_chars = chars * in_word
        marked_chars[ends] |= _LAST
        slots = self._slots(marked_chars, starts, ends)
        bounds = np.concatenate([[0], starts, [len(chars)]])
        cache_indices = np.repeat(
            np.append(0, self._places.take(slots) - starts), bounds[1:] - bounds[:-1]
        )
        cache_indices += np.arange(len(chars))
        deltas = self._steps.take(cache_indices, mode="clip") * in_word
        mismatches = (
            self._chars.take(cache_indices, mode="clip") != marked_chars
        ) & in_word
        # Only the first of several consecutive mismatches within a word is needed.
        mismatches[1:] &= is_boundary[1:-1] | ~mismatches[:-1]
        misses = np.flatnonzero(
            np.bincount(np.searchsorted(ends, np.flatnonzero(mismatches))) > 0
        )
        lengths = ends[misses] + 1 - starts[misses]
        is_new = np.zeros(len(chars), bool)
        new_char_indices = concat_ranges(starts[misses], lengths)
        is_new[new_char_indices] = True
        return _CacheLookupResult(
            deltas[:-2], is_new[:-2], chars[new_char_indices], lengths, slots[misses]
        )

    def _slots(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute each word's cache slot from a polynomial hash of its characters."""
        if len(self._powers) < len(chars):
            factors = _ODD_MULTIPLIER, pow(_ODD_MULTIPLIER, -1, 1 << 32)
            powers = (
                np.full(len(chars), factor, np.uint32).cumprod(dtype=np.uint32)
                for factor in factors
            )
            self._powers, self._inverse_powers = powers
        prefix_sums = np.cumsum(chars * self._powers[: len(chars)], dtype=np.uint32)
        before_starts = starts - 1
        return (
            (prefix_sums.take(ends) - prefix_sums.take(before_starts))
            * self._inverse_powers.take(before_starts)
        ) >> (32 - _SLOT_BITS)

    def _learn(
        self, chars: np.ndarray, lengths: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Compute, cache and return the per-character token count deltas of the concatenated words."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * chars.itemsize),
            pa.py_buffer(chars),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).dictionary_encode()
        deltas, word_starts = self._solve(words.dictionary)
        start = self._remembered
        stop = self._remembered + len(deltas)
        if stop > len(self._steps):
            self._chars, self._steps = (
                np.pad(cached[:start], (0, len(deltas)))
                for cached in (self._chars, self._steps)
            )
        self._chars[start:stop] = np.frombuffer(
            words.dictionary.buffers()[2], chars.dtype, len(deltas)
        )
        self._chars[np.append(start + word_starts[1:], stop) - 1] |= _LAST
        self._steps[start:stop], self._remembered = deltas, stop
        word_starts = word_starts[words.indices.to_numpy()]
        self._places[slots] = start + word_starts
        return deltas[concat_ranges(word_starts, lengths)]

    def _solve(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token count deltas of UTF-32 words, and each word's start offset."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() // 4)
        text = words.buffers()[2][: 4 * offsets[-1]].to_pybytes().decode("utf-32-le")
        utf8_bytes = np.frombuffer(text.encode(), np.uint8)
        char_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        counts = self._merges.prefix_counts(utf8_bytes, np.diff(char_offsets[offsets]))[
            char_offsets[1:] - 1
        ]
        # A two-letter contraction truncated after its first letter is two words: the apostrophe and that letter.
        long_contractions = pa.array(
            [word.encode("utf-32-le") for word in _CONTRACTIONS if len(word) == 3],
            words.type,
        )
        word_starts = offsets[:-1]
        counts[
            word_starts[
                pc.is_in(words, long_contractions).to_numpy(zero_copy_only=False)
            ]
            + 1
        ] = 2
        deltas = np.diff(counts, prepend=0)
        deltas[word_starts] = counts[word_starts]
        return deltas.astype(np.int16), word_starts

    def _forget(self) -> None:
        # Each slot holds its word's offset into the cached characters. Offset 0 is a sentinel that matches no word.
        self._places, self._remembered = np.zeros(1 << _SLOT_BITS, np.uint32), 1
        self._chars, self._steps = (
            np.zeros(1 + _MAX_REMEMBERED_CHARS, dtype)
            for dtype in (np.uint32, np.int16)
        )
        self._chars[0] = ~np.uint32(0)

    def _classify(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's kind and lowercase form.

        Both come from the tokenizer, because its Unicode version may differ from Python's.
        """
        chars = chars.astype(np.intp)
        kinds = self._kinds.take(chars)
        if kinds.min() != _UNKNOWN:
            return kinds, self._lowered.take(chars)
        split = self._rules.pre_tokenizer.pre_tokenize_str
        for code in np.unique(chars[kinds == _UNKNOWN]).tolist():
            char = self._rules.normalizer.normalize_str(chr(code))
            matching_kinds = (
                kind
                for kind, probe in ((_LETTER, "a"), (_SYMBOL, "!"))
                if len(split(probe + char)) == 1
            )
            self._kinds[code], self._lowered[code] = (
                next(matching_kinds, _DIGIT) if split(char) else _SPACE
            ), ord(char)
        return self._kinds.take(chars), self._lowered.take(chars)


def _find_word_boundaries(chars: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Flag the start of each word and whitespace run, and the end of input. ``chars`` must end with two spaces."""
    is_boundary = np.concatenate(
        [[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT), [True]]
    )
    apostrophes = np.flatnonzero((chars == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[chars[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return is_boundary


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
