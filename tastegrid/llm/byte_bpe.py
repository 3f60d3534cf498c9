"""Vectorized byte-level BPE tokenization: pre-tokenization, merging and decoding."""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import sys
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tastegrid.llm.batches import from_binary_buffers, to_binary_buffers
from tastegrid.settings import require

# Character classes; 0 means not yet classified. Words are split where the class changes.
_LETTER, _NUMBER, _OTHER, _SPACE = range(1, 5)
# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

# Words up to this length are merged with vectorized operations, longer ones individually.
_SHORT_WORD_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max
_ID_BITS = 32


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 is unchanged, the rest start at U+0100."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary and merge table. `pairs` is sorted and aligned with `ranks`; `merged` is indexed by rank."""

    version: str
    pieces: pa.LargeBinaryArray
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a local `tokenizers` JSON file. The `version` combines the file stem and a content hash."""
        content = Path(path).read_bytes()
        spec = json.loads(content)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ["single_word", "lstrip", "rstrip"]
            ),
        ]
        is_bpe = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        ) == ("BPE", "ByteLevel", True)
        require(
            is_bpe and not any(unsupported_options),
            f"{path} is not a plain byte-level BPE tokenizer",
        )

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        pieces = {
            token_id: piece.translate(char_to_byte).encode("latin-1")
            for piece, token_id in vocab.items()
        }
        pieces |= {token_id: piece for piece, token_id in special_ids.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [
                *(vocab[left] << _ID_BITS | vocab[right] for left, right in merges),
                sys.maxsize,
            ]
        )
        return cls(
            version=f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}",
            pieces=pa.array(
                [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
                pa.large_binary(),
            ),
            special_ids=special_ids,
            byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs).astype(np.int32),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words as parallel arrays of word indices and token ids, ordered within each word.

        Starting from single bytes, the adjacent pair with the lowest rank is merged repeatedly, leftmost first.
        """
        data, offsets = to_binary_buffers(words)
        lengths = np.diff(offsets)
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            ids = self._merge_long(
                self.byte_ids[data[offsets[word_idx] : offsets[word_idx + 1]]]
            )
            results.append((np.full(len(ids), word_idx), ids))

        # Words with the same symbol count form a matrix. After one merge each, they stack with the next shorter words.
        max_length = int(lengths[lengths <= _SHORT_WORD_BYTES].max(initial=1))
        word_ids, symbols, ranks = np.zeros(0, np.int64), *np.zeros(
            (2, 0, max_length), np.int32
        )
        for width in range(max_length, 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            new_symbols = self.byte_ids[
                data[offsets[new_word_ids, None] + np.arange(width)]
            ]
            new_ranks = np.full_like(new_symbols, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_symbols[:, :-1], new_symbols[:, 1:])
            word_ids, symbols, ranks = map(
                np.concatenate,
                [(word_ids, new_word_ids), (symbols, new_symbols), (ranks, new_ranks)],
            )
            positions = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(ranks)), positions] == _NO_MERGE
            results.append((word_ids[is_done].repeat(width), symbols[is_done].ravel()))
            word_ids = word_ids[~is_done]
            symbols, ranks = self._merge_once(
                symbols[~is_done], ranks[~is_done], positions[~is_done]
            )
        return tuple(map(np.concatenate, zip(*results)))

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ends = id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        unknown = np.flatnonzero((ids < 0) | (ids >= len(self.pieces)))
        data, offsets = to_binary_buffers(self.pieces.take(np.delete(ids, unknown)))
        texts = from_binary_buffers(
            data, offsets[np.append(0, ends - np.searchsorted(unknown, ends))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << _ID_BITS | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE
        )

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at each row's position. `ranks` holds the rank of merging each symbol with the next."""
        rows = np.arange(len(symbols))
        width = symbols.shape[1] - 1
        symbols[rows, positions + 1] = self.merged[ranks[rows, positions]]
        keep_mask = np.arange(width + 1) != positions[:, None]
        symbols = symbols[keep_mask].reshape(len(rows), width)
        ranks = ranks[keep_mask].reshape(len(rows), width)
        for left in (positions - 1, positions):
            in_bounds = (left >= 0) & (left < width - 1)
            row, left = rows[in_bounds], left[in_bounds]
            ranks[row, left] = self._rank(symbols[row, left], symbols[row, left + 1])
        return symbols, ranks

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one word in O(n log n) using a min-heap of ranks over a linked list that ends in a sentinel."""
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE, _NO_MERGE]
        symbols = np.append(symbols, np.int32(-1))
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] == rank:
                right = next_pos[pos]
                symbols[pos], symbols[right], ranks[right] = (
                    self.merged[rank],
                    -1,
                    _NO_MERGE,
                )
                next_pos[pos] = next_pos[right]
                prev_pos[next_pos[pos]] = pos
                window = symbols[[prev_pos[pos], pos, next_pos[pos]]]
                for left, rank in zip(
                    (prev_pos[pos], pos), self._rank(window[:-1], window[1:]).tolist()
                ):
                    ranks[left] = rank
                    heapq.heappush(heap, (rank, left))
        return symbols[symbols >= 0]


class WordSplitter:
    """Pre-tokenizer that splits texts into words. BPE merges never cross word boundaries.

    A word is a special token, a contraction, a run of letters, numbers or other characters with its leading space, or
    a run of whitespace, excluding the last character if another word follows.
    """

    def __init__(self, tokenizer: ByteBpe) -> None:
        longest_first = sorted(tokenizer.special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split non-null texts into a flat array of words, and return it with each text's offset into that array."""
        data, offsets = to_binary_buffers(texts)
        content = data.tobytes()
        special_spans = [
            match.span()
            for span in pairwise(offsets)
            for match in self._special.finditer(content, *span)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, int)] = True
        is_lead_byte = np.append(data & 0xC0 != 0x80, False)
        code_points = np.frombuffer(content.decode().encode("utf-32-le"), np.uint32)
        is_boundary[is_lead_byte] = self._word_starts(
            code_points, is_boundary[is_lead_byte]
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return from_binary_buffers(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word, given the text and special token boundaries."""
        char_classes = self._kinds_of(code_points)
        is_space = char_classes == _SPACE
        is_start = is_boundary | (char_classes != np.roll(char_classes, 1)) & np.roll(
            code_points != ord(" "), 1
        )
        is_start |= is_space & ~np.roll(is_space | is_boundary, -1)
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[(matches + len(suffix) + 1) % len(code_points)] = True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters with `tokenizers` and cache the results, since Python's Unicode version may differ."""
        char_classes = self._kinds[code_points]
        if char_classes.all():
            return char_classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[char_classes == 0]).tolist():
            examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                kind
                for kind, example in examples.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]
