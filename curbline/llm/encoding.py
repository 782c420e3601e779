"""Batch tokenization that caches the token ids of each distinct word.

A byte-level BPE tokenizer pre-tokenizes text into words and never merges across word boundaries.
Splitting at a subset of those boundaries and encoding the pieces therefore gives the same ids as
encoding the whole text. Across a corpus, nearly every piece is a cache hit.
"""

import json
import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbline.llm.arrays import lengths_to_offsets, from_bytes, ranges, to_bytes

_MEMO_BYTES = 48 << 20
_PIECES_PER_CALL = 4096

_OTHER, _SPACE, _BREAK, _WIDE, _ALPHANUMERIC, _PUNCTUATION = range(6)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTES_BY_CLASS = {
    _SPACE: b" ",
    _BREAK: b"\t\n\v\f\r",
    _WIDE: bytes(range(0xC0, 0x100)).translate(None, _WHITESPACE_LEAD_BYTES),
    _ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
    _PUNCTUATION: string.punctuation.encode(),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)


def _find_word_starts(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the byte-level pre-tokenizer starts a word in any context.

    These are the last whitespace before a visible character, that character itself unless the
    whitespace is a plain space, and punctuation that follows a letter or digit.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    next_is_visible = (next_class >= _WIDE) & ~is_text_start[1:]
    is_word_start = np.zeros(len(data), bool)
    is_word_start[:-1] = (
        (current_class == _SPACE) | (current_class == _BREAK)
    ) & next_is_visible
    is_word_start[1:] |= (current_class == _BREAK) & next_is_visible
    is_word_start[1:] |= (current_class == _ALPHANUMERIC) & (next_class == _PUNCTUATION)
    return is_word_start


class Encoder:
    """A broadcastable ``tokenizers.Tokenizer`` wrapper that appends an end token to each text.

    Texts are encoded without splitting if the tokenizer is not plain byte-level BPE or if they
    contain an added token. Truncation and padding settings in the definition are ignored.
    """

    def __init__(self, definition: str, end_id: int):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._definition = definition
        self._end_id = end_id
        self._added = [token["content"] for token in config["added_tokens"]]
        self._cuts_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
            and not config["model"].get("dropout")
        )
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype(np.uint16 if max_token_id < 1 << 16 else np.uint32)
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._bounds = np.empty(0, self.dtype), np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into independently encodable pieces and return them with per-text offsets."""
        data, text_offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            is_boundary[:-1] |= _find_word_starts(data, is_boundary[:-1])
            for token in filter(
                data.tobytes().__contains__, map(str.encode, self._added)
            ):
                for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[
                        text_offsets[text_index] + 1 : text_offsets[text_index + 1]
                    ] = False
        piece_offsets = np.flatnonzero(is_boundary)
        return from_bytes(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _learn(self, pieces: pa.StringArray) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = pieces[start : start + _PIECES_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self.dtype))
            lengths.append(np.fromiter(map(len, batch_ids), np.int64))
        self._known = pa.concat_arrays([self._known, pieces])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _look_up(self, distinct_pieces: pa.StringArray) -> np.ndarray:
        """Return the cache index of each piece, tokenizing and caching any misses."""
        if self._known.nbytes + self._ids.nbytes + self._bounds.nbytes > _MEMO_BYTES:
            self._forget()
        piece_indices = (
            pc.index_in(self._known, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._known) + np.arange(is_miss.sum())
        self._learn(distinct_pieces.filter(is_miss))
        return cache_indices

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with the end token after each text, and per-text offsets."""
        pieces, piece_offsets = self._cut(texts)
        dict_array = pieces.dictionary_encode()
        cache_indices = self._look_up(dict_array.dictionary)
        codes = dict_array.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        offsets = lengths_to_offsets(lengths)[piece_offsets]
        ids = np.insert(
            self._ids[ranges(starts[codes], lengths)], offsets[1:], self._end_id
        )
        return ids, offsets + np.arange(len(offsets))
