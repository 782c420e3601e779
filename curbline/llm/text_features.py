"""Language-agnostic, document-level features for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.arrays import Parts, offsets_to_parent_indices, split_words, to_bytes

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "brackets": "()[]{}",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 12

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "word_length_variance",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "distinct_word_pairs",
    "line_length",
    "distinct_lines",
    "finished_lines",
)


def _byte_class_ratios(texts: pa.StringArray) -> dict[str, np.ndarray]:
    data, offsets = to_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    sizes = np.maximum(np.diff(offsets), 1)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))
        / sizes
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


class _TextAggregator:
    """Aggregate word-level or line-level values into per-text statistics."""

    def __init__(self, parts: Parts):
        self._owners = offsets_to_parent_indices(parts.bounds)
        self._sizes = np.maximum(parts.counts, 1)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, values, len(self._sizes)) / self._sizes

    def variety(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct-code ratio and its most common code's relative frequency."""
        num_codes = int(codes.max(initial=0)) + 1
        keys, counts = np.unique(self._owners * num_codes + codes, return_counts=True)
        text_idx = keys // num_codes
        max_counts = np.zeros(len(self._sizes), np.int64)
        np.maximum.at(max_counts, text_idx, counts)
        return (
            np.bincount(text_idx, minlength=len(max_counts)) / self._sizes,
            max_counts / self._sizes,
        )


def _word_features(words: Parts) -> dict[str, np.ndarray]:
    aggregator, (codes, vocab) = _TextAggregator(words), words.encode()
    lengths = pc.binary_length(words.values).to_numpy().astype(float)
    prev_codes = np.roll(codes, 1).astype(np.int64)
    prev_codes[words.bounds[:-1][words.counts > 0]] = len(vocab)
    distinct_word_ratio, top_word_ratio = aggregator.variety(codes)
    mean_length = aggregator.mean(lengths)
    return {
        "words": words.counts,
        "word_length": mean_length,
        "word_length_variance": aggregator.mean(lengths**2) - mean_length**2,
        "short_words": aggregator.mean(lengths <= _SHORT_WORD_BYTES),
        "long_words": aggregator.mean(lengths >= _LONG_WORD_BYTES),
        "distinct_words": distinct_word_ratio,
        "top_word": top_word_ratio,
        "distinct_word_pairs": aggregator.variety(prev_codes * len(vocab) + codes)[0],
    }


def _line_features(lines: Parts) -> dict[str, np.ndarray]:
    aggregator, (data, offsets) = _TextAggregator(lines), to_bytes(lines.values)
    return {
        "line_length": aggregator.mean(np.diff(offsets)),
        "distinct_lines": aggregator.variety(lines.encode()[0])[0],
        "finished_lines": aggregator.mean(
            np.isin(data[offsets[1:] - 1], list(b'.!?"'))
        ),
    }


def text_features(texts: pa.StringArray) -> np.ndarray:
    """Compute a row of ``FEATURES`` for each text independently. Empty texts yield all zeros."""
    lines = Parts.non_empty(pc.split_pattern(texts, "\n"))
    features = (
        _byte_class_ratios(texts)
        | _word_features(split_words(texts))
        | _line_features(lines)
    )
    return np.column_stack([features[name] for name in FEATURES])
