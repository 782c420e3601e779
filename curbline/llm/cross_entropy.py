"""Document scoring by cross-entropy difference between a target and a background model.

Implements the selection criterion of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). Both models are word bigram models with the same vocabulary and smoothing:

    P(word | previous) = (count(previous, word) + prior * P(word)) / (count(previous) + prior)
    P(word) = (count(word) + 1) / (tokens + vocabulary size)

The vocabulary and counts grow with the corpus, so they are never collected on a single node. Texts
are read once and materialized as encoded blocks. Each block first receives the corpus totals for
its words, which determine the vocabulary, and then the totals for its bigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from curbline.llm.arrays import (
    HASH_MULTIPLIER,
    LOWERCASE_TABLE,
    to_list_array,
    offsets_to_parent_indices,
    split_words,
    translate,
)
from curbline.llm.count_tables import (
    FAN_OUT,
    PARTS_SCHEMA,
    Level,
    compute_corpus_totals,
    assemble_block_totals,
    pack_matrix,
    unpack,
)
from curbline.llm.tasks import map_slices
from curbline.storage import materialize

PRIOR_WEIGHT = 500.0
BLOCK_BYTES = 8 << 20

# Reserved token ids for document boundaries and out-of-vocabulary words. Word ids follow them.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = range(3)
_RESERVED_HASHES = np.array(
    [xxh64_intdigest(sentinel) for sentinel in (b"", b" ")], np.uint64
)
# Count columns are stored in this order.
_MODELS = ("target", "background")

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, in_target array<boolean>, tokens binary, hashes binary"
)
_LOSSES_SCHEMA = "target_loss double, background_loss double"
_SCORES_SCHEMA = f"doc_id bigint, in_target boolean, n_tokens bigint, {_LOSSES_SCHEMA}"


@dataclass(frozen=True)
class _CorpusStats:
    """Vocabulary size and per-model counts of all tokens and of the two reserved tokens."""

    vocabulary_size: int
    tokens: np.ndarray
    reserved: np.ndarray


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of documents as one row. Frequent words get small ids, which compress well."""
    words = split_words(translate(docs["text"], LOWERCASE_TABLE))
    codes, hashes = words.hash_distinct()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    token_ids = np.argsort(frequency_order).astype(np.uint32) + _FIRST_WORD
    batch_offsets = np.array([0, len(docs)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(batch_offsets, docs["doc_id"]),
            "in_target": to_list_array(batch_offsets, docs["in_target"]),
            "tokens": [
                pack_matrix(
                    np.insert(token_ids[codes], words.bounds[1:], _BOUNDARY)[:, None]
                )
            ],
            "hashes": [
                pack_matrix(
                    np.append(_RESERVED_HASHES, hashes[frequency_order])[:, None]
                )
            ],
        }
    )


class _EncodedBlock:
    """A block of documents as token ids, with a mapping from token id to word hash."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["block"][0].as_py()
        self.tokens, self._hashes = (
            unpack(row[name][0]).ravel() for name in ("tokens", "hashes")
        )
        self.bounds = np.concatenate(
            [[0], np.flatnonzero(self.tokens == _BOUNDARY) + 1]
        )
        target_flags = row["in_target"][0].values.to_numpy(zero_copy_only=False)
        self.in_target = np.repeat(target_flags, np.diff(self.bounds))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct word hashes and each token id's index into them."""
        return np.unique(self._hashes, return_inverse=True)

    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct bigram hashes and the index of the bigram ending at each token."""
        hashes = self._hashes[self.tokens]
        hashes += np.roll(hashes, 1) * HASH_MULTIPLIER
        return np.unique(hashes, return_inverse=True)

    def apply_vocabulary(self, packed_totals: pa.Table, min_count: int) -> np.ndarray:
        """Replace rare words with the unknown token and return the corpus totals per token id."""
        totals = assemble_block_totals(packed_totals)[self.words()[1], : len(_MODELS)]
        is_rare = totals[:, 0] < min_count
        self.tokens[is_rare[self.tokens] & (self.tokens != _BOUNDARY)] = _UNKNOWN
        return totals

    def counts_in_document(self, values: np.ndarray) -> np.ndarray:
        """For each token, count the tokens in its document that have the same value."""
        keys = offsets_to_parent_indices(self.bounds) << 32 | values
        _, key_indices, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[key_indices]


def _build_count_table(
    keys: np.ndarray, key_indices: np.ndarray, in_target: np.ndarray
) -> np.ndarray:
    """Build a table of keys and per-model counts, given each occurrence's index into ``keys``."""
    indices_by_model = (key_indices[in_target], key_indices)
    counts = (
        np.bincount(indices, minlength=len(keys)).view(np.uint64)
        for indices in indices_by_model
    )
    return np.column_stack([keys, *counts])


def _compute_word_totals(blocks: DataFrame, level: Level) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            _EncodedBlock(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        ):
            (keys, key_indices), is_word = block.words(), block.tokens != _BOUNDARY
            table = _build_count_table(
                keys, key_indices[block.tokens[is_word]], block.in_target[is_word]
            )
            yield from level.cut(block.number, table).to_batches()

    return compute_corpus_totals(
        blocks.drop("doc_ids").mapInArrow(count_words, PARTS_SCHEMA), level
    )


def _compute_bigram_totals(
    blocks: DataFrame, word_totals: DataFrame, level: Level, min_count: int
) -> DataFrame:
    def count_bigrams(row: pa.Table, packed_totals: pa.Table) -> pa.Table:
        block = _EncodedBlock(row)
        block.apply_vocabulary(packed_totals, min_count)
        return level.cut(
            block.number, _build_count_table(*block.bigrams(), block.in_target)
        )

    cogrouped = blocks.groupBy("block").cogroup(word_totals.groupBy("block"))
    return compute_corpus_totals(
        cogrouped.applyInArrow(count_bigrams, PARTS_SCHEMA), level
    )


def _compute_corpus_stats(
    blocks: DataFrame, word_totals: DataFrame, min_count: int
) -> _CorpusStats:
    names = [
        "known",
        *(f"{model}_{kind}" for kind in ("words", "unknown") for model in _MODELS),
    ]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(names), np.int64)
        for rows in (
            unpack(part).view(np.int64) for batch in batches for part in batch["lines"]
        ):
            totals = rows[rows[:, -1] == 1, :-1]
            is_rare = totals[:, 0] < min_count
            sums += [
                (~is_rare).sum(),
                *totals.sum(axis=0),
                *totals[is_rare].sum(axis=0),
            ]
        yield pa.record_batch([*sums[:, None]], names)

    summaries = word_totals.mapInArrow(
        summarize_partition, ", ".join(f"{name} bigint" for name in names)
    )
    n_vocabulary_words, *sums = summaries.agg(
        *(zeroifnull(F.sum(name)) for name in names)
    ).first()
    word_counts, unknown_counts = np.reshape(sums, (2, len(_MODELS)))
    target_flags = blocks.select(explode("in_target").alias("in_target"))
    doc_counts = np.array(target_flags.agg(count_if("in_target"), count("*")).first())
    return _CorpusStats(
        n_vocabulary_words + _FIRST_WORD,
        word_counts + doc_counts,
        np.stack([doc_counts, unknown_counts]),
    )


def _compute_leave_one_out_losses(
    block: _EncodedBlock,
    packed_totals: pa.Table,
    stats: _CorpusStats,
    min_count: int,
    prior_weight: float,
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each model's mean loss per document, excluding that document's own counts."""
    word_parts, bigram_parts = (
        packed_totals.filter(pc.equal(packed_totals["order"], n)) for n in (1, 2)
    )
    word_totals = block.apply_vocabulary(word_parts, min_count)
    lengths = np.diff(block.bounds)
    word_totals[:_FIRST_WORD] = stats.reserved
    bigram_indices = block.bigrams()[1].astype(np.int32)
    doc_word_counts, doc_bigram_counts = map(
        block.counts_in_document, (block.tokens, bigram_indices)
    )
    bigram_totals = assemble_block_totals(bigram_parts)
    for model_index, model in enumerate(_MODELS):
        in_training_set = block.in_target | (model == "background")
        word_counts = (
            word_totals[block.tokens, model_index] - in_training_set * doc_word_counts
        )
        smoothed_total = stats.tokens[model_index] + stats.vocabulary_size
        probs = prior_weight * (word_counts + 1)
        probs /= smoothed_total - in_training_set * np.repeat(lengths, lengths)
        probs += (
            bigram_totals[bigram_indices, model_index]
            - in_training_set * doc_bigram_counts
        )
        context_counts = np.roll(word_counts, 1)
        context_counts[block.bounds[:-1]] = word_counts[block.bounds[1:] - 1]
        probs /= context_counts + prior_weight
        yield f"{model}_loss", -np.add.reduceat(
            np.log2(probs), block.bounds[:-1]
        ) / lengths


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    *,
    min_count: int = 2,
    prior_weight: float = PRIOR_WEIGHT,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score every row. A lower ``score`` means the text is more similar to the target documents.

    The target model is trained on the rows where ``in_target`` is true and the background model on
    all rows. Scoring is leave-one-out for both models, so a row gains no advantage from being in
    the target set. Returns ``doc_id``, ``in_target`` and ``n_tokens``, plus ``target_loss``,
    ``background_loss`` and their difference, ``score``, in bits per token.

    Tokens are the ASCII-lowercased words of a text plus an end-of-document token. The vocabulary
    contains every word that occurs at least ``min_count`` times in the target set. All other words
    are counted and scored as a single unknown token. Words and bigrams are identified by 64-bit
    hashes. ``block_bytes`` and ``fan_out`` limit the work per task and never affect scores.

    A null or blank text has only the end token, and long texts are not truncated. A null
    ``in_target`` is treated as false; with no target rows, the target model is uniform. Ids are
    only passed through, and duplicate rows are each counted. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_count < 1:
        raise ValueError("A word must occur in the target to be in the vocabulary.")
    in_target = coalesce(in_target, lit(False)).alias("in_target")
    docs = docs.select(col("doc_id").cast("bigint"), "text", in_target)
    blocks = map_slices(docs, _encode_block, _BLOCKS_SCHEMA, block_bytes)
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    level = Level.first(blocks.count(), fan_out)
    word_totals = materialize(_compute_word_totals(blocks, level))
    stats = _compute_corpus_stats(blocks, word_totals, min_count)
    bigram_totals = _compute_bigram_totals(blocks, word_totals, level, min_count)

    def score_block(row: pa.Table, packed_totals: pa.Table) -> pa.Table:
        block = _EncodedBlock(row)
        doc_columns = {
            "doc_id": row["doc_ids"][0].values,
            "in_target": row["in_target"][0].values,
            "n_tokens": np.diff(block.bounds),
        }
        return pa.table(
            doc_columns
            | dict(
                _compute_leave_one_out_losses(
                    block, packed_totals, stats, min_count, prior_weight
                )
            )
        )

    totals = word_totals.withColumn("order", lit(1)).union(
        bigram_totals.withColumn("order", lit(2))
    )
    scored = (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scored.withColumn("score", col("target_loss") - col("background_loss"))
