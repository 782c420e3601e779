"""Tests for single- and multi-level aggregation of packed count tables against a Counter."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from curbline.llm.count_tables import (
    Level,
    compute_corpus_totals,
    assemble_block_totals,
    pack_matrix,
    unpack,
)

BOUNDARY_KEYS = np.array([0, 2**63, 2**64 - 1], np.uint64)


def test_pack_unpack_round_trip():
    table = np.column_stack([BOUNDARY_KEYS, BOUNDARY_KEYS[::-1]])
    assert (unpack(pa.scalar(pack_matrix(table))) == table).all()


@pytest.mark.parametrize("fan_out", [3, 5, 100])
def test_returns_corpus_totals_per_block_and_flags_each_key_once(spark, fan_out):
    rng = np.random.default_rng(1)
    shared_keys = rng.integers(2**64, size=300, dtype=np.uint64)
    tables = {}
    expected_totals = Counter()
    for block in range(20):
        keys = np.union1d(rng.choice(shared_keys, 10 * block), BOUNDARY_KEYS)
        counts = rng.integers(2**40, size=len(keys), dtype=np.uint64)
        tables[block << 33] = np.column_stack([keys, counts])
        expected_totals.update(dict(zip(keys.tolist(), counts.tolist())))

    level = Level.first(len(tables), fan_out)
    flagged_keys = []
    partial_counts = pa.concat_tables(
        level.cut(block, table) for block, table in tables.items()
    )
    results = compute_corpus_totals(
        spark.createDataFrame(partial_counts), level
    ).toArrow()
    for block, table in tables.items():
        block_results = results.filter(pc.field("block") == block)
        actual_totals, flags = assemble_block_totals(block_results).T
        assert len(block_results) <= fan_out
        assert actual_totals.tolist() == [
            expected_totals[key] for key in table[:, 0].tolist()
        ]
        flagged_keys += table[flags == 1, 0].tolist()
    assert sorted(flagged_keys) == sorted(expected_totals)
