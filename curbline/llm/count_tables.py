"""Corpus-wide totals for the keys that each block of a corpus has counted.

A *table* has a line per key: its 64-bit hash, ascending, and then its counts. Its parts travel as
compressed values, which take a fraction of the bytes that a row per key would.

Each table is cut by hash range, the parts of one range are added up in one group, and the sums go
back to the tables that the parts came from. A table is never cut into more than ``fan_out`` parts.
Where there are more tables than that, the groups' sums are tables again, for a further level of
finer ranges. So at any corpus size a part holds many keys, a group holds about as much as one
table, and a key that all blocks have is added up level by level instead of in one task.
"""

import math
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from curbline.llm.arrays import lengths_to_offsets, find_run_offsets
from curbline.llm.tasks import ship_library

# With blocks of 8 MB, one level serves 32 GB of text and two serve 128 TB.
FAN_OUT = 4096
PARTS_SCHEMA = "block bigint, group bigint, lines binary"


def pack_matrix(matrix: np.ndarray) -> bytes:
    """A matrix of unsigned numbers: its layout, then its byte planes, compressed."""
    planes = np.ascontiguousarray(matrix, f"<u{matrix.itemsize}").view(np.uint8).T
    return bytes([matrix.shape[1], matrix.itemsize]) + zstandard.compress(
        planes.tobytes(), 1
    )


def unpack(value: pa.Scalar) -> np.ndarray:
    """The reverse of ``pack``."""
    packed = value.as_py()
    columns, size = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8)
    return planes.reshape(columns * size, -1).T.copy().view(f"<u{size}")


def _pack_ranges(matrix: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [pack_matrix(matrix[start:end]) for start, end in pairwise(bounds)], pa.binary()
    )


@dataclass(frozen=True)
class Level:
    """Groups by one digit, in base ``fan`` and worth ``stride``, of a key's range of hashes."""

    ranges: int
    fan: int
    stride: int

    @classmethod
    def first(cls, blocks: int, fan_out: int = FAN_OUT) -> "Level":
        """The coarsest of the levels that so many blocks need. No total depends on these sizes."""
        if fan_out < 2:
            raise ValueError("Tables must be cut into at least two parts.")
        levels = next(levels for levels in count(1) if fan_out**levels >= blocks)
        fan = min(fan_out, max(2, math.ceil(blocks ** (1 / levels))))
        return cls(fan**levels, fan, fan ** (levels - 1))

    def cut(self, block: int, table: np.ndarray, group: int | None = None) -> pa.Table:
        """A table as ``PARTS``, for the groups that differ from its own in this level's digit."""
        if group is None:
            group = xxh64_intdigest(str(block).encode()) % self.ranges
        digits = (
            ((table[:, 0] >> 32) * self.ranges >> 32).view(np.int64)
            // self.stride
            % self.fan
        )
        bounds = find_run_offsets(digits)
        parts = {
            "block": np.full(len(bounds) - 1, block),
            "group": group
            + (digits[bounds[:-1]] - group // self.stride % self.fan) * self.stride,
            "lines": _pack_ranges(table, bounds),
        }
        return pa.table(parts)


class _ShuffleGroup:
    """The parts that met in one group, and their distinct keys."""

    def __init__(self, parts: pa.Table):
        tables = [*map(unpack, parts["lines"])]
        self._addresses = parts.select(["block", "group"])
        self._lines = np.concatenate(tables)
        self._bounds = lengths_to_offsets([len(table) for table in tables])
        self.keys, self._key_of_line = np.unique(self._lines[:, 0], return_inverse=True)

    def sums(self) -> list[np.ndarray]:
        columns = self._lines.T[1:]
        return [
            np.bincount(self._key_of_line, counts).astype(np.uint64)
            for counts in columns
        ]

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Each part's address, with the totals of its keys. A key's mark goes to one part only."""
        heirs = np.empty(len(self.keys), np.int64)
        heirs[self._key_of_line] = np.arange(len(self._lines))
        lines = totals[self._key_of_line]
        lines[:, -1] = 0
        lines[heirs, -1] = totals[:, -1]
        return self._addresses.append_column("lines", _pack_ranges(lines, self._bounds))


def assemble_block_totals(answers: pa.Table) -> np.ndarray:
    """One block's rows of ``corpus_totals`` as a matrix, with a line for each line of its table."""
    return np.concatenate([*map(unpack, answers.sort_by("group")["lines"])]).view(
        np.int64
    )


def compute_corpus_totals(parts: DataFrame, level: Level) -> DataFrame:
    """Answer each of the parts that a level has cut with a row of the same block and group.

    For each key of the part, the answer's ``lines`` hold the totals of its counts and then a mark.
    The mark is 1 in just one of a key's answers, so the marked lines list every key's totals once.
    """
    finer = replace(level, stride=level.stride // level.fan)

    def answer(met: pa.Table) -> pa.Table:
        group = _ShuffleGroup(met)
        return group.answers(np.column_stack([*group.sums(), np.ones_like(group.keys)]))

    def pass_on(met: pa.Table) -> pa.Table:
        group = _ShuffleGroup(met)
        number = met["group"][0].as_py()
        return finer.cut(number, np.column_stack([group.keys, *group.sums()]), number)

    def pass_back(met: pa.Table, answers: pa.Table) -> pa.Table:
        return _ShuffleGroup(met).answers(assemble_block_totals(answers))

    ship_library(parts.sparkSession)
    groups = parts.groupBy("group")
    if level.stride == 1:
        return groups.applyInArrow(answer, PARTS_SCHEMA)
    answers = compute_corpus_totals(groups.applyInArrow(pass_on, PARTS_SCHEMA), finer)
    return groups.cogroup(answers.groupBy("block")).applyInArrow(
        pass_back, PARTS_SCHEMA
    )
