"""Arrow batches read a few rows at a time, so that a worker never holds all their Python values."""

from collections.abc import Iterator

import pyarrow as pa

ROWS_AT_ONCE = 128


def row_lists(column: pa.Array, rows: int = ROWS_AT_ONCE) -> Iterator[list]:
    """The values of a column in lists of up to ``rows``."""
    for start in range(0, len(column), rows):
        yield column.slice(start, rows).to_pylist()


def row_values(column: pa.Array) -> Iterator:
    """The values of a column, one by one."""
    for part in row_lists(column):
        yield from part
