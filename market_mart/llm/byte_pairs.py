"""Byte-level BPE: texts to token ids and back, with a local rank file.

Long texts are cut where the split pattern must end a match anyway (before white
space that follows other characters), so the ids equal those of the uncut text.
"""

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.llm.batches import row_values

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
SAFE_CUT = re.compile(r"\S(?=[ \n])")


@lru_cache(maxsize=4)
def encoding(ranks_path: str, pattern: str) -> tiktoken.Encoding:
    """The encoding of a rank file, built once per Python worker."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS):
    """Cut a text at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of a text column; strings of special tokens are ordinary text.

    Null and empty texts give an empty array. ``ranks_path`` must be readable on every executor.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def ids(texts: pa.Array) -> pa.Array:
        codec = encoding(ranks_path, pattern)
        rows = [
            np.concatenate([codec.encode_to_numpy(p, disallowed_special=()) for p in pieces(text or "")])
            for text in row_values(texts)
        ]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        flat = np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return ids(text)


def decode(ids: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The raw bytes (binary) that an array of token ids stands for; null gives empty bytes."""

    @F.arrow_udf(T.BinaryType())
    def raw(rows: pa.Array) -> pa.Array:
        codec = encoding(ranks_path, pattern)
        return pa.array((codec.decode_bytes(row or []) for row in row_values(rows)), pa.binary())

    return raw(ids)
