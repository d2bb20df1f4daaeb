"""Packing without mixing documents: power-of-two pieces of token ids.

A document's ids are cut into pieces whose lengths are the binary digits of its
length (whole sequences first).  Every piece is a sequence of its own and
pieces of one length form one bucket, so batches need no padding and attention
never crosses from one document into another.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm.shared import read_documents

MAX_TOKENS = 2048
END_ID = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
# Has an id of its own, the one after all merged tokens.
SPECIAL_TOKEN = "<|endoftext|>"

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

PIECE_SCHEMA = ("doc_id long, start long, length long, bucket int, doc_tokens long, "
                "ids binary")


@lru_cache(maxsize=2)
def _encoding(rank_path: str):
    import tiktoken

    with open(rank_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={SPECIAL_TOKEN: len(ranks)})


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, rank_path: str) -> np.ndarray:
    """The text's ids.

    The fast encoder gives up on some texts, such as a million spaces in a row;
    the slower one with the same vocabulary, whose file lies beside, reads those.
    """
    try:
        return _encoding(rank_path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        tokenizer = _tokenizer(rank_path.removesuffix(".tiktoken") + ".json")
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def piece_lengths(n: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Whole sequences, then the set bits of the rest, longest first."""
    whole, rest = divmod(n, max_tokens)
    bits = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return [max_tokens] * whole + bits


def _pieces(batches: Iterator[pa.RecordBatch], rank_path: str,
            max_tokens: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("bucket", pa.int32()), ("doc_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def flush(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)],
            schema=schema)

    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.append(token_ids(text.as_py() or "", rank_path), END_ID)
            data, start = ids.astype("<u4").tobytes(), 0
            for length in piece_lengths(len(ids), max_tokens):
                rows.append((doc_id, start, length, length.bit_length() - 1, len(ids),
                             data[4 * start:4 * (start + length)]))
                start += length
            held += len(data)
            if held > 8 << 20:
                yield flush(rows)
                rows, held = [], 0
        if rows:
            yield flush(rows)


def pack_documents(docs: DataFrame, rank_path: str | None = None,
                   max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece: its document, place, ids and sequence.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``bucket`` is the
    binary logarithm of the length.  ``<|endoftext|>`` in a text is one token.  A null text counts as empty and yields the
    end id alone; repeated rows are packed once each; other columns of ``docs``
    are ignored.  ``rank_path`` defaults to the 50k byte-level vocabulary in
    the folder that the environment variable TOKENIZER_DIR names.  No shuffle.
    """
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(lambda it: _pieces(it, path, max_tokens), PIECE_SCHEMA))
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with a checksum of its ids."""
    return pack_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "bucket")
