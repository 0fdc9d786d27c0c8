"""Byte-level BPE: texts to token ids and back, with a rank file of a public tokenizer.

The split pattern cuts a text into pieces, each encoded on its own. Long texts
are first cut at a single space between two letters: a piece never reaches
over such a space except to begin with it, so the ids are those of the whole
text while the encoder sees a bounded stretch at a time. One run without such
a space (a very long word) is encoded as a whole.

Null texts count as empty; an empty text has no ids and decodes to no bytes.
Rows are encoded one by one, whether texts or ids repeat or not.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import map_rows

# How the rank files expect texts to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

STRETCH = 1 << 16
_BOUNDARY = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
# White space as the split pattern knows it, many characters of it in a row.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
# Takes a text as one piece.
_WHOLE = r"(?s:.+)"


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut ``text`` after at least ``size`` characters each, only where no piece can reach over the cut."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encoded(text: str, split: tiktoken.Encoding, whole: tiktoken.Encoding) -> bytes:
    """Ids of ``text``; ``whole`` encodes what is one piece already."""
    parts, start = [], 0

    def add(encoding: tiktoken.Encoding, part: str) -> None:
        parts.append(encoding.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes())

    for space in _LONG_SPACE.finditer(text):
        for part in stretches(text[start : space.start()]):
            add(split, part)
        # The last character belongs to what follows.
        start = space.end() if space.end() == len(text) else space.end() - 1
        add(whole, text[space.start() : start])
    for part in stretches(text[start:]):
        add(split, part)
    return b"".join(parts)


def encode(docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``token_ids``): each text's ids as little-endian unsigned 32-bit integers in one binary value.

    ``rank_file`` defaults to the multilingual ranks in the folder that the
    environment variable TOKENIZER_DIR names. The file (under 1 MB) is read
    once and sent to the tasks.
    """
    ranks = _broadcast_ranks(docs, rank_file)

    def ids(split: tiktoken.Encoding, whole: tiktoken.Encoding, row_key, value: str | None) -> tuple:
        return row_key, encoded(value or "", split, whole)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    coded = map_rows(rows, ids, f"key {kind}, token_ids binary", lambda: (_encoding(ranks.value, pattern), _encoding(ranks.value, _WHOLE)))
    return coded.withColumnRenamed("key", key)


def decode(tokens: DataFrame, rank_file: str | None = None, *, key: str = "doc_id") -> DataFrame:
    """(``key``, ``token_ids``, ``decoded``): the raw bytes that the ids stand for, also where they cut a character."""
    ranks = _broadcast_ranks(tokens, rank_file)

    def raw(encoding: tiktoken.Encoding, row_key, packed: bytes | None) -> tuple:
        return row_key, packed, encoding.decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())

    rows = tokens.select(F.col(key).alias("key"), "token_ids")
    kind = rows.schema["key"].dataType.simpleString()
    decoded = map_rows(rows, raw, f"key {kind}, token_ids binary, decoded binary", lambda: (_encoding(ranks.value, SPLIT_PATTERN),))
    return decoded.withColumnRenamed("key", key)


def _broadcast_ranks(df: DataFrame, rank_file: str | None):
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
