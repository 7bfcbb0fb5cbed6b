"""Byte-level BPE encoding and decoding of a text column, using the ``transducer`` state machines.

Both run in a single pass without a shuffle. The vocabulary is broadcast, and each Python worker
caches the part of the transducer it has determinized for reuse in later tasks.

All functions add columns to the input, replacing any with the same name, so null or duplicate
document ids and other columns have no effect. Null text is treated as empty and produces no token
ids, null token ids decode to an empty string, long texts are not truncated, and an empty input
returns no rows.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.llm.split_pattern import split_pattern
from courtstar.llm.texts import (
    with_block_columns,
    repartition_small_input,
    sanitize_text,
)
from courtstar.llm.token_ids import ID_DTYPE, ID_LIST_TYPE, build_text_encoder
from courtstar.llm.transducer import MergeTransducer, Utf8StreamDecoder

_IDS_PER_STEP = 4_096


class BytePairCodec:
    """BPE codec for a byte-string vocabulary whose ranks are both merge order and token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.pattern = split_pattern()

    def __getstate__(self) -> dict:
        """Serialize only the ranks and the pattern; each process rebuilds its own lookup tables."""
        return {"ranks": self.ranks, "pattern": self.pattern}

    @classmethod
    def load(cls, path: str) -> BytePairCodec:
        """Load a local vocabulary file with one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes a batch of texts to token ids."""
        transducer = MergeTransducer(self.ranks)
        pretokenize = re.compile(self.pattern).findall

        def encode_word(word: str) -> list[int]:
            return [
                rank
                for piece in pretokenize(word)
                for rank in transducer.encode(piece.encode())
            ]

        return build_text_encoder(
            lambda words: pa.array(map(encode_word, words.to_pylist()), ID_LIST_TYPE)
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token ids to text. Unknown ids decode to U+FFFD."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield decoder.feed(b"".join(self._tokens.take(ids, mode="clip").tolist()))
        yield decoder.finish()

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode a batch of packed token id sequences to texts."""
        texts = []
        for ids in (np.frombuffer(value, ID_DTYPE) for value in packed_ids.to_pylist()):
            chunks = (
                ids[start : start + _IDS_PER_STEP]
                for start in range(0, len(ids), _IDS_PER_STEP)
            )
            texts.append("".join(self.decode_stream(chunks)))
        return texts

    @cached_property
    def _tokens(self) -> np.ndarray:
        tokens = np.full(max(self.ranks.values()) + 2, "�".encode(), object)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens


def encode(
    docs_df: DataFrame, codec: BytePairCodec, *, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column of token ids. Special token strings are encoded as ordinary text."""
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> list:
        return [broadcast_codec.value.encode(texts)]

    return with_block_columns(
        repartition_small_input(docs_df),
        sanitize_text(text_column),
        "ids binary",
        encode_batch,
    )


def decode(
    df: DataFrame, codec: BytePairCodec, *, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` text column. An incomplete UTF-8 sequence decodes to U+FFFD."""
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(ids: pa.Array) -> list:
        return [broadcast_codec.value.decode(ids)]

    return with_block_columns(
        df, F.coalesce(ids_column, F.lit(b"")), "decoded string", decode_batch
    )


def round_trip(
    docs_df: DataFrame, codec: BytePairCodec, *, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: pa.Array) -> list:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)]

    schema = "ids binary, decoded string"
    return with_block_columns(
        repartition_small_input(docs_df),
        sanitize_text(text_column),
        schema,
        round_trip_batch,
    )
