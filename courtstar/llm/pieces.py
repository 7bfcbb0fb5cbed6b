"""Tokenise documents, splitting only those that exceed the training sequence length."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from courtstar.functions import named
from courtstar.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    iter_weighted_slices,
)
from courtstar.llm.texts import (
    with_block_columns,
    let,
    repartition_small_input,
    sanitize_text,
)
from courtstar.llm.token_ids import (
    ID_DTYPE,
    ID_LIST_TYPE,
    pack_ids,
    find_safe_boundaries,
    build_text_encoder,
)

_WORDS_PER_PHRASE = 32
_BYTES_PER_CALL = 2_048


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2_048,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` for each piece.
    Text is encoded using a ``tokenizers`` JSON file, treating special token strings as plain text,
    and ``eos_token_id`` is appended. When a document is split, the first piece holds the remainder
    and all later pieces are full.

    Null or empty text yields one piece containing only ``eos_token_id``. Rows with null or
    duplicate ids are each processed. Empty input returns no rows, and other columns are ignored.
    """
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_ids(ids: Column, num_tokens: Column) -> Column:
        def build_piece(index: Column) -> Column:
            end = (num_tokens - 1) % capacity + 1 + index * capacity
            start = F.greatest(end - capacity, F.lit(0))
            token_ids = F.substring(
                ids, start * ID_DTYPE.itemsize + 1, (end - start) * ID_DTYPE.itemsize
            )
            span = named(start=start.cast("long"), length=(end - start).cast("long"))
            return F.struct(index.alias("piece"), *span, token_ids.alias("ids"))

        return F.transform(
            F.sequence(F.lit(0), ((num_tokens - 1) / capacity).cast("int")), build_piece
        )

    texts = repartition_small_input(docs).select(
        *named(doc_id=id_column, text=sanitize_text(text_column))
    )
    encoded = with_block_columns(
        texts,
        F.col("text"),
        "ids binary",
        lambda block: [encoder_bc.value.encode(block)],
    )
    with_eos = F.concat("ids", F.lit(np.array(eos_token_id, ID_DTYPE).tobytes()))
    pieces = let(
        with_eos,
        lambda ids: split_ids(ids, (F.length(ids) / ID_DTYPE.itemsize).cast("int")),
    )
    return encoded.select("doc_id", F.inline(pieces))


@dataclass
class _Encoder:
    definition: str

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_full_texts(texts: pa.Array) -> pa.Array:
            encodings = tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pack_ids(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )

        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        if (
            is_byte_level
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        ):
            return build_text_encoder(_build_word_encoder(tokenizer))
        return encode_full_texts


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a batch word encoder that recovers word boundaries from token byte lengths.

    The tokenizer has a fixed cost per string, so words are joined into phrases where that is safe.
    """
    token_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_lengths[token_id] = len(token)

    def encode_phrases(phrases: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return tokenizer.encode_batch_fast([phrases], **options)[0].ids

    def encode_words(words: pa.Array) -> pa.Array:
        data, word_offsets = get_bytes_and_offsets(words)
        is_phrase_boundary = ~find_safe_boundaries(data)[word_offsets]
        is_phrase_boundary[::_WORDS_PER_PHRASE] = is_phrase_boundary[-1] = True
        phrases = (
            to_binary_array(data, word_offsets[is_phrase_boundary])
            .view(pa.string())
            .to_pylist()
        )
        batches = iter_weighted_slices(
            np.diff(word_offsets[is_phrase_boundary]), _BYTES_PER_CALL
        )
        ids = np.fromiter(
            chain.from_iterable(encode_phrases(phrases[batch]) for batch in batches),
            np.uint32,
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    return encode_words
