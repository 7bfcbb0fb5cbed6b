"""Test the BPE transducer against tiktoken, and decoding against Python's UTF-8 decoder."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from courtstar.llm.bpe import BytePairCodec, decode, encode, round_trip
from courtstar.llm.corpus import get_tokenizer_path
from courtstar.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from tests.tables import create_df

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)

# Pre-tokenization pattern of the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "ab sSt'ld1٣!\n\t\r\x0b\x1c\x85\xa0   　é€あ😀"


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def codec(request):
    return BytePairCodec.load(get_tokenizer_path(f"{request.param}.tiktoken"))


def test_token_ids_match_tiktoken_on_random_texts(codec):
    rng = random.Random(10)
    tokens = [token.decode(errors="ignore") for token in codec.ranks]
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(12))) for _ in range(5_000)
    ]
    texts += [
        "".join(rng.choices(tokens, k=6)).replace(" ", "", 3) for _ in range(1_000)
    ]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        *(char * 5_001 for char in "a=- \n0"),
        "ab" * 3_000,
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_reference_encoder(codec.ranks), texts))
    assert codec.decode(ids) == texts


def test_character_classes_match_tiktoken():
    # Every byte merges with a preceding prefix, so the ids show whether both are in one pre-token.
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = [*range(0xD800), *range(0xE000, 0x40000), 0xE0001, 0x10FFFF]
    prefixed = [
        "a{0}\n1{0}\n!{0}\n".format(chr(code_point)) for code_point in code_points
    ]
    texts = [
        "".join(prefixed[start : start + 256]) for start in range(0, len(prefixed), 256)
    ]
    ids = BytePairCodec(ranks).encode(pa.array(texts)).to_pylist()
    reference_encode = make_reference_encoder(ranks)
    assert [
        text[1]
        for text, actual in zip(texts, ids, strict=True)
        if actual != reference_encode(text)
    ] == []


@deterministic_settings
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=40),
)
def test_any_merge_order_matches_tiktoken_with_small_state_limit(merged_tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {
        token.encode(): rank for rank, token in enumerate(merged_tokens, start=256)
    }
    transducer = MergeTransducer(ranks, max_states=4)
    ids = np.array(transducer.encode(text.encode()), "<u4")
    assert ids.tobytes() == make_reference_encoder(ranks)(text)
    assert transducer.state_count <= 4


def test_state_count_does_not_grow_with_input_length(codec):
    transducer = MergeTransducer(codec.ranks)
    transducer.encode(b"=" * 1_000)
    baseline_count = transducer.state_count
    transducer.encode(b"=" * 200_000)
    assert transducer.state_count == baseline_count < 300


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_chunked_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token(codec):
    id_chunks = [[codec.ranks[bytes([byte])]] for byte in "a😀é".encode()]
    assert list(codec.decode_stream(id_chunks)) == ["a", "", "", "", "😀", "", "é", ""]
    assert "".join(codec.decode_stream([*id_chunks[:3], [10**6]])) == "a��"


def test_edge_case_rows_round_trip(spark, codec):
    docs = documents(spark, make_edge_case_rows())
    reference_encode = make_reference_encoder(codec.ranks)
    expected = [
        (doc_id, reference_encode(text), text or "", "score")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    for result in (round_trip(docs, codec), decode(encode(docs, codec), codec)):
        assert_same_rows(result.select("doc_id", "ids", "decoded", "score"), expected)
    assert_same_rows(
        decode(create_df(spark, "ids binary", (None,)), codec), [(None, "")]
    )
