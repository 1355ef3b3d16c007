"""Byte-level BPE against the tiktoken library, and round trips."""

import os
import random

import pytest
import tiktoken
from streamlens.llm.byte_bpe import PRE_TOKENS, ByteBpe, Splitter, decode, decode_ids, encode_texts, read_ranks

RANKS = "byte_bpe_50k.tiktoken"
ODD_TEXTS = ["", " ", "it's we'll I'M", "a b   c\r\n\n  d", "<|endoftext|>", "␀ Ā ▁ Ł", "İ, ñ ́", "𝒳🙂👩‍👩‍👧", "x" * 5000, "꟎Ᲊ \U0002ebf0", "�\x00\x7f"]


@pytest.fixture(scope="module", params=[RANKS, "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return ByteBpe(tokens), tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def random_texts(n, seed=4):
    rnd = random.Random(seed)
    pieces = [" the", "ing", "'s", "'re", "   ", "\r\n", "123", " (", "é", "ü", "Straße", "語"]
    for _ in range(n):
        yield "".join(rnd.choice(pieces) if rnd.random() < 0.6 else chr(rnd.choice([rnd.randrange(0xD800), rnd.randrange(0xE000, 0x30000)])) for _ in range(rnd.randint(0, 30)))


def test_ids_equal_those_of_the_library(pair):
    own, library = pair
    for text in [*ODD_TEXTS, *random_texts(3000)]:
        ids = own.encode([text])[0].tolist()
        assert ids == library.encode_ordinary(text), text
        assert decode(own.tokens, ids) == text.encode()


def test_ids_stay_the_same_when_memory_is_short(pair):
    own = ByteBpe(pair[0].tokens, memory_bytes=2000)
    texts = list(random_texts(300))
    assert [ids.tolist() for ids in own.encode(texts)] == [ids.tolist() for ids in pair[0].encode(texts)]


def test_splits_keep_every_character():
    splitter = Splitter()
    for text in random_texts(2000, seed=5):
        assert "".join(splitter.split(text)) == text


def test_tables_with_nulls_repeats_and_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    rows = [(1, "some text", 7), (1, "some text", 7), (None, None, 8), (3, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    got = decode_ids(encode_texts(docs, path), path).collect()
    assert sorted(((r.doc_id, len(r.ids), bytes(r.data)) for r in got), key=str) == sorted([(1, 2, b"some text")] * 2 + [(None, 0, b""), (3, 0, b"")], key=str)
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0


def test_ranks_must_have_no_gaps(tmp_path):
    file = tmp_path / "ranks"
    file.write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        read_ranks(str(file))
