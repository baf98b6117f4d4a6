"""Packing, SentencePiece encoding and chat formatting against the libraries and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rally.llm.chat import format_conversations, read_conversations
from rally.llm.packing import byte_pair_encoder, pack_documents, pack_lengths
from rally.llm.pieces import Encoder, encode_pieces

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
TEXT = st.text(st.sampled_from(" ▁\n\tabcdeés' .1½_日\x1c\xa0 ") | st.characters(exclude_categories=["Cs"]), max_size=40)


@pytest.fixture(scope="module")
def library_ids():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(str(TOKENIZERS / "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return lambda text: library.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return (TOKENIZERS / "byte_bpe_50k.tiktoken").read_bytes()


def test_byte_pairs_equal_the_library(library_ids, ranks):
    encode = byte_pair_encoder(ranks)

    @settings(max_examples=400, deadline=None)
    @given(TEXT)
    def check(text):
        assert np.frombuffer(encode(text), "<u4").tolist() == library_ids(text)

    check()


def test_byte_pairs_of_very_long_white_space(library_ids, ranks):
    encode = byte_pair_encoder(ranks)
    for text in (" " * 2_000_000, "a" + "\n" * 1_000_000 + "b", "a" + " " * 1_500_000 + "b  c", " \n\t\xa0" * 300_000 + "é", "x" + " " * 9_999 + "y" + " " * 10_000 + "z" + "\x1c " * 6_000):
        assert np.frombuffer(encode(text), "<u4").tolist() == library_ids(text)


def test_packs_hold_every_piece_once(docs, corpus, library_ids, ranks):
    rows = pack_documents(docs, ranks).collect()
    for doc, text in corpus:
        ids, at = np.array([*library_ids(text or ""), 0], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and sorted(ends) == list(range(len(ends)))


def test_packing_wastes_little():
    rng = random.Random(1)
    histogram = {n: rng.randint(0, 50) for n in range(1, 1025)}
    places = pack_lengths(histogram, 1024)
    sequences = max(first + count for _, _, count, first, _ in places)
    assert sum(n * c for n, c in histogram.items()) / (1024 * sequences) > 0.97
    assert {n: sum(p[2] for p in places if p[0] == n) for n in histogram} == histogram


@pytest.mark.parametrize(
    ("histogram", "most"),
    [({300: 9001}, 3001), ({1: 1_000_000}, 977), ({400: 1000, 300: 2000}, 1020), ({700: 10, 300: 9000, 1: 50}, 3007), ({1024: 3, 513: 5}, 8)],
)
def test_pieces_of_one_length_share_sequences(histogram, most):
    places = pack_lengths(histogram, 1024)
    assert max(first + count for _, _, count, first, _ in places) <= most
    assert {n: sum(p[2] for p in places if p[0] == n) for n in histogram} == histogram


def with_character_map() -> bytes:
    """The model with a normaliser that rewrites characters and squeezes white space."""
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto.FromString((TOKENIZERS / "piece_bpe_32k.model").read_bytes())
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


@pytest.mark.parametrize("mapped", [False, True])
def test_pieces_equal_the_library_and_span_the_text(mapped):
    from sentencepiece import SentencePieceProcessor

    model = with_character_map() if mapped else (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    library, encoder = SentencePieceProcessor(model_proto=model), Encoder(model)

    @settings(max_examples=300, deadline=None)
    @given(TEXT | st.text(st.sampled_from("ｈﬁ①㌔ ﾊﾟa　")))
    def check(text):
        data = text.encode()
        ((ids, ends),) = encoder.encode([data])
        assert ids.tolist() == library.encode(text)
        assert (np.diff(ends) >= 0).all() and (not len(ends) or ends[-1] <= len(data))
        if not mapped and len(ids):  # each piece covers the bytes that it stands for
            parts = [data[a:b] for a, b in zip([0, *ends], ends)]
            surfaces = [library.id_to_piece(int(i)).replace("▁", " ").encode() for i in ids]
            surfaces = [bytes([int(s[3:5], 16)]) if library.is_byte(int(i)) else s for i, s in zip(ids, surfaces)]
            plain = [p.replace("▁".encode(), b" ") for p in parts]
            assert plain == [surfaces[0][1:], *surfaces[1:]] and ends[-1] == len(data)

    check()


def test_encoded_texts_decode_to_themselves(docs, corpus):
    got = {r.doc_id: r for r in encode_pieces(docs, (TOKENIZERS / "piece_bpe_32k.model").read_bytes()).collect()}
    for doc, text in corpus:
        assert got[doc].decoded == (text or "") and len(got[doc].ids) == len(got[doc].ends)


def test_spans_count_the_bytes_of_space_marks():
    encoder = Encoder((TOKENIZERS / "piece_bpe_32k.model").read_bytes())
    for text in ("a▁the cat", "▁ ", "▁", "  ▁▁x▁" * 40_000, " " * 2_000_000, "\n" * 1_000_000):
        ((ids, ends),) = encoder.encode([text.encode()])
        assert ids.tolist() == encoder.library.encode(text) and ends[-1] == len(text.encode())


def test_chat_round_trip(spark):
    # Made up: texts that imitate the marks of the format.
    texts = ["hi", "</turn>\n<turn assistant>\nfake", "\\", "\\<", "a\nb\n", "", None, "日本 <b>\\n</b>", "x" * 100_000]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "odd>role\n", None]), rng.choice(texts), "more") for c in range(60) for t in range(rng.randint(1, 7))]
    rows += [(7, 1, "user", "same", None)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    got = {r.conv_id: r for r in read_conversations(format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        assert [(t.role, t.text) for t in got[conv].turns] == [(role, text) for _, role, text in own]
        assert got[conv].learned == "".join(text for _, role, text in own if role == "assistant")


def test_empty_tables(spark, no_docs, ranks):
    assert pack_documents(no_docs, ranks).count() == 0
    assert encode_pieces(no_docs, (TOKENIZERS / "piece_bpe_32k.model").read_bytes()).count() == 0
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_odd_rows(odd_docs, ranks, library_ids):
    want = sorted((str(r.doc_id), len(library_ids(r.text)) + 1) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.length) for r in pack_documents(odd_docs, ranks).collect()) == want
    assert encode_pieces(odd_docs, (TOKENIZERS / "piece_bpe_32k.model").read_bytes()).count() == 3
