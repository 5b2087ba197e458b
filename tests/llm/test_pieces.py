"""Piece ids and texts against the model's own library."""

import random

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from staffload.llm.pieces import decode_pieces, encode_pieces, load
from staffload.llm.token_files import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")


def test_marked_words_encode_like_whole_texts():
    r = random.Random(1)
    marks = ["a", "the", "é", " ", "  ", "   ", "▁", "▁▁", "\n", "\t", " ", "　", "12", "</s>", "<0x0A>", "<unk>", "中", "😀", "\x00", "ﬁ"]
    texts = ["".join(r.choice(marks) for _ in range(r.randrange(30))) for _ in range(4000)]
    library, encoder = SentencePieceProcessor(model_file=MODEL), load(MODEL)
    ids, at = encoder.encode(pa.array([*texts, None]))
    found = [ids[a:b].tolist() for a, b in zip(at, at[1:])]
    assert found == [*library.encode(texts), []]
    assert encoder.decode(ids, at).to_pylist() == [*library.decode(found[:-1]), ""]


def test_any_ids_decode_like_the_library():
    r = np.random.default_rng(2)
    library, encoder = SentencePieceProcessor(model_file=MODEL), load(MODEL)
    for low, high in ((0, 32000), (0, 300), (300, 32000), (0, 3)):  # unknown, control and stray byte ids included
        rows = [r.integers(low, high, n) for n in (0, 1, 2, 3, 5, 40, 0)] + [np.array([1, 2, 263, 263])]
        at = np.concatenate(([0], np.cumsum([len(x) for x in rows])))
        assert encoder.decode(np.concatenate(rows).astype(np.int32), at).to_pylist() == [library.decode(x.tolist()) for x in rows]


def test_pieces_of_odd_rows(spark, odd_docs, no_docs):
    library = SentencePieceProcessor(model_file=MODEL)
    keyed = odd_docs.selectExpr("struct(doc_id, source) AS key", "text", "lang AS ids")
    rows = decode_pieces(encode_pieces(keyed, MODEL), MODEL).collect()
    texts = sorted((row["doc_id"], row["text"] or "") for row in odd_docs.collect())
    assert sorted((row["key"]["doc_id"], row["ids"], row["text"]) for row in rows) == [(k, library.encode(text, add_eos=True), text) for k, text in texts]
    assert decode_pieces(encode_pieces(no_docs.selectExpr("doc_id AS key", "text"), MODEL), MODEL).count() == 0
