"""Token counts, ids and packing against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from cinestat.llm import packing, token_counts, token_ids


def odd_texts() -> list[str]:
    """Made-up texts that mix white space, scripts and quotes."""
    draw = random.Random(3)
    texts = ["", " ", "  a  b ", "don't I'll 'S x's", "a" * 800, "0123456789" * 30, "\x1c a \x1f\x1d b", "<|endoftext|>a <|endoftext|> "]
    return texts + ["".join(draw.choice(" \n\tab'sé1.!\x1c 日t<|") for _ in range(60)) for _ in range(400)]


def test_ids_and_counts_equal_the_library(tokenizer, vocabulary_data):
    encoder, counter = token_ids.digester(vocabulary_data).encoder, token_counts.counter(vocabulary_data)
    packer = packing.encoder(vocabulary_data)
    for text in odd_texts():
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == expected
        assert encoder.decode(expected) == tokenizer.decode(expected, skip_special_tokens=False)
        assert counter.count(text) == len(expected)
        assert counter.count(text, chunk=7) == len(expected)
        assert packer.encode(text) == np.array(expected, "<u4").tobytes()


def test_columns_over_a_table(spark, documents, tokenizer, vocabulary_file):
    text = F.col("text")
    rows = documents.select("text", token_counts.token_count(spark, text, vocabulary_file).alias("n"),
                            token_ids.token_digests(spark, text, vocabulary_file).alias("d")).collect()
    assert len(rows) == documents.count()
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.n == row.d.n_tokens == len(ids)
        assert row.d.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.d.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_every_id_is_packed_once_with_little_padding(documents, tokenizer, vocabulary_file):
    pieces = packing.pack(documents, vocabulary_file, size=256, open_windows=4).toPandas()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert set(pieces.doc_id) == set(texts)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in own.itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    padding = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        length = sequence.length.sum()
        assert length <= 256
        padding += 0 if length & (length - 1) == 0 else 256 - length
    assert padding <= 0.01 * pieces.length.sum()


def test_an_empty_table_packs_to_nothing(documents, vocabulary_file):
    assert packing.pack(documents.where("false"), vocabulary_file).collect() == []
