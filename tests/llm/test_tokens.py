"""Encoding, lengths and token files against the tokenizers library."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from careplane.llm import byte_pairs, subwords, token_counts, token_files
from careplane.llm.texts import read_corpus_table


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_library_and_decodes_back(odd_docs, library):
    encoded = byte_pairs.encode(odd_docs)
    rows = byte_pairs.decode(encoded).collect()
    texts = Counter((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert Counter((r.doc_id, r.text) for r in rows) == texts
    assert all(r.ids == library.encode(r.text, add_special_tokens=False).ids for r in rows)


def test_every_kind_of_character(spark, library):
    texts = ["a" + chr(c) + "b " + chr(c) + "1" for c in [*range(0x3200), *range(0x1F000, 0x1F800)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_pairs.encode(docs).collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_digests_of_documents(spark, folder, library):
    documents = {r.doc_id: r.text or "" for r in read_corpus_table(spark, folder, "documents").collect()}
    rows = byte_pairs.encoded_documents(spark, folder).collect()
    assert len(rows) == len(documents)
    for row in rows:
        ids = library.encode(documents[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_length_totals_for_every_limit(odd_docs, library):
    lengths = [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect()]
    rows = token_counts.length_histogram(token_counts.encoded_lengths(odd_docs)).collect()
    assert {r.n_tokens: r.documents for r in rows} == Counter(lengths)
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.documents_up_to == sum(n <= r.n_tokens for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > r.n_tokens)
        assert r.share_up_to == r.documents_up_to / len(lengths)


def test_token_files_hold_documents_in_order(spark, folder, library):
    documents = sorted((r.doc_id, r.text or "") for r in read_corpus_table(spark, folder, "documents").collect())
    rows = {r.doc_id: r for r in token_files.document_token_files(spark, folder).collect()}
    start = 0
    for doc_id, text in documents:
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        expected = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].ids_crc32) == (start, len(ids), expected)
        start += len(ids)


def test_token_files_of_odd_rows_and_small_files(odd_docs, no_docs, spark, library, tmp_path):
    token_files.write_token_files(odd_docs, f"{tmp_path}/odd", file_tokens=50)
    rows = token_files.read_token_files(spark, f"{tmp_path}/odd").collect()
    texts = sorted((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "") for r in odd_docs.collect())
    read = [np.frombuffer(r.ids, "<u4").tolist() for r in sorted(rows, key=lambda r: (r.shard, r.start))]
    assert read == [library.encode(t[-1], add_special_tokens=False).ids + [0] for t in texts]
    places = token_files.occurrences(spark, f"{tmp_path}/odd", 0).count()
    assert places == sum(ids.count(0) for ids in read)
    token_files.write_token_files(no_docs, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(5).zipf(1.3, 5000).astype(np.uint32) % 50_000
    matrix = token_files.WaveletMatrix.build(ids)
    assert np.array_equal(matrix.ids(), ids)
    assert [matrix.access(i) for i in range(0, 5000, 37)] == ids[::37].tolist()
    for token in [0, 1, 2, 77, 49_999, 70_000]:
        assert matrix.count(token) == int((ids == token).sum())
        assert np.array_equal(matrix.locate(token), np.flatnonzero(ids == token))


def test_empty_tables(no_docs):
    assert byte_pairs.decode(byte_pairs.encode(no_docs)).count() == 0
    assert token_counts.length_histogram(token_counts.encoded_lengths(no_docs)).count() == 0


def test_few_words_are_cut_at_once(library, monkeypatch):
    monkeypatch.setattr(subwords, "CHARS_AT_ONCE", 100)
    encoder = subwords.library_encoder(subwords.tokenizer_json())
    look_up, sizes = encoder._look_up, []
    monkeypatch.setattr(encoder, "_look_up", lambda texts: sizes.append(sum(map(len, texts[1:]))) or look_up(texts))
    texts = [f"Made-up text {i} of the  test " * (i % 4) for i in range(50)]
    ids, lengths = encoder.encode(texts)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == [token for row in expected for token in row]
    assert lengths.tolist() == encoder.lengths(texts).tolist() == list(map(len, expected))
    assert len(sizes) > 2
    assert max(sizes) <= 100
