import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbstone import runtime
from curbstone.llm import queries, recipe
from curbstone.llm.hilbert import hilbert_keys
from curbstone.llm.packing import assemble_sequences, pack_documents
from curbstone.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(recipe.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def unpack_documents(pieces, sequence_length):
    """Reassemble documents in token stream order, asserting that the stream is contiguous."""
    stream, position = [], 0
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        if piece.start == 0:
            stream.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (stream[-1][0], len(stream[-1][1]))
        stream[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    return [(doc_id, tuple(token_ids)) for doc_id, token_ids in stream]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [recipe.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(vocabulary_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = st.sampled_from(
        [" ", " ", "\n", "'s", "'", ".", "!?", "Σ", "İ", "<|endoftext|>", "1"]
    )
    fragments = st.lists(
        edge_cases | st.characters(max_codepoint=0x520) | st.text(max_size=3)
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(fragments.map("".join), min_size=1))
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array(["sliced off", *texts])[1:]).to_pylist()
        assert [
            np.frombuffer(token_bytes, encoder.id_type).tolist()
            for token_bytes in encoded
        ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    assert_encodings_match()


def test_edge_case_rows_round_trip(awkward_docs, vocabulary, ids_of):
    stream = unpack_documents(pack_documents(awkward_docs, vocabulary, 1, 500), 500)
    assert Counter(stream) == Counter(
        (row[0], ids_of(row[1])) for row in make_edge_case_rows()
    )


def test_empty_input_returns_no_sequences(no_docs, vocabulary):
    assert (
        assemble_sequences(
            pack_documents(no_docs, vocabulary, 1, separate_repeats=True), 0
        ).count()
        == 0
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, vocabulary):
    topics = ["ka lo mi ren", "zu qui wex yth", "ab ec id of", "gro plu sny tve"]
    rows = [(n, prose(n, 300, topics[n % 4])) for n in range(120)]
    pieces = pack_documents(documents(spark, rows), vocabulary, 1)
    topic_order = [doc_id % 4 for doc_id, _ in unpack_documents(pieces, 2048)]
    assert sum(a == b for a, b in pairwise(topic_order)) > 0.8 * len(rows)
    assert to_multiset(pieces) == to_multiset(
        pack_documents(documents(spark, rows[::-1], 1), vocabulary, 1)
    )


def test_separate_repeats_packs_duplicates_in_separate_passes(spark, vocabulary):
    docs = documents(spark, [(n, prose(n)) for n in range(10)] * 2)
    stream = unpack_documents(
        pack_documents(docs, vocabulary, 1, separate_repeats=True), 2048
    )
    assert stream[:10] == stream[10:]


@pytest.mark.parametrize(("words", "last"), [(19, 4), (20, 16)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, ids_of, words, last
):
    text = "the " * words
    pieces = pack_documents(documents(spark, [(7, text)]), vocabulary, 1, 16)
    full_seq, last_seq = (
        assemble_sequences(pieces, 0, 16).orderBy("sequence_id").collect()
    )
    assert full_seq.input_ids + last_seq.input_ids == [
        *ids_of(text),
        *[0] * (15 + last - words),
    ]
    assert (last_seq.doc_ids, last_seq.offsets, last_seq.n_tokens) == (
        [7],
        [0],
        words - 15,
    )


def test_job_checksums_cover_each_token_exactly_once(spark, sample, ids_of):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")["doc_id", "text"].collect()
    )
    token_counts = Counter()
    with runtime.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pieces = queries.hilbert_packing(spark, sample).orderBy("start").collect()
    for piece in pieces:
        token_ids = np.array(ids_of(texts[piece.doc_id]), "<u4")
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids_of(text)) for doc_id, text in texts.items()}
    assert (
        max(piece.sequence_id for piece in pieces) == (token_counts.total() - 1) // 2048
    )
