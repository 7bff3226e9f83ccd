"""Tests for byte-level BPE encoding and decoding, using tiktoken as the reference encoder."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.support import (
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
    read_document_rows,
)
from tests.support import collect_tuples
from tollbell.llm import byte_bpe, piece_merging, queries, recipe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(recipe.VOCABULARY_FILE)


def reference_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_round_trip_digests_match_tiktoken_and_input_text(
    spark, ranks, sample_dir, tmp_path
):
    docs = (
        edge_case_documents() + read_document_rows(sample_dir) + [(1, "<|endoftext|>")]
    )
    docs += [docs[len(edge_case_documents()) - 1], (None, "ab" * 20_000)]
    expected, encode = [], reference_encoder(ranks)
    for doc_id, text in docs:
        ids = encode(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_elements(
        collect_tuples(queries.bpe_round_trip(spark, write_corpus(tmp_path, docs))),
        expected,
    )


@pytest.mark.parametrize(
    "pattern, chunk_chars, overlap_chars",
    [
        (byte_bpe.SPLIT_PATTERN, 23, 20),
        (byte_bpe.SPLIT_PATTERN, 9, 0),
        # Three-digit groups: a chunk that starts mid-group stays misaligned until the number ends.
        (r"\p{N}{1,3}|\p{L}+|[^\p{L}\p{N}]", 16, 16),
    ],
)
def test_encoding_is_independent_of_chunk_boundaries(
    spark, ranks, pattern, chunk_chars, overlap_chars
):
    rng = random.Random(1)
    fragments = [
        "'",
        "re",
        "ll",
        "s",
        " ",
        "  ",
        "\n",
        " ",
        "the",
        "7",
        "😀",
        "!",
        "漢",
        "\x1c",
    ]
    fragments += ["1234567" * 9, " " * 50, "z" * 70]
    docs = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 120)))) for i in range(200)
    ]
    encoded_df = byte_bpe.encode(
        documents(spark, docs), ranks, pattern, chunk_chars, overlap_chars
    )
    encode = reference_encoder(ranks, pattern)
    assert_same_elements(
        collect_tuples(encoded_df), [(i, encode(text)) for i, text in docs]
    )


def test_decode_returns_raw_bytes_or_null(spark, ranks):
    lead_byte_id = ranks[b"\xf0"]
    id_lists = [
        [lead_byte_id],
        None,
        [],
        [ranks[b" the"], lead_byte_id],
        [lead_byte_id, None],
        [-1],
        [len(ranks)],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    decoded = sorted(collect_tuples(df.select("n", byte_bpe.decode("ids", ranks))))
    assert [data for _, data in decoded] == [
        b"\xf0",
        None,
        b"",
        b" the\xf0",
        None,
        None,
        None,
    ]


def test_decode_peak_memory_is_far_below_input_size():
    tokens = pa.array([b"even", b"odd"])
    id_lists = pa.array([None if n % 7 == 0 else [n % 2] * n for n in range(3_000)])
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    sizes = []
    for batch in byte_bpe.decode_token_ids(id_lists, tokens):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        sizes += [data and len(data) for data in batch.to_pylist()]
    assert sizes == [None if n % 7 == 0 else (4 - n % 2) * n for n in range(3_000)]
    assert peak_bytes < id_lists.nbytes / 10


@pytest.mark.parametrize(
    "vocabulary", [recipe.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize("batch", [1, 1_000])
def test_merges_match_tiktoken_across_piece_lengths_and_batch_sizes(
    monkeypatch, vocabulary, batch
):
    monkeypatch.setattr(piece_merging, "_PIECES_AT_ONCE", batch)
    rng = random.Random(2)
    ranks = byte_bpe.load_ranks(vocabulary)
    alphabets = ["a", "ab", "etaoinshr", "-=", "0123456789", "éü漢字"]
    texts = [
        " ".join("".join(rng.choices(alphabet, k=length)) for alphabet in alphabets)
        for length in range(80)
    ]
    texts += ["", " the", "z" * 500]
    pieces = [(text, regex.findall(byte_bpe.SPLIT_PATTERN, text)) for text in texts]
    actual = [
        (text, ids.tolist())
        for text, ids in piece_merging.PieceEncoder(ranks).encode(pieces)
    ]
    assert actual == list(zip(texts, map(reference_encoder(ranks), texts)))


def test_piece_in_vocabulary_is_one_token_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    encoded = dict(
        piece_merging.PieceEncoder(ranks).encode([("text", ["abc", "abcd"])])
    )
    assert encoded["text"].tolist() == [256, *b"abcd"]
