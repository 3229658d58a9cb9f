"""Tests that BPE encoding with tree concatenation exactly matches the ``tokenizers`` library."""

import hashlib
import struct
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cadre.llm import bpe
from cadre.llm.documents import load_documents
from cadre.llm.queries import BYTE_BPE_FILE, bpe_round_trip, resolve_tokenizer_path
from tests.llm.support import make_edge_case_rows, sort_rows, documents, generate_text

EDGE_CASE_FRAGMENTS = ("<|endoftext|>", "<|endof", "'ll", "ab", *"'s \na7=é🙂数")
REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(EDGE_CASE_FRAGMENTS),
    st.sampled_from([1, 1, 1, 2, 3, 41, 300]),
)
TEXTS = st.lists(REPEATED_FRAGMENTS | st.text(max_size=8), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.BytePairCodec(spark, resolve_tokenizer_path(BYTE_BPE_FILE))


@settings(database=None, deadline=None, max_examples=300)
@given(text=TEXTS, places=st.lists(st.floats(0, 1), max_size=9))
def test_concatenation_matches_reference_for_arbitrary_splits(
    codec, library, text, places
):
    offsets = sorted(
        {
            0,
            len(text) + 1,
            *(int(fraction * (len(text) - 1)) for fraction in places if text),
        }
    )
    chunks = [codec.encode(text[start:end]) for start, end in pairwise(offsets)]
    assert codec.concatenate(chunks).tolist() == library.encode(text).ids


@pytest.mark.parametrize("leaf_size", [301, 2**15])
def test_edge_case_rows_round_trip(spark, codec, library, leaf_size):
    rows = [
        *make_edge_case_rows(),
        (200, "\n" * 4_001 + "x"),
        (201, "end<|endoftext|> start " * 200),
    ]
    encoded = bpe.encode_documents(documents(spark, rows), codec, leaf_size)
    actual = encoded.select("*", bpe.decode("token_ids", codec)).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("leaf_size", [301, 2**15])
def test_encoder_returns_requested_packed_and_decoded_outputs(
    spark, codec, library, leaf_size
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "").ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return doc_id, text or "", ids, packed_ids, packed_ids

    rows = make_edge_case_rows()
    outputs = ["decoded", "token_ids", "packed_ids"]
    encoded = bpe.encode_documents(documents(spark, rows), codec, leaf_size, outputs)
    actual = encoded.select("*", bpe.pack_token_ids("token_ids")).collect()
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize("outputs", [[], ["token_ids", "offsets"], "decoded"])
def test_rejects_invalid_outputs(spark, codec, outputs):
    with pytest.raises(ValueError, match="outputs"):
        bpe.encode_documents(documents(spark, []), codec, outputs=outputs)


@pytest.mark.parametrize("ending", ["x", "", "<|endoftext|>"])
def test_encodes_long_whitespace_run_in_one_window(codec, library, ending):
    text = "a" + "\n" * 1_100_000 + ending
    assert codec.encode(text).tolist() == library.encode(text).ids


def test_concatenation_only_inspects_tokens_near_chunk_boundary(codec, monkeypatch):
    text = generate_text(1, 40_000)
    original_pieces = codec.pieces
    lookup_sizes = []
    chunks = [codec.encode(text[:100_001]), codec.encode(text[100_001:])]

    def pieces_spy(ids):
        lookup_sizes.append(len(ids))
        return original_pieces(ids)

    monkeypatch.setattr(codec, "pieces", pieces_spy)
    assert codec.concatenate(chunks).tolist() == codec.encode(text).tolist()
    assert sum(lookup_sizes) < 5_000


def test_decode_handles_truncated_characters_and_unknown_ids(spark, codec, library):
    truncated_ids = library.encode("a🙂").ids[:-1]
    id_lists = [truncated_ids, [50_256, 64, 99_999, 65], [], None]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    expected = [
        library.decode(ids or [], skip_special_tokens=False) for ids in id_lists
    ]
    assert [
        text for (text,) in df.select(bpe.decode("ids", codec)).collect()
    ] == expected


def test_round_trip_query_hashes_token_ids_and_text(
    spark, library, tables_root, folder
):
    rows = [
        row[:2] for row in load_documents(spark, str(tables_root / "sf0.001")).collect()
    ]
    long_text = "".join(text for _, text in rows)
    assert len(long_text) > 2**17
    documents(spark, [*rows, (-1, long_text)]).write.parquet(
        f"{folder}/documents.parquet"
    )

    def compute_digests(row):
        ids = library.encode(row.text).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    expected = map(compute_digests, load_documents(spark, folder).collect())
    assert sort_rows(bpe_round_trip(spark, folder).collect()) == sort_rows(expected)


def test_token_ids_are_computed_once_when_reused(spark, codec, tables_root, capsys):
    encoded = bpe.encode_documents(
        load_documents(spark, str(tables_root / "sf0.001")), codec
    )
    encoded.select(
        bpe.pack_token_ids("token_ids"), bpe.decode("token_ids", codec)
    ).explain()
    plan = capsys.readouterr().out
    assert "(encode(" not in plan
    assert (plan.count("apply("), plan.count("encode(")) == (1, 1)


def test_plan_has_one_arrow_eval_each_for_short_texts_and_leaves(
    spark, tables_root, capsys
):
    bpe_round_trip(spark, str(tables_root / "sf0.001")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(spark, resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, codec):
    assert bpe.encode_documents(documents(spark, []), codec).collect() == []
