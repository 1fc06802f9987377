"""Tests that sequence packing assigns each token to exactly one piece and fills sequences within the padding limit."""

import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lodgewatch.llm.jobs import packing_manifest
from lodgewatch.llm.packing import (
    PackingSettings,
    pack_documents,
    build_padded_sequences,
)
from lodgewatch.llm.tokens import TextEncoder
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    tokenizer_file,
)
from tests.tables import make_df


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def sequence_lengths(pieces: list) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and piece.length == len(decode_token_ids(piece.ids)) > 0
        )
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = Random(1)
    fragments = [
        *"   \n\t  　\x85\x1f\0'.é—中🙂7",
        "'s",
        "word",
        " and",
        "<|endoftext|>",
    ]
    texts = [None, ""] + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
    ]
    ids, offsets = TextEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("max_padding", [0, 3, 64])
def test_documents_can_be_reconstructed_from_pieces(spark, max_padding):
    rng = Random(3)
    texts = dict(
        enumerate(
            [
                None,
                "",
                generate_text("long", 20_000),
                *(generate_text(n, rng.randrange(40)) for n in range(300)),
            ]
        )
    )
    settings = PackingSettings(
        capacity=64, open_sequences=4, max_padding=max_padding, leftovers_per_task=8
    )
    pieces = pack_documents(
        make_documents_df(spark, texts.items()).repartition(7),
        tokenizer_file(),
        settings,
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    rebuilt = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(rebuilt[piece.doc_id])
        rebuilt[piece.doc_id] += decode_token_ids(piece.ids)
    assert rebuilt == {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in texts.items()
    }
    assert all(piece.doc_tokens == len(rebuilt[piece.doc_id]) for piece in pieces)

    lengths = sequence_lengths(pieces)
    assert lengths[1] >= 64 - max_padding and lengths[-1] == 64
    if max_padding == 64:
        assert all(
            piece.length == piece.doc_tokens
            for piece in pieces
            if piece.doc_tokens <= 64
        )


def test_uses_best_fit_packing(spark):
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [(size, " a" * (size - 1)) for size in (6, 7, 3, 4)]
    ).coalesce(1)
    pieces = pack_documents(
        docs, tokenizer_file(), PackingSettings(capacity=10, open_sequences=2)
    )
    assert sorted(
        row.piece_lengths for row in build_padded_sequences(pieces, 10).collect()
    ) == [[6, 4], [7, 3]]


@pytest.mark.parametrize(
    ("copies", "padded"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_packing_and_padding_of_duplicate_null_rows(spark, copies, padded):
    pieces = pack_documents(
        make_documents_df(spark, [(None, None)] * copies),
        tokenizer_file(),
        PackingSettings(capacity=8),
    )
    assert [
        decode_token_ids(row.ids)
        for row in build_padded_sequences(pieces, 8, padding_id=9).collect()
    ] == [padded]
    separator = (None, 0, 1, zlib.crc32(b"\1\0\0\0"), 1)
    assert [row[:5] for row in packing_manifest(pieces).collect()] == [
        separator
    ] * copies


def test_empty_input(spark):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_file()).collect() == []
    )
