"""Test that token IDs read from bit-packed files exactly match the tokenizer output."""

import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyhouse.llm import encoder as encoder_module
from tallyhouse.llm.bit_packing import min_bit_width, pack, unpack
from tallyhouse.llm.encoder import Encoder
from tallyhouse.llm.token_files import read_documents, read_ids, write_tokens
from tallyhouse.llm.vocabularies import locate
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import settings

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.!'@[`{19é語",
    "  ",
    "\n\n",
    "the",
    "It",
    "s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = locate(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_encodings_match(encoders, texts):
    offsets, ids = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]
    ] == expected


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_round_trips_arbitrary_ranges(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 1 << width, 42), (1 << width) - 1
    )
    packed = pack(ids, width)
    packed_int = sum(
        value << position * width for position, value in enumerate(ids.tolist())
    )
    assert packed == packed_int.to_bytes((43 * width + 7) // 8, "little")
    assert min_bit_width(int(ids.max())) == width
    for start, stop in [(0, 43), (5, 6), (13, 40), (43, 43)]:
        assert unpack(packed, width, start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError):
        pack(ids + 1, width)


@search_settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    assert_encodings_match(encoders, texts)


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoder_module, "_MEMORY_BYTES", 500)
    for seed in range(5):
        assert_encodings_match(
            encoders, ["".join(random.Random(seed).choices(FRAGMENTS, k=3000))]
        )


def test_document_and_token_order_is_preserved_across_shards(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(150, -50, -1)
    ]
    rows += [(500, generate_text(0, 30_000)), *EDGE_CASE_ROWS]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_tokens(documents(spark, rows), str(tmp_path), block_ids=300)
    assert len(list(tmp_path.glob("blocks/*.parquet"))) > 1

    tokenizer = Tokenizer.from_file(str(locate("byte_bpe_50k.json")))
    stored_docs = sorted(
        read_documents(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 0) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_docs) == expected
    assert [row.doc_id for row in stored_docs] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_docs] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_docs])[:-1],
    ]

    token_stream = [token for row in stored_docs for token in row.ids]
    for start, stop in [
        (0, 1),
        (777, 5000),
        (len(token_stream) - 3, len(token_stream) + 9),
    ]:
        assert (
            read_ids(spark, str(tmp_path), start, stop).tolist()
            == token_stream[start:stop]
        )
    assert sum(
        len(packed)
        for packed in pq.read_table(tmp_path / "blocks")["packed"].to_pylist()
    ) == 2 * len(token_stream)


def test_small_vocabulary_uses_minimal_bit_width(spark, tmp_path):
    model = {
        "type": "WordLevel",
        "vocab": {word: token_id for token_id, word in enumerate("?abcd")},
        "unk_token": "?",
    }
    (tmp_path / "tiny.json").write_text(
        json.dumps({"pre_tokenizer": {"type": "Whitespace"}, "model": model})
    )
    write_tokens(
        documents(spark, [(1, "d c b a a b z")]),
        str(tmp_path),
        str(tmp_path / "tiny.json"),
        end_id=5,
    )
    (block,) = pq.read_table(tmp_path / "blocks").to_pylist()
    assert (block["width"], len(block["packed"])) == (3, 3)
    (document,) = read_documents(spark, str(tmp_path), as_bytes=True).collect()
    assert np.frombuffer(document.ids, "<u4").tolist() == [4, 3, 2, 1, 1, 2, 0, 5]


def test_empty_input_writes_empty_stream_and_overwrite_is_rejected(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path))
    assert (
        read_documents(spark, str(tmp_path)).count()
        == len(read_ids(spark, str(tmp_path), 0, 9))
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, [(1, "a")]), str(tmp_path))
