import json
import shutil
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lodgemart.llm import pfor
from lodgemart.llm.queries import stored_token_ids, get_tokenizer_path
from lodgemart.llm.tasks import offsets_of
from lodgemart.llm.token_files import TokenFile, read_token_files, write_token_files
from lodgemart.llm.tokens import TextEncoder
from tests.llm import corpus

BYTE_BPE = "byte_bpe_50k.json"


def encode_with_reference(tokenizer_json, texts):
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def encode_with_eos(texts):
    tokenizer_json = Path(get_tokenizer_path(BYTE_BPE)).read_text()
    encoded = encode_with_reference(tokenizer_json, [text or "" for text in texts])
    return [np.array([*ids, 2], "<u4").tobytes() for ids in encoded]


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_word_cache_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("lodgemart.llm.word_cache.CACHE_BYTES", 100_000)
    characters = sorted(set("".join(corpus.EDGE_CASE_TEXTS[1:])))
    fragments = [*characters, "'s", "'ll", " ", " ", "\n", "<|endoftext|>"]
    unicode_text = " ".join(f"a{chr(c)}b {chr(c)}.\n{chr(c)}" for c in range(0x3100))
    texts = [
        *corpus.EDGE_CASE_TEXTS[1:],
        unicode_text,
        *corpus.generate_fuzz_texts(3, fragments, 3000, 20),
    ]
    tokenizer_json = Path(get_tokenizer_path(name)).read_text()
    encoder = TextEncoder(tokenizer_json)
    assert encoder.cuts_words
    for _ in range(2):
        assert encode_to_id_lists(encoder, texts) == encode_with_reference(
            tokenizer_json, texts
        )
    assert encode_to_id_lists(encoder, ["", ""]) == [[], []]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(get_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    texts = corpus.EDGE_CASE_TEXTS[1:]
    encoder = TextEncoder(tokenizer_json)
    assert not encoder.cuts_words
    assert encode_to_id_lists(encoder, texts) == encode_with_reference(
        tokenizer_json, texts
    )


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
def test_pfor_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(percentile)
    uniform_blocks = [rng.integers(0, 2**bits, 128) for bits in range(33)]
    skewed_ids = rng.integers(0, 2**32, 5000) >> rng.integers(0, 33, 5000)
    for ids in (np.concatenate([*uniform_blocks, skewed_ids]), np.array([2**32 - 1])):
        data, sizes = pfor.encode_blocks(ids, percentile)
        assert np.array_equal(
            pfor.decode_blocks(data, offsets_of(sizes)[:-1])[: len(ids)], ids
        )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    ids = 40_000 + np.arange(128) % 8
    ids[[5, 99]] = 50_000, 40_008
    data, sizes = pfor.encode_blocks(ids, 90)
    assert data[:7].view(pfor.HEADER).item() == (40_000, 3, 2, 2)
    assert sizes.tolist() == [7 + 3 * 16 + 2 * (1 + 2)]
    assert data[55:57].tolist() == [5, 99]
    assert data[57:].view("<u2").tolist() == [10_000 >> 3, 1]


def test_sample_round_trips_in_doc_id_order(spark, sample_data):
    texts = dict(sorted(corpus.read_document_texts(sample_data).items()))
    encoded = encode_with_eos(texts.values())
    token_counts = [len(ids) // 4 for ids in encoded]
    expected = zip(
        texts,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded),
    )
    assert sorted(map(tuple, stored_token_ids(spark, sample_data).collect())) == list(
        expected
    )


def test_edge_case_rows_round_trip_across_files_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = corpus.make_edge_case_rows(long_words=700_000)
    output_dir = tmp_path / "token files"
    docs_df = corpus.documents(spark, rows)
    write_token_files(
        docs_df, str(output_dir), get_tokenizer_path(BYTE_BPE), end_id=2, file_ids=1
    )
    part_files = sorted(output_dir.glob("*.pfor"))
    shutil.copy(part_files[0], output_dir / "part-of-a-lost-task.pfor")

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = zip([row[0] for row in rows], encode_with_eos([row[1] for row in rows]))
    assert len(part_files) > 1
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(r[0] for r in rows if r[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual[:-1]),
    ]
    with pa.OSFile(str(part_files[0])) as file:
        assert (
            TokenFile(file).ids(100, 200).tobytes()
            == b"".join(r.ids for r in actual)[400:800]
        )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), get_tokenizer_path(BYTE_BPE), end_id=2
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = corpus.write_table(corpus.documents(spark, []), tmp_path, "documents")
    assert stored_token_ids(spark, data_dir).collect() == []
