import hashlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from lodgemart.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from lodgemart.llm.queries import piece_round_trip, get_tokenizer_path
from tests.llm import corpus


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path("piece_bpe_32k.model")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def load_model_with_normaliser(model_path, rule, **settings):
    """Load the model, applying ``settings`` and an optional built-in normalisation rule."""
    model = ModelProto.FromString(Path(model_path).read_bytes())
    if rule:
        spec = SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
        settings["precompiled_charsmap"] = NormalizerSpec.FromString(
            spec
        ).precompiled_charsmap
    model.normalizer_spec.MergeFrom(NormalizerSpec(**settings))
    return model


def assert_matches_reference(model):
    parts = [
        *sorted(set("".join(corpus.EDGE_CASE_TEXTS[1:]))),
        " ",
        " ",
        "the",
        "㍿",
        "ｶﾞ",
        "¨",
        "\u200b",
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS[1:],
        corpus.generate_text(0, 500),
        *corpus.generate_fuzz_texts(4, parts, 2000, 10),
    ]
    model_bytes = model.SerializeToString()
    reference = SentencePieceProcessor(model_proto=model_bytes)
    for text, ids, offsets in zip(
        texts, *PieceEncoder(model_bytes).encode(pa.array(texts))
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert ids.tolist() == expected["ids"], ascii(text)
        assert list(pairwise(offsets.tolist())) == expected["offsets"], ascii(text)


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    ("squeezes", "prefixes"), [(False, True), (True, True), (True, False)]
)
def test_ids_and_byte_spans_match_sentencepiece(model_path, rule, squeezes, prefixes):
    assert_matches_reference(
        load_model_with_normaliser(
            model_path,
            rule,
            remove_extra_whitespaces=squeezes,
            add_dummy_prefix=prefixes,
        )
    )


def test_unknown_characters_keep_their_spans_without_byte_fallback(model_path):
    model = load_model_with_normaliser(model_path, None)
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    assert_matches_reference(model)


def test_offsets_refer_to_source_text_before_normalisation(model_path):
    model = load_model_with_normaliser(
        model_path, "nmt_nfkc", remove_extra_whitespaces=True
    )
    source = "  ﬁne   ｄａｙ ".encode()
    (ids,), (offsets,) = PieceEncoder(model.SerializeToString()).encode(
        pa.array([source])
    )
    assert [model.pieces[n].piece for n in ids] == ["▁fine", "▁day"]
    assert [source[start:end].decode() for start, end in pairwise(offsets)] == [
        "ﬁne",
        "   ｄａｙ",
    ]


def test_sample_round_trip_matches_sentencepiece(spark, sample_data, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = corpus.read_document_texts(sample_data)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in zip(texts, reference.encode(list(texts.values())))
    ]
    rows = piece_round_trip(spark, sample_data).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(row.spanned_bytes == len(texts[row.doc_id].encode()) for row in rows)


def test_encodes_and_decodes_edge_case_rows(spark, model_path):
    rows = corpus.make_edge_case_rows()
    reference = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_pieces(corpus.documents(spark, rows), model_path)
    actual = encoded_df.select(
        "doc_id", "ids", decode_pieces(spark, "ids", model_path)
    ).collect()
    expected = [(row[0], reference.encode(row[1] or "")) for row in rows]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(ids), reference.decode(ids)) for doc_id, ids in expected
    )
    null_ids = F.lit(None).cast("array<int>")
    assert (
        spark.range(1).select(decode_pieces(spark, null_ids, model_path)).first()[0]
        is None
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        encode_pieces(corpus.documents(spark, []), model_path, decode=True).collect()
        == []
    )
