import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from lodgemart.llm.packing import POOL_SHIFT, pack_documents, plan_pool
from lodgemart.llm.queries import packed_sequences, get_tokenizer_path
from tests.llm import corpus
from tests.support import measure_shuffle_bytes

WORD_BPE = "word_bpe_49k.json"


def encode_with_reference(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def plan(lengths, tiers, ranks=2, rank_tokens=16):
    columns = "length chunk skipped sequence offset tier step rank".split()
    return pd.DataFrame(plan_pool(lengths, tiers, ranks, rank_tokens), columns=columns)


def assert_gapless_and_full(segments):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    underfilled_by_pool = Counter()
    for sequence_id, sequence_segments in sequences.items():
        *offsets, total = accumulate(
            (segment.length for segment in sequence_segments), initial=0
        )
        assert [segment.offset for segment in sequence_segments] == offsets
        assert total <= sequence_segments[0].tier <= 2048
        underfilled_by_pool[sequence_id >> POOL_SHIFT] += (
            total < sequence_segments[0].tier
        )
    assert max(underfilled_by_pool.values()) <= 1


def test_fills_long_sequences_from_shorter_tiers_before_splitting_chunks():
    plan_df = plan([13, 7, 7, 3, 4, 4, 3], tiers=(4, 16))
    sequences = plan_df.groupby(["tier", "sequence"]).length.agg(list)
    assert sequences[16].tolist() == [[13, 3], [7, 7, 2]]
    assert sequences[4].tolist() == [[4], [4], [1]]
    assert plan_df[plan_df.chunk == 3].skipped.tolist() == [0, 2]


@pytest.mark.parametrize("seed", range(20))
def test_plan_covers_each_token_once_with_at_most_one_underfilled_sequence(seed):
    rng = random.Random(seed)
    min_length = rng.randint(1, 16)
    lengths = [rng.randint(min_length, 16) for _ in range(rng.randint(1, 80))]
    plan_df = plan(lengths, tiers=(2, 4, 16))
    covered = [
        (p.chunk, p.skipped + n) for p in plan_df.itertuples() for n in range(p.length)
    ]
    assert sorted(covered) == [
        (i, n) for i, size in enumerate(lengths) for n in range(size)
    ]
    sequences = plan_df.groupby("sequence").agg({"length": "sum", "tier": "max"})
    assert (sequences.length <= sequences.tier).all() and (
        sequences.length < sequences.tier
    ).sum() <= 1
    assert (plan_df.length > 0).all()


def test_each_step_balances_tokens_and_attention_cost_across_ranks():
    lengths = (
        np.random.default_rng(0)
        .lognormal(6, 1, 5000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    plan_df = plan(lengths, (128, 512, 2048), ranks=8, rank_tokens=4096).eval(
        "cost = length ** 2"
    )
    rank_loads = plan_df.groupby(["step", "rank"])[["length", "cost"]].sum()
    last_steps = plan_df.groupby("tier").step.max()
    assert (plan_df.groupby("step").tier.nunique() == 1).all()
    assert (rank_loads.drop(last_steps, level="step").length == 4096).all()
    assert (
        8 * rank_loads.cost.groupby("step").max().sum() < 1.02 * rank_loads.cost.sum()
    )
    assert (plan_df.groupby("chunk").size() > 1).mean() < 0.05


def test_every_sample_token_is_in_exactly_one_segment(spark, sample_data):
    texts = corpus.read_document_texts(sample_data)
    ids_by_doc = dict(zip(texts, encode_with_reference(texts.values())))
    segments = packed_sequences(spark, sample_data).collect()
    tokens_seen = Counter()
    for segment in sorted(segments):
        assert (segment.start, segment.doc_tokens) == (
            tokens_seen[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
        tokens_seen[segment.doc_id] += segment.length
    assert tokens_seen == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert {segment.tier for segment in segments} > {2048}
    assert_gapless_and_full(segments)


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = corpus.make_edge_case_rows(long_words=40_000)
    docs_df = corpus.documents(spark, rows)
    segments, coalesced_segments = (
        pack_documents(
            input_df, get_tokenizer_path(WORD_BPE), 1, pool_bytes=50_000
        ).collect()
        for input_df in (docs_df, docs_df.orderBy("text").coalesce(1))
    )
    assert Counter(segments) == Counter(coalesced_segments)
    assert Counter(
        (segment.doc_id, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    ) == Counter(
        (row[0], position, token)
        for row, ids in zip(rows, encode_with_reference([row[1] for row in rows]))
        for position, token in enumerate(ids.tolist())
    )
    assert_gapless_and_full(segments)


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16, 2**32 - 1])
def test_out_of_vocabulary_end_id_is_not_truncated(spark, end_id):
    docs_df = corpus.documents(spark, corpus.make_document_rows(["two words"]))
    (segment,) = pack_documents(docs_df, get_tokenizer_path(WORD_BPE), end_id).collect()
    (expected,) = encode_with_reference(["two words"])
    assert np.frombuffer(segment.ids, "<u4").tolist() == [*expected[:-1], end_id]


def test_small_vocabulary_shuffles_under_three_bytes_per_token(spark, sample_data):
    segments_df = packed_sequences(spark, sample_data)
    assert measure_shuffle_bytes(segments_df) < 3 * sum(
        segment.length for segment in segments_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            corpus.documents(spark, []), get_tokenizer_path(WORD_BPE), 1
        ).collect()
        == []
    )
