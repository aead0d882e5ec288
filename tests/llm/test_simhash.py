import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from lodgemart.llm import simhash
from lodgemart.llm.queries import near_duplicate_groups
from lodgemart.sources.scratch import materialize
from tests.llm import corpus
from tests.support import measure_shuffle_bytes, table


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_connected_components(fingerprints, labels):
    """Compare all pairs by Hamming distance and propagate the minimum label until convergence."""
    bits = np.array(fingerprints).astype(np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_near_duplicate_groups_match_brute_force_on_sample(spark, sample_data):
    texts = corpus.read_document_texts(sample_data)
    fingerprints = np.uint64(
        [compute_reference_simhash(text) for text in texts.values()]
    )
    components = brute_force_connected_components(fingerprints, list(texts))
    expected = zip(texts, (f"{bits:016x}" for bits in fingerprints), components)
    assert sorted(near_duplicate_groups(spark, sample_data).collect()) == sorted(
        expected
    )
    assert len(set(components)) < len(set(fingerprints)) < len(texts)


def test_edge_case_rows_are_fingerprinted_and_deduplicated_by_group(spark, at_any_size):
    rows = [*corpus.make_edge_case_rows(), (99, "TWO\twords", None, None, None)]
    docs_df = corpus.documents(spark, rows)
    groups_df = simhash.group_near_duplicates(docs_df)
    actual = groups_df.collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64) for row in actual
    ) == Counter((row[0], compute_reference_simhash(row[1])) for row in rows)
    duplicates = {
        row.doc_id: row.component_id for row in actual if row.doc_id != row.component_id
    }
    assert duplicates == {1: 0, 2: 0, 3: 0, 99: 6}
    deduplicated_df = simhash.deduplicate_by_group(docs_df, groups_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[0] for row in rows} - duplicates.keys()
    )


@pytest.mark.parametrize("corpus_size", [10, 10**7, 10**11])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(corpus_size):
    masks = simhash.block_masks(4, corpus_size)
    rng = random.Random(0)
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert corpus_size / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 100


def test_skewed_buckets_preserve_connected_components(spark, monkeypatch, at_any_size):
    """A dense cluster, a long chain and outliers share half their bits, so their buckets collide."""
    monkeypatch.setattr(simhash, "PART_SIZE", 40)
    rng = random.Random(1)

    def flip_random_bits(bits, count, width):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    chain = [-(1 << 63) + 0xFFFF0000]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], 4, 32))
    dense_cluster = [
        flip_random_bits(-(1 << 63), rng.randint(1, 4), 32) for _ in range(300)
    ]
    outliers = [flip_random_bits(-(1 << 63), 16, 32) for _ in range(100)]
    fingerprints = sorted({*chain, *dense_cluster, *outliers})
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    components = dict(simhash.link_fingerprints(fingerprints_df, 4).collect())
    assert [
        components.get(bits, bits) for bits in fingerprints
    ] == brute_force_connected_components(fingerprints, fingerprints)


def test_deduplication_does_not_shuffle_retained_texts(spark, as_if_large):
    texts = [corpus.generate_text(n, 500) for n in range(200)]
    docs_df = materialize(corpus.documents(spark, corpus.make_document_rows(texts)))
    components = [(n, n if n % 50 else 0) for n in range(200)]
    groups_df = table(spark, "doc_id long, component_id long", components)
    deduplicated_df = simhash.deduplicate_by_group(docs_df, groups_df)
    assert 0 < measure_shuffle_bytes(deduplicated_df) < sum(map(len, texts)) / 10
    assert {row.doc_id for row in deduplicated_df.collect()} == set(range(200)) - {
        50,
        100,
        150,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus.documents(spark, [])
    assert (
        simhash.deduplicate_by_group(
            docs_df, simhash.group_near_duplicates(docs_df)
        ).collect()
        == []
    )
