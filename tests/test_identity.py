"""Tests for customer deduplication. All names, addresses and numbers are synthetic."""

import random
import string
from itertools import combinations

import pytest

from lodgemart.identity.consolidation import consolidate_customers
from lodgemart.identity.matching import customer_match_model
from lodgemart.operators import near_texts
from lodgemart.operators.components import connected_components
from tests.support import assert_same_rows, md5, table, write_tables


def differ_by_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_finds_all_one_edit_pairs(spark, records):
    rows = [(row_id, *record) for row_id, record in enumerate(sorted(set(records)))]
    df = table(spark, "id int, city string, name string", rows)
    expected = [
        (a, b)
        for (a, city, name), (b, other_city, other_name) in combinations(rows, 2)
        if city == other_city and differ_by_one_edit(name, other_name)
    ]
    assert expected
    assert_same_rows(
        near_texts.find_single_edit_pairs(df, "id", ["city"], "name").collect(),
        expected,
    )


@pytest.mark.parametrize("piece_length", [3, near_texts.PIECE_LENGTH])
def test_single_edit_pairs_match_brute_force(spark, monkeypatch, piece_length):
    monkeypatch.setattr(near_texts, "PIECE_LENGTH", piece_length)
    rng = random.Random(0)
    names = ["".join(rng.choices("aa🌴é", k=rng.randrange(9))) for _ in range(600)]
    assert_finds_all_one_edit_pairs(spark, [(rng.choice("xy"), name) for name in names])


def test_long_strings_are_compared_in_full(spark):
    original = "".join(random.Random(1).choices(string.ascii_lowercase, k=4096))
    positions = (0, 255, 256, 4095)
    variants = [
        original[:i] + replacement + original[i + 1 :]
        for i in positions
        for replacement in ("", "é", "éé")
    ]
    assert_finds_all_one_edit_pairs(
        spark, [("x", text) for text in (original, original + "z", *variants)]
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(2).sample(range(100), 100)
    hub_edges = [(500, spoke) for spoke in range(200, 400)]
    edges_df = table(
        spark,
        "a int, b int",
        [*zip(chain, chain[1:]), *hub_edges, *hub_edges, (900, 900)],
    )
    components = [chain, [500, *range(200, 400)], [900]]
    assert_same_rows(
        connected_components(edges_df).collect(),
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_match_model_merges_only_injected_duplicates(spark, tmp_path):
    rng = random.Random(3)

    def make_customer(index):
        return {
            "customer_id": f"C{index:04d}",
            "full_name": "".join(rng.choices(string.ascii_lowercase, k=12)),
            "email": "none@desk.test" if index % 3 == 0 else f"guest{index}@mail.test",
            "phone": f"+999 {index:07d}",
            "city": f"Town {rng.randrange(20)}",
            "nationality": rng.choice(["AA", "BB", "CC", "DD", None]),
        }

    def make_duplicate(original, index):
        shared_fields = {
            name: original[name] for name in ("city", "nationality", "email", "phone")
        }
        del shared_fields[rng.choice(["email", "phone"])]
        return (
            make_customer(index)
            | shared_fields
            | {"full_name": original["full_name"] + rng.choice(["", "e"])}
        )

    customers = [make_customer(index) for index in range(600)]
    duplicates = [
        make_duplicate(original, 1000 + index)
        for index, original in enumerate(customers[:80])
    ]
    # Two unrelated customers who share a travel agent's phone number.
    unrelated = [
        make_customer(2000 + n)
        | {"phone": "+999 7777777", "city": f"Far {n}", "nationality": f"Z{n}"}
        for n in (0, 2)
    ]
    edge_cases = [{}, {"customer_id": "C9999"}, customers[0]]
    data_dir = write_tables(
        tmp_path, raw_customers=[*customers, *duplicates, *unrelated, *edge_cases]
    )

    pairs = customer_match_model(spark, data_dir).collect()
    assert all(0 <= pair.match_probability <= 1 for pair in pairs)
    assert {
        (pair.merge_into, pair.customer_b) for pair in pairs if pair.merge_into
    } == {(a["customer_id"], b["customer_id"]) for a, b in zip(customers, duplicates)}


def test_match_model_maintains_precision_and_recall_with_name_collisions(
    spark, tmp_path
):
    rng = random.Random(4)
    common_names = [
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(5)
    ]

    def make_customer(index):
        is_common = index % 2
        has_contacts = rng.random() < 0.7
        rare_name = "".join(rng.choices(string.ascii_lowercase, k=12))
        return {
            "customer_id": f"C{index:05d}",
            "full_name": rng.choice(common_names) if is_common else rare_name,
            "email": f"guest{index}@mail.test" if has_contacts else None,
            "phone": f"+999 {index:07d}" if has_contacts else None,
            "city": f"Town {rng.randrange(25)}",
            "nationality": rng.choice(["AA", "BB", "CC", "DD"]),
        }

    customers = [make_customer(index) for index in range(1500)]
    duplicates = [
        original | {"customer_id": f"D{n:05d}"}
        for n, original in enumerate(customers[:250])
    ]
    shared_profile = {
        "full_name": "Quill Farrow",
        "city": "Town 1",
        "nationality": "AA",
    }
    same_name_customers = [
        shared_profile | {"customer_id": customer_id} for customer_id in ("T2", "T3")
    ]
    same_name_customers.append(
        shared_profile | {"customer_id": "T1", "nationality": "BB"}
    )
    data_dir = write_tables(
        tmp_path, raw_customers=[*customers, *duplicates, *same_name_customers]
    )

    pairs = customer_match_model(spark, data_dir).collect()
    merges = {(pair.merge_into, pair.customer_b) for pair in pairs if pair.merge_into}
    true_matches = {
        (a["customer_id"], b["customer_id"]) for a, b in zip(customers, duplicates)
    }
    assert {merge for merge in merges if merge[1].startswith("T")} == {("T2", "T3")}
    assert len(merges & true_matches) >= 0.98 * len(merges)
    # About 15% of customers have a common name and no contact details, so they cannot be matched.
    assert len(merges & true_matches) >= 0.8 * len(true_matches)


def test_consolidation_rekeys_facts_to_survivor_with_best_profile(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path,
        raw_customers=[
            {"customer_id": "C1", "email": "ana@mail.test"},
            {"customer_id": "C2", "email": "ana@mail.test", "phone": "555 0100"},
            {
                "customer_id": "C3",
                "phone": "5550100",
                "city": "Kuta",
                "loyalty_tier": "gold",
            },
            {"customer_id": "C4"},
        ],
        raw_bookings=[
            {"customer_id": f"C{n}", "totalrevenue_idr": 5.0} for n in (1, 1, 2, 9)
        ],
        raw_pos_transactions=[{"customer_id": "C3", "total_amount": "7"}],
    )
    snapshots = []
    for _ in range(2):
        assert sorted(
            consolidate_customers(spark, data_dir, warehouse.root).collect()
        ) == [
            ("C2", md5("C2"), None, "ana@mail.test", "Bronze", 3, 3, 1, 15, 7),
            ("C4", md5("C4"), None, None, "Bronze", 1, 0, 0, 0, 0),
        ]
        snapshots.append(warehouse.read("fact_bookings").collect())
    assert_same_rows(*snapshots)
    assert_same_rows(
        [(row.customer_key, row.updated_at > row.created_at) for row in snapshots[0]],
        [
            (md5("C2"), True),
            (md5("C2"), True),
            (md5("C2"), False),
            (md5("GUEST"), False),
        ],
    )
    survivors = dict(warehouse.read("customer_survivors").collect())
    assert survivors == {"C1": "C2", "C2": "C2", "C3": "C2", "C4": "C4"}
    assert warehouse.row_count("dim_customer") == 3
