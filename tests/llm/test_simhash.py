import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.pigeonhole import (
    allocate_radii,
    choose_num_groups,
    group_correlated_bits,
    find_spanning_edges,
)
from tallyhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.helpers import assert_rows_equal, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    get_physical_plan,
    generate_text,
    read_rows,
    with_extra_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    for doc_id, value in doc_fingerprints:
        yield doc_id, value, min(
            (
                n
                for n, other in doc_fingerprints
                if other in components[value] and n is not None
            ),
            default=None,
        )


@pytest.mark.parametrize(
    "text",
    ["", "one", "One TWO\x0bthree", "a b c d e", "a a a a a a b", "É é x \x1c y z w"],
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_allocates_min_cost_radii_with_full_recall():
    rng = np.random.default_rng(0)
    costs = [
        np.pad(rng.exponential(size=(50, 5)).cumsum(axis=1) ** 3, ((0, 0), (1, 0)))
        for _ in range(3)
    ]
    valid_radii = [
        radii for radii in product(range(-1, 5), repeat=3) if sum(radii) == 4 - 3 + 1
    ]
    for row, actual in enumerate(allocate_radii(costs, 4).T):
        assert tuple(actual) == min(
            valid_radii,
            key=lambda radii: sum(c[row, r + 1] for c, r in zip(costs, radii)),
        )


def test_uses_fewer_bit_groups_for_very_large_datasets():
    assert [
        choose_num_groups(num_fingerprints, 3)
        for num_fingerprints in (0, 10**6, 10**9, 10**11)
    ] == [3, 3, 3, 2]


def test_correlated_bits_share_a_group():
    correlation = np.eye(64)
    correlated_bits = [3, 20, 41, 60]
    correlation[np.ix_(correlated_bits, correlated_bits)] = -0.9
    groups = group_correlated_bits(correlation, 3)
    assert sorted(np.concatenate(groups)) == list(range(64)) and set(
        correlated_bits
    ) <= set(groups[0])


@pytest.mark.parametrize(
    ("distance", "bit_groups", "tile_size"), [(4, 3, 64), (3, 2, 4096), (2, 5, 16)]
)
def test_components_match_brute_force_for_dense_and_skewed_fingerprints(
    spark, distance, bit_groups, tile_size
):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1}

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    cluster_center = rng.getrandbits(64)
    fingerprints |= {flip_bits(cluster_center, rng.randint(0, 5)) for _ in range(500)}
    for _ in range(150):
        value = rng.getrandbits(rng.choice([20, 64]))
        fingerprints |= {
            value,
            flip_bits(value, distance),
            flip_bits(value, distance + 1),
        }
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        distance,
        bit_groups,
        tile_size,
    )
    actual = find_connected_components(signed, edges_df.collect())
    expected = find_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )
    assert {value: min(actual[value]) for value in signed} == {
        value: min(expected[value]) for value in signed
    }


def test_handles_edge_case_rows(spark):
    clusters_df = near_duplicate_groups(
        with_extra_columns(
            create_df(spark, EDGE_CASE_ROWS), "fingerprint", "component_id", "first"
        )
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clusters_df.collect()
    ]
    assert_rows_equal(actual, brute_force_clusters(EDGE_CASE_ROWS))


def test_deduplication_shuffles_texts_once_with_broadcast_disabled(spark):
    text = generate_text(3000)
    rows = [(n % 5, f"{text} end{n % 5}") for n in range(20)] + [
        (None, generate_text(50, seed=1))
    ] * 3
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(create_df(spark, rows))
        # One exchange shuffles the texts; the other two shuffle only the IDs of retained rows.
        assert get_physical_plan(deduplicated_df).count("Exchange") == 3
        assert_rows_equal(deduplicated_df, [rows[0], rows[-1]])


def test_near_duplicates_query_matches_reference(spark, corpus_dir):
    clusters = brute_force_clusters(
        read_rows(corpus_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in clusters
    ]
    assert_rows_equal(queries.near_duplicates(spark, corpus_dir), expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
