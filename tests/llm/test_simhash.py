import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm.jobs import near_duplicates
from kerbside.llm.pigeonring import PigeonringConfig, find_spanning_edges
from kerbside.llm.simhash import drop_near_duplicates, fingerprint_documents
from kerbside.sources.tables import local_table
from tests.llm.support import (
    ascii_lower,
    documents,
    edge_case_documents,
    random_text,
    read_stored_documents,
    split_words,
)
from tests.support.compare import assert_rows


def simhash(text, shingle_words=4):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_words]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_duplicate_clusters(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def test_job_matches_all_pairs_comparison(spark, corpus_dir):
    rows = [
        (doc_id, simhash(text)) for doc_id, text in read_stored_documents(corpus_dir)
    ]
    clusters = near_duplicate_clusters([fingerprint for _, fingerprint in rows])
    expected = []
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in clusters[fingerprint]
        ]
        min_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        expected.append((doc_id, f"{fingerprint:016x}", min_id, len(member_ids)))
    assert_rows(near_duplicates(spark, corpus_dir).drop("kept"), expected)


def test_shingle_length_is_configurable(spark):
    rows = edge_case_documents()
    actual = fingerprint_documents(documents(spark, rows), shingle_words=2).collect()
    expected = sorted(simhash(text, 2) for _, text in rows)
    assert sorted(row.fingerprint % 2**64 for row in actual) == expected


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(1, 0),
        PigeonringConfig(4, 3),
        PigeonringConfig(5, 4),
        PigeonringConfig(6, 4),
        PigeonringConfig(8, 4),
    ],
)
@given(data=st.data())
def test_pairs_within_max_distance_share_a_bucket_and_pass_its_chain_filter(ring, data):
    flipped_bits = data.draw(st.sets(st.integers(0, 63), max_size=ring.max_distance))
    diff_mask = sum(1 << bit for bit in flipped_bits)
    key_masks, chains = (masks.tolist() for masks in ring.tables())
    assert any(
        all(
            (diff_mask & mask).bit_count() <= max_bits
            for mask, max_bits in zip(chain, ring.budgets())
        )
        for key_mask, chain in zip(key_masks, chains)
        if not diff_mask & key_mask
    )


def test_segment_count_grows_with_corpus_size():
    segment_counts = [
        PigeonringConfig.sized_for(n, 4).segments for n in (0, 10**6, 10**8, 10**10)
    ]
    assert segment_counts == [5, 5, 6, 7]


@pytest.mark.parametrize(("segments", "block_rows"), [(5, 4096), (5, 20), (7, 20)])
def test_edges_span_connected_components_without_listing_all_pairs(
    spark, as_if_large, segments, block_rows
):
    rng = random.Random(segments)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre, random_walk = rng.getrandbits(64), [0]
    for _ in range(200):
        random_walk.append(flip_random_bits(random_walk[-1], rng.choice([3, 4, 4, 5])))
    dense_cluster = [
        flip_random_bits(centre, rng.choice([1, 2, 2, 6])) for _ in range(300)
    ]
    fingerprints = {value - 2**63 for value in random_walk + dense_cluster}
    fingerprints_df = local_table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = set(
        find_spanning_edges(
            fingerprints_df, PigeonringConfig(segments, 4), block_rows
        ).collect()
    )
    assert reference_components(fingerprints, edges) == near_duplicate_clusters(
        fingerprints
    )
    assert len(edges) < 12 * len(fingerprints)


def test_dedup_keeps_one_complete_row_per_cluster(spark, as_if_large):
    original = random_text(9, 3000)
    rows = edge_case_documents() + [
        (100 + n, f"{original} ending{n}") for n in range(30)
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    clusters = near_duplicate_clusters([simhash(text) for _, text in rows])
    deduplicated = deduplicated.collect()
    assert (
        len(deduplicated)
        == len({clusters[simhash(row.text)] for row in deduplicated})
        == len({*clusters.values()})
    )
    assert [
        row.doc_id for row in deduplicated if (row.text or "").startswith(original)
    ] == [100]
