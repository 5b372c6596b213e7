"""Test SimHash fingerprints against a bitwise majority vote and groups against all-pairs search."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from sectorcast.llm import simhash
from sectorcast.llm.corpus import skew_safe_left_join
from tests.brute_force import find_connected_components
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_component_ids(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return {
        doc_id: min(component)
        for component in find_connected_components(fingerprints, edges)
        for doc_id in component
    }


def test_fingerprints_match_reference_on_edge_cases(spark):
    rows = with_edge_case_rows(
        ["a tie of four", "a b c a b c a b c d", generate_prose(1, 300)]
    )
    expected = [
        (doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text in rows
    ]
    assert_same_rows(
        simhash.compute_fingerprints(documents(spark, rows)).drop("digest"), expected
    )


@pytest.mark.parametrize(
    "max_distance, crowded_bucket", [(0, 16), (1, 2), (2, 2), (2, 99), (3, 9)]
)
def test_grouping_matches_brute_force_with_skewed_buckets(
    spark, max_distance, crowded_bucket
):
    rng, fingerprints = random.Random(max_distance), []
    for bit_positions in (
        range(64),
        range(32),
        range(32, 64),
        [0, 1, 30, 31, 32, 33, 62, 63],
    ):
        for _ in range(4):
            cluster = [rng.getrandbits(64)]
            for _ in range(25):
                flip_mask = sum(
                    1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4))
                )
                cluster.append(rng.choice(cluster) ^ flip_mask)
            fingerprints += cluster
    fingerprints = dict(enumerate(rng.sample(fingerprints, len(fingerprints))))
    rows = [
        (doc_id, 0, to_signed_int64(fingerprint))
        for doc_id, fingerprint in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, digest long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, crowded_bucket
    )
    expected = list(reference_component_ids(fingerprints, max_distance).items())
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_prose(1, 5000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, text + " more"),
        (7, None),
        (8, " "),
        (None, text),
    ]
    unrelated_rows = [
        (4, generate_prose(2, 50)),
        (5, generate_prose(3, 50)),
        (None, generate_prose(4, 50)),
    ]
    docs_df = documents(spark, [*rows, *unrelated_rows, *unrelated_rows[::2]])
    expected_df = documents(spark, [rows[1], rows[3], *unrelated_rows])
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected_df)
    assert simhash.find_near_duplicates(docs_df.limit(0)).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in reference_component_ids(fingerprints, 2).items()
    ]
    assert_same_rows(simhash.run_simhash_groups(spark, sample_dir), expected)


def test_uses_salted_join_above_broadcast_threshold(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS k"
    )
    lookup_df = spark.range(40).selectExpr("id AS k", "-id AS v")
    joined_df = skew_safe_left_join(
        skewed_df, lookup_df, ["k"], "id", broadcast_bytes=10
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", "left"))
