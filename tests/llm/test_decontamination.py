"""Test decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sectorcast.llm import decontamination
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(matched_id) for matched_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 900])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(1)
    passage = generate_prose("item", 30)
    other_passage = generate_prose("other item", 14)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (2, other_passage),
        (None, generate_prose("nameless", 20)),
    ]
    items += [(3, "two words"), (4, "école"), (5, None), (6, "?!"), (7, "a " * 20)]
    items += [(20 + n, " ".join(rng.choices("ab", k=n))) for n in (5, 12, 13, 14, 25)]
    words = passage.split()
    texts = [
        f"{generate_prose(1, 50)} {passage.upper()} {other_passage} {generate_prose('nameless', 20)}",
        "--".join(words[3:16]),
        " ".join(words[3:15]),
        " ".join(words[15:]),
        "a " * 500,
        *[" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(150)],
    ]
    rows = with_edge_case_rows(texts)
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    assert_same_rows(
        result_df.drop("spans"), list(brute_force_contamination(rows, items))
    )


def test_contamination_threshold_is_five_percent_inclusive(spark):
    item = " ".join(f"q{n}" for n in range(13))
    docs_df = documents(spark, [f"{item} {'z ' * 247}", f"z {item} {'z ' * 247}", "z"])
    benchmark_df = benchmark(spark, [(1, item)])
    result_df = decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id", "spans"
    )
    expected_spans = [[{"start": 0, "end": 13}], [{"start": 1, "end": 14}], []]
    assert_same_rows(result_df, list(enumerate(expected_spans)))
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        docs_df.filter("doc_id > 0"),
    )
    null_id_df = documents(spark, [(None, item), (None, "clean"), (None, None)])
    filtered_df = decontamination.drop_contaminated(null_id_df, benchmark_df)
    assert_same_rows(filtered_df.select("text"), [("clean",), (None,)])


def test_filtering_with_multiple_blocks_preserves_all_columns(spark):
    items = [(n, generate_prose(f"item {n}", 20)) for n in range(3)]
    clean_rows = [
        (7, generate_prose("clean", 40)),
        (7, generate_prose("clean", 40)),
        (None, None),
    ]
    docs_df = documents(spark, items + clean_rows)
    filtered_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, items), block_bytes=400
    )
    assert_same_rows(filtered_df, documents(spark, clean_rows))


def test_handles_empty_tables(spark):
    find_contamination = decontamination.find_contamination
    benchmark_df = benchmark(spark, [(1, "one")])
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    result_df = find_contamination(documents(spark, ["one"]), benchmark_df.limit(0))
    assert collect_rows(result_df) == [(0, 1, 0, [], [], False)]


def test_job_matches_brute_force_without_shuffle(spark, sample_dir):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    items = collect_rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in brute_force_contamination(rows, items)
    ]
    result_df = decontamination.run_benchmark_contamination(spark, sample_dir)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_same_rows(result_df, expected)
