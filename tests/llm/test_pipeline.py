"""Test that the packed sequences reflect every pipeline stage. All documents are synthetic."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_rows


def write_pipeline_inputs(spark, folder, rows, benchmark_text):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_drops_bad_documents_and_packs_clean_ones(spark, tmp_path, tokenizer_dir):
    benchmark_text = generate_prose("item", 40)
    pii_template = generate_prose("private", 200) + " Write to {} today."
    clean_texts = {
        doc_id: generate_prose(doc_id, 100 + 40 * doc_id) for doc_id in range(30)
    }
    clean_texts |= {
        30: generate_prose("long", 100_000),
        None: generate_prose("no id", 99),
    }
    bad_texts = [
        " | ".join(generate_prose("menu", 200).split()),
        generate_prose("refrain", 30) * 9,
        clean_texts[7],
        clean_texts[30] + " Also.",
        f"{generate_prose('leak', 200)} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *clean_texts.items(),
        (50, pii_template.format("ann@example.org")),
        *enumerate(bad_texts, 100),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("step-*"))
    pieces_df = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, rows, benchmark_text)
    )
    # Only the checkpoints for the packed sequences and their index should remain.
    assert len(set(checkpoint_dir.glob("step-*")) - existing_checkpoints) == 2

    encode = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json").encode
    expected_texts = clean_texts | {50: pii_template.format("[EMAIL]")}
    token_counts = dict(collect_rows(pieces_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, text in expected_texts.items()
    }


@pytest.mark.usefixtures("tokenizer_dir")
def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    folder = write_pipeline_inputs(spark, tmp_path, [], "one item")
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *cleaned_dfs, packed_df = [
        stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in cleaned_dfs)
    assert packed_df.isEmpty()
