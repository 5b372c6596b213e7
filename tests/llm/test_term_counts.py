"""Test document frequency counting."""

from sectorcast.llm.sanitising import _count_document_frequencies
from tests.llm.corpora import documents
from tests.support import assert_same_rows


def test_emits_one_row_per_distinct_word_in_partition(spark):
    texts_df = (
        documents(spark, ["Rain, rain and fog", "", "fog"] * 50)
        .select("text")
        .coalesce(1)
    )
    counts_df = texts_df.mapInArrow(
        _count_document_frequencies, "word binary, count long"
    )
    assert_same_rows(counts_df, [(b"rain", 50), (b"and", 50), (b"fog", 100)])
