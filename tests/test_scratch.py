"""Test the scoping and cleanup of scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from sectorcast.sources.scratch import ScratchScope, freeing_scratch, materialize


def input_files_exist(df):
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_cleanup_deletes_intermediate_tables_and_keeps_outer_scope_result(spark):
    existing_df = materialize(spark.range(3))
    with ScratchScope() as result_scope:
        with freeing_scratch():
            intermediate_df = materialize(existing_df.filter("id > 0"))
            result_df = result_scope.materialize(intermediate_df)
            assert input_files_exist(intermediate_df)
        assert not input_files_exist(intermediate_df)
        assert result_df.count() == 2
    assert input_files_exist(existing_df) and not input_files_exist(result_df)


def test_failed_scope_deletes_only_its_own_tables(spark):
    with freeing_scratch():
        with pytest.raises(RuntimeError), freeing_scratch():
            inner_df = materialize(spark.range(1))
            raise RuntimeError
        outer_df = materialize(spark.range(1))
        assert input_files_exist(outer_df) and not input_files_exist(inner_df)
    assert not input_files_exist(outer_df)
