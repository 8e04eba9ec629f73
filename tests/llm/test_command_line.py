"""Tests for running corpus jobs from the command line."""

import pytest

from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import make_df, rows
from viewmart.llm.__main__ import main


def test_token_counts_reuses_cache_across_runs(spark, tmp_path):
    docs = [(1, "two words"), (2, "two words"), (3, None)]
    make_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    cache_dir = f"{tmp_path}/cache"
    for output_dir in (f"{tmp_path}/first", f"{tmp_path}/second"):
        main(["token_counts", str(tmp_path), output_dir, "--cache-dir", cache_dir])
        assert rows(spark.read.parquet(output_dir), "doc_id", "n_tokens") == [
            (1, 2),
            (2, 2),
            (3, 0),
        ]
        assert spark.read.parquet(cache_dir).count() == 2


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "tables", "output"])
    assert "line_dedup" in capsys.readouterr().err
