"""Tests that the corpus CLI reads the given paths and writes a plain Parquet directory."""

import pandas as pd
import pytest

from curbcast.llm.__main__ import main
from curbcast.sources.tables import table_path
from tests.llm.corpus import read_pandas_table


def test_classify_with_labels_scores_every_document(spark, sample_dir, tmp_path):
    docs_path, labels_path = (
        table_path(sample_dir, name) for name in ("documents", "labels")
    )
    main(["classify", docs_path, str(tmp_path / "scores"), "--labels", labels_path])
    scores_pdf = pd.read_parquet(tmp_path / "scores")
    assert sorted(scores_pdf.doc_id) == sorted(
        read_pandas_table(sample_dir, "documents").doc_id
    )


def test_reports_missing_required_input(capsys):
    with pytest.raises(SystemExit):
        main(["decontaminate", "in", "out"])
    assert "needs --benchmark" in capsys.readouterr().err
