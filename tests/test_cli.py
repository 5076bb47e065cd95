from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest

from sessioncast import cli
from sessioncast.models.sizes import COMPACT, FULL
from sessioncast.plans import workflow
from sessioncast.presets import EXPORT_COLUMNS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_run_writes_result_alongside_other_job_output(awkward, tmp_path):
    cli.main(["run", "visitor_log_of_sum", awkward, str(tmp_path)])
    visitors = pd.read_parquet(f"{awkward}/submission_template.parquet")
    assert len(pd.read_parquet(tmp_path / "results/visitor_log_of_sum")) == len(
        visitors
    )
    assert (tmp_path / "log_of_sum/forecast.csv").is_dir()


def test_load_ingests_export_into_data_dir(tmp_path):
    # Synthetic CSV export.
    (tmp_path / "export.csv").write_text(
        ",".join(EXPORT_COLUMNS) + "\nDirect,20170101,{},007,{},007_1,{},{},1,1,1\n"
    )
    cli.main(["load", "test", str(tmp_path / "export.csv"), str(tmp_path / "data")])
    assert list(
        pd.read_parquet(tmp_path / "data/test_sessions.parquet").full_visitor_id
    ) == ["007"]


def test_forecast_runs_all_stages_or_single_stage(spark, monkeypatch):
    monkeypatch.setattr(workflow, "run_all_stages", Mock())
    monkeypatch.setattr(workflow, "Workflow", Mock())
    cli.main(["forecast", "in", "out", "--redo", "model", "--sizes", "compact"])
    cli.main(["forecast", "in", "out", "--only", "blend"])
    workflow.run_all_stages.assert_called_once_with(
        spark, "in", "out", COMPACT, redo=["model"]
    )
    workflow.Workflow.assert_called_once_with(spark, "in", "out", FULL)
    workflow.Workflow().run.assert_called_once_with("blend")
