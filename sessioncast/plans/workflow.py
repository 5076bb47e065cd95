"""End-to-end pipeline from raw sessions to the blended forecast, organized into resumable stages."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sessioncast.models.sizes import FULL, ModelSizes
from sessioncast.operators.forecasts import FORECAST
from sessioncast.operators.joins import join_one_to_one
from sessioncast.operators.splits import TEST, in_split
from sessioncast.plans.cleaning import clean_sessions
from sessioncast.plans.encoding import encode_static_features
from sessioncast.plans.features import derive_static_features
from sessioncast.plans.forecasts import BLEND, blend_with_base
from sessioncast.plans.stages import read_published
from sessioncast.plans.two_stage import TWO_STAGE, forecast_from_encoded
from sessioncast.presets import VISITOR_ID
from sessioncast.runtime import resolve_output_folder
from sessioncast.sources.folders import Journal, fingerprint

logger = logging.getLogger(__name__)

STAGES = ("clean", "features", "encode", "model", "blend")

# Input tables that each stage reads from the data folder.
_INPUTS = {
    "clean": ("train_sessions", "test_sessions"),
    "blend": ("submission_template", "base_predictions"),
}


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: ModelSizes = FULL,
    redo: Collection[str] = (),
) -> DataFrame:
    """Run all pipeline stages and return the blended forecast for each visitor in the submission template.

    Reruns with the same output folder reuse finished stages whose input files have the same name, size and
    modification time. List a stage in ``redo`` to force it and all downstream stages to rerun.
    """
    workflow = Workflow(
        spark, data_dir, resolve_output_folder(spark, output_dir), sizes
    )
    for stage in STAGES:
        if stage in redo or not workflow.is_finished(stage):
            workflow.run(stage)
        else:
            logger.info("Reusing the finished stage %s", stage)
    return workflow.result()


@dataclass(frozen=True)
class Workflow:
    """Runs each stage on the previous stage's persisted output and tracks progress in a commit log.

    A stage is logged as started before it modifies its output, then as finished along with its input lineage.
    This ensures a stage is never reused if its output is incomplete or an upstream stage has been rerun.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    sizes: ModelSizes = FULL

    def run(self, stage: str) -> None:
        """Run one stage, overwriting its previous output."""
        upstream_stage = _previous_stage(stage)
        if upstream_stage and not self.is_finished(upstream_stage):
            raise RuntimeError(
                f"The stage {stage} needs the stage {upstream_stage} to be finished first"
            )
        logger.info("Running the stage %s in %s", stage, self.folder)
        lineage = self._made_from(stage)
        self._journal(stage).append({"finished": None})
        self._work()[stage]()
        self._journal(stage).append(
            {"finished": uuid.uuid4().hex, "made_from": lineage}
        )

    def is_finished(self, stage: str) -> bool:
        entry = self._entry(stage)
        upstream_stage = _previous_stage(stage)
        if not entry["finished"] or entry["made_from"] != self._made_from(stage):
            return False
        return upstream_stage is None or self.is_finished(upstream_stage)

    def result(self) -> DataFrame:
        """Return the published blended forecast with each visitor's count of valid test ``sessions``."""
        blended_df = read_published(self.spark, self.folder, BLEND)
        joined_df = join_one_to_one(
            blended_df,
            self._model_forecast().select(VISITOR_ID, "sessions"),
            [VISITOR_ID],
        )
        return joined_df.fillna({"sessions": 0}).select(
            VISITOR_ID, "sessions", "base_value", "model_value", FORECAST
        )

    def _work(self) -> dict[str, Callable[[], DataFrame]]:
        spark, folder = self.spark, self.folder
        return {
            "clean": lambda: clean_sessions(spark, self.data_dir, folder),
            "features": lambda: derive_static_features(spark, folder),
            "encode": lambda: encode_static_features(spark, folder),
            "model": lambda: forecast_from_encoded(spark, folder, self.sizes),
            "blend": lambda: blend_with_base(
                spark, self.data_dir, folder, {"model_value": self._model_forecast()}
            ),
        }

    def _made_from(self, stage: str) -> dict[str, str | int | None]:
        upstream_stage = _previous_stage(stage)
        input_paths = [
            f"{self.data_dir}/{name}.{extension}"
            for name in _INPUTS.get(stage, ())
            for extension in ("parquet", "csv")
        ]
        return {
            "source": (
                self._entry(upstream_stage)["finished"]
                if upstream_stage
                else self.data_dir
            ),
            "files": fingerprint(self.spark, input_paths),
            "sizes": repr(self.sizes) if stage == "model" else None,
        }

    def _model_forecast(self) -> DataFrame:
        return read_published(self.spark, self.folder, TWO_STAGE).filter(in_split(TEST))

    def _journal(self, stage: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/progress/{stage}")

    def _entry(self, stage: str) -> dict:
        return self._journal(stage).latest()[1] or {"finished": None}


def _previous_stage(stage: str) -> str | None:
    index = STAGES.index(stage)
    return STAGES[index - 1] if index else None
