"""Experiment tracking on top of the run log: log candidates, rank them, and refit the best one."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from meterloom.columns import PLANT_KEYS
from meterloom.operators.forecaster import Forecaster
from meterloom.operators.runs import SETTING_NAMES, leaderboard
from meterloom.operators.splits import has_folds
from meterloom.operators.tuning import N_RANDOM_TRIALS, study_identity
from meterloom.plans.inputs import read_plant_features
from meterloom.plans.training import (
    cross_validate,
    log_forecaster,
    save_model,
    training_run,
    tune,
)
from meterloom.sources.results import Results
from meterloom.sources.tables import read_table
from meterloom.stores.run_log import DEFAULT_EXPERIMENT, RunLog
from meterloom.trees.boosting import BoostingSettings
from meterloom.workspace import checkpoint, new_temp_path


@dataclass(frozen=True)
class Experiment:
    """A named group of runs in an output directory's run log.

    No state is held in memory between steps, so each step can run in a separate session.
    """

    spark: SparkSession
    output_dir: str
    name: str = DEFAULT_EXPERIMENT

    def log_baseline(self, features: DataFrame) -> None:
        """Cross-validate the default hyperparameters as the baseline for tuning trials."""
        with self._log().track("baseline") as run:
            cross_validate(run, features)

    def study(
        self,
        features: DataFrame,
        n_trials: int = N_RANDOM_TRIALS,
        pause_after: int | None = None,
    ) -> None:
        """Tune hyperparameters, resuming an unfinished study of these features if one exists.

        With ``pause_after``, stop once the study has that many trials and leave it marked running.
        """
        with self._log().track("study", study_identity(features, PLANT_KEYS)) as run:
            tune(run, features, n_trials, pause_after)

    def leaderboard(self) -> DataFrame:
        """Return all fleet-wide runs with hyperparameters, validation error and candidate rank."""
        return leaderboard(self._log().runs().filter("plant_id IS NULL")).drop(
            "plant_id"
        )

    def refit_winner(self, features: DataFrame) -> Results:
        """Refit the top-ranked candidate on all rows and publish the model under a new run.

        Hyperparameters missing from the candidate fall back to the baseline defaults.
        """
        if not (best_run := self.leaderboard().filter("place = 1").first()):
            raise ValueError(
                f"The experiment {self.name} has no finished run with an error"
            )
        defaults = asdict(BoostingSettings())
        settings = BoostingSettings(
            **{name: best_run[name] or defaults[name] for name in SETTING_NAMES}
        )
        forecaster = Forecaster(settings=settings)
        with training_run(self.spark, "refit", self.output_dir, self.name) as (
            run,
            results,
        ):
            log_forecaster(run, forecaster)
            run.params["source_run_id"] = best_run.run_id
            run.metrics |= {"n_valid": best_run.n_valid, "val_mae": best_run.val_mae}
            save_model(results, run, forecaster.fit(features, PLANT_KEYS))
        return results

    def _log(self) -> RunLog:
        return RunLog(self.spark, self.output_dir, self.name)


def tracked_training_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = DEFAULT_EXPERIMENT,
    pause_after: int = 4,
) -> DataFrame:
    """Log a baseline, pause and resume a study, refit the best candidate, and return the runs.

    ``status_at_stop`` is each run's status while the study was paused. If no plant has enough
    rows for validation, there is nothing to compare and no runs are logged.
    """
    features = checkpoint(read_plant_features(spark, data_dir))
    experiment = Experiment(spark, output_dir or new_temp_path(spark, "results"), name)
    runs_at_pause = experiment.leaderboard()
    if has_folds(features, PLANT_KEYS):
        experiment.log_baseline(features)
        experiment.study(features, pause_after=pause_after)
        runs_at_pause = experiment.leaderboard()
        experiment.study(features)
        experiment.refit_winner(features)
    runs_at_pause = runs_at_pause.selectExpr("run_id", "status AS status_at_stop")
    result_columns = (
        "status",
        "status_at_stop",
        *SETTING_NAMES,
        "n_valid",
        "val_mae",
        "place",
    )
    runs = experiment.leaderboard().join(runs_at_pause, "run_id", "left")
    return runs.select("run_name", "parent_name", *result_columns)


def run_leaderboard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load archived runs into a run log and rank each plant's baselines and trials."""
    run_log = RunLog(spark, store_dir or new_temp_path(spark, "store"))
    run_log.apply(read_table(spark, data_dir, "training_runs"))
    return leaderboard(run_log.runs())
