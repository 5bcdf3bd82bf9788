"""End-to-end evapotranspiration study: compare models, then run what-if scenarios with the best."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from rainledger.models import evaluation, result_files, scenarios
from rainledger.models.cases import (
    FEATURES,
    FREE_FEATURES,
    LABEL,
    FIXED_FEATURES,
    PREDICTION,
    is_training,
    split_samples,
)
from rainledger.models.estimators import (
    CANDIDATES,
    FOREST,
    LINEAR,
    FitFunction,
    fit_all,
    predict,
)
from rainledger.models.result_files import format_number, format_success_rate
from rainledger.models.stored import RatedModel
from rainledger.session import create_small_df
from rainledger.thresholds import LOW_ET_MM
from rainledger.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Comparison:
    """Candidate models fitted and evaluated on the same training/validation split."""

    split: DataFrame
    models: Mapping[str, PipelineModel]
    scores: Mapping[str, Row]

    @classmethod
    def run(
        cls, samples: DataFrame, candidates: Mapping[str, FitFunction] = CANDIDATES
    ) -> "Comparison":
        split_df = split_samples(samples)
        models = fit_all(split_df.filter(is_training()), candidates)
        return cls(
            split_df,
            models,
            evaluation.evaluate_all(models, split_df.filter(~is_training())),
        )

    @property
    def best(self) -> RatedModel:
        name = evaluation.select_best_model(self.scores)
        return RatedModel(
            self.models.get(name), name, self.scores[name].r2 if name else None
        )

    def table(self) -> DataFrame:
        return evaluation.build_comparison_table(
            self.split.sparkSession, self.scores, self.split.count()
        )

    def files(self) -> dict[str, DataFrame]:
        """Return the five dataset and model result tables, keyed by output name."""
        spark = self.split.sparkSession
        forest_models = {
            name: model for name, model in self.models.items() if name == FOREST
        }
        importances_df = evaluation.feature_importances(spark, forest_models)
        linear_fit = evaluation.extract_standardized_fit(self.models.get(LINEAR))
        return {
            "feature_correlations": evaluation.feature_correlations(self.split),
            "split_sizes": result_files.split_sizes(self.split),
            "model_comparison": result_files.model_comparison(self.table()),
            "linear_coefficients": evaluation.linear_coefficients(spark, linear_fit),
            "forest_importances": result_files.select_model_importances(
                importances_df, FOREST
            ),
        }


@dataclass(frozen=True)
class Findings:
    """Results of the baseline, what-if and recommendation steps for one model."""

    cases: DataFrame
    rated: RatedModel
    target: float
    low_cases: int
    fixed: Mapping[str, float | None]
    baseline: Row | None
    scored: DataFrame
    advice: DataFrame

    @classmethod
    def of(
        cls, samples: DataFrame, rated_model: RatedModel, target: float = LOW_ET_MM
    ) -> "Findings":
        fixed = scenarios.fixed_values(samples, target)
        scored_df = materialize(
            scenarios.what_if(samples, rated_model.model, fixed, target)
        )
        baseline = scenarios.baseline(samples, rated_model.model, target).first()
        log.info("baseline scenario with %s: %s", rated_model.name, baseline)
        return cls(
            cases=samples,
            rated=rated_model,
            target=target,
            low_cases=samples.filter(col(LABEL) < target).count(),
            fixed=fixed,
            baseline=baseline,
            scored=scored_df,
            advice=materialize(
                scenarios.recommend(scored_df, rated_model.model, target)
            ),
        )

    def outcome(self) -> DataFrame:
        """Return a one-row summary, or no rows if no sample has observed ET below the target."""
        return self.advice.select(
            "cases",
            lit(self.low_cases).cast("long").alias("low_cases"),
            "fixed_temp",
            "fixed_radiation",
            lit(self.rated.name).cast("string").alias("best_model"),
            lit(self.rated.r2).cast("double").alias("r2"),
            "valid_cases",
            *FREE_FEATURES,
            PREDICTION,
            (col(PREDICTION) < self.target).alias("target_met"),
        )

    def steps(self) -> DataFrame:
        """Return the description and result of each of the seven steps in this run."""
        model_name = self.rated.name or "the best model"
        descriptions = [
            f"Find the cases whose observed ET is below {self.target} mm",
            "Score their mean rain, sunshine and wind under typical temperature and radiation",
            "Take their mean temperature and radiation as fixed values",
            "Put the fixed values into every case",
            f"Score those with {model_name} and keep the predictions below {self.target} mm",
            "Describe the combinations that were kept",
            "Recommend their mean and check it with the model",
        ]
        results = self._step_results()
        results += ["Not reached"] * (len(descriptions) - len(results))
        rows = [
            (i, *step) for i, step in enumerate(zip(descriptions, results), start=1)
        ]
        schema = "step int, description string, result string"
        return create_small_df(self.scored.sparkSession, rows, schema)

    def predictions(self) -> DataFrame:
        """Union the per-sample 'observed' and 'what_if' predictions with the 'baseline' prediction.

        Every row includes the recommendation. Empty if no sample has observed ET below the target.
        """
        columns = [*FEATURES, PREDICTION]
        baseline_cols = [
            f"typical_{name}" if name in FIXED_FEATURES else name for name in columns
        ]
        baseline_df = create_small_df(
            self.cases.sparkSession,
            [[self.baseline[name] for name in baseline_cols]] if self.baseline else [],
            ", ".join(f"{name} double" for name in columns),
        )
        recommendation = self.advice.first()
        source_cols = {**{name: name for name in FREE_FEATURES}, "et": PREDICTION}
        recommendation_cols = [
            lit(recommendation and recommendation[column])
            .cast("double")
            .alias(f"recommended_{name}")
            for name, column in source_cols.items()
        ]

        def build_scenario_df(scenario: str, scored_df: DataFrame) -> DataFrame:
            label = col(LABEL) if scenario == "observed" else lit(None).cast("double")
            return scored_df.select(
                lit(scenario).alias("scenario"),
                lit(self.rated.name).cast("string").alias("model"),
                *FEATURES,
                label.alias(LABEL),
                PREDICTION,
                (col(PREDICTION) < self.target).alias("below_target"),
                *recommendation_cols,
            )

        observed_df = predict(
            self.rated.model, self.cases.filter(lit(self.low_cases > 0))
        )
        simulated_df = build_scenario_df("what_if", self.scored).union(
            build_scenario_df("baseline", baseline_df)
        )
        return build_scenario_df("observed", observed_df).union(simulated_df)

    def files(self) -> dict[str, DataFrame]:
        """Return the five scenario result tables, keyed by output name."""
        spark = self.cases.sparkSession
        rated_model = self.rated
        profile_df = scenarios.profile_what_if(self.scored)
        return {
            "fixed_values": result_files.fixed_values(spark, self.fixed, self.target),
            "valid_combinations": result_files.valid_combinations(self.scored),
            "what_if_statistics": result_files.what_if_statistics(profile_df),
            "final_report": result_files.final_report(
                spark,
                self.advice.first(),
                rated_model.name,
                rated_model.r2,
                self.target,
            ),
            "step_summary": self.steps(),
        }

    def _step_results(self) -> list[str]:
        """Return a result summary for each completed step."""
        results = [f"{self.low_cases:,} cases are below the target"]
        recommendation = self.advice.first()
        if recommendation is None:
            return results
        baseline_status = "meets" if self.baseline.target_met else "misses"
        results += [
            f"{format_number(self.baseline.predicted_et, 4)} mm, which {baseline_status} the target",
            f"{format_number(recommendation.fixed_temp)} °C and {format_number(recommendation.fixed_radiation)} MJ/m²",
            f"{recommendation.cases:,} combinations",
            f"{recommendation.valid_cases:,} combinations kept ({format_success_rate(recommendation)})",
        ]
        if recommendation.valid_cases:
            results += [
                f"On average {format_number(recommendation.precipitation_hours)} h of precipitation, "
                f"{format_number(recommendation.sunshine_hours)} h of sunshine "
                f"and wind of {format_number(recommendation.wind_speed)} km/h",
                f"{format_number(recommendation.predicted_et, 4)} mm: {recommendation.status}",
            ]
        return results


@dataclass(frozen=True)
class Study:
    """The model comparison and scenario results from one run of the study."""

    comparison: Comparison
    findings: Findings

    @classmethod
    def run(
        cls,
        samples: DataFrame,
        target: float = LOW_ET_MM,
        candidates: Mapping[str, FitFunction] = CANDIDATES,
    ) -> "Study":
        comparison = Comparison.run(samples, candidates)
        return cls(comparison, Findings.of(comparison.split, comparison.best, target))

    def write(self, folder: str) -> None:
        """Write each of the ten result tables to a CSV directory under ``folder``."""
        spark = self.comparison.split.sparkSession
        result_files.write(
            spark, folder, **self.comparison.files(), **self.findings.files()
        )
