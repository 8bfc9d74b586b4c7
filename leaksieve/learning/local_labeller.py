"""An on-cluster classifier that labels redacted text when hosted models are not allowed.

Uses naive Bayes on hashed word features. Training is a single counting pass, so it scales like any
aggregation and is deterministic. The model stores only counts per hash bucket, never the words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.labelling import fail_closed
from leaksieve.operators.redaction import redact
from leaksieve.operators.review import filter_in_taxonomy
from leaksieve.session import checkpoint_frame
from leaksieve.sources.outputs import Output
from leaksieve.taxonomy import Taxonomy

TARGETS = ("sensitivity", "category")
NUM_FEATURES = 2**15

# Most hash buckets are empty, so the default smoothing of 1 would dominate the counts of rare labels.
_SMOOTHING = 0.1

_MODEL_NAME = "local_labeller"
_CLASSES_SCHEMA = ", ".join(f"{target} array<string>" for target in TARGETS)


@dataclass(frozen=True)
class LocalLabeller:
    """The class labels seen in training and the fitted classifier for each target column."""

    classes: dict[str, list[str]]
    models: dict[str, NaiveBayesModel]

    @classmethod
    def train(
        cls, golden_df: DataFrame, taxonomy: Taxonomy, num_features: int = NUM_FEATURES
    ) -> LocalLabeller:
        """Train on the golden records that have non-null text and labels in the taxonomy."""
        valid_df = (
            filter_in_taxonomy(golden_df, taxonomy)
            .where("text IS NOT NULL")
            .select(*TARGETS, "text")
        )
        train_df = checkpoint_frame(
            _with_features(redact(valid_df), num_features).select(*TARGETS, "features")
        )
        classes_df = train_df.agg(
            *(F.sort_array(F.collect_set(target)).alias(target) for target in TARGETS)
        )
        classes = classes_df.first().asDict()
        estimator = NaiveBayes(
            smoothing=_SMOOTHING,
            rawPredictionCol="",
            predictionCol="",
            probabilityCol="_odds",
        )
        models = {
            target: estimator.fit(
                train_df.withColumn(
                    "label", F.array_position(F.lit(labels), F.col(target)) - 1
                )
            )
            for target, labels in classes.items()
            if labels
        }
        return cls(classes, models)

    @classmethod
    def load(cls, output: Output) -> LocalLabeller:
        """Load the most recently saved labeller."""
        model_dir = output.current(_MODEL_NAME)
        classes = (
            output.spark.read.schema(_CLASSES_SCHEMA)
            .json(f"{model_dir}/classes")
            .first()
            .asDict()
        )
        models = {
            name: NaiveBayesModel.load(f"{model_dir}/{name}")
            for name in TARGETS
            if classes[name]
        }
        return cls(classes, models)

    def save(self, output: Output) -> None:
        """Publish the class labels and both models as a single version."""
        label_cols = (
            F.lit(self.classes[name]).cast("array<string>").alias(name)
            for name in TARGETS
        )
        with output.new_version(_MODEL_NAME) as model_dir:
            output.spark.range(1, numPartitions=1).select(*label_cols).write.json(
                f"{model_dir}/classes"
            )
            for target, model in self.models.items():
                model.save(f"{model_dir}/{target}")

    def predict(self, redacted_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
        """Add both predicted targets and the sensitivity ``confidence``. Fail closed if untrained."""
        if not self.models:
            fallback = fail_closed(taxonomy)
            return redacted_df.withColumns(
                {name: F.lit(fallback[name]) for name in (*TARGETS, "confidence")}
            )
        scored_df = _with_features(redacted_df, self.models[TARGETS[0]].numFeatures)
        for target in TARGETS:
            probabilities = F.col(f"_{target}")
            best_position = F.array_position(
                probabilities, F.array_max(probabilities)
            ).cast("int")
            scored_df = (
                self.models[target]
                .transform(scored_df)
                .withColumn(f"_{target}", vector_to_array(F.col("_odds")))
                .withColumn(
                    target, F.element_at(F.lit(self.classes[target]), best_position)
                )
                .drop("_odds")
            )
        return scored_df.select(
            *redacted_df.columns,
            *TARGETS,
            F.array_max("_sensitivity").alias("confidence"),
        )


def _with_features(redacted_df: DataFrame, num_features: int) -> DataFrame:
    """Add binary bag-of-words ``features`` from ``redacted``. Placeholders count as words; digits do not."""
    words = F.regexp_extract_all(F.lower("redacted"), F.lit(r"[\p{L}_]++"), 0)
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(redacted_df.withColumn("_words", words)).drop("_words")
