"""Random forest training and scoring, and a persistable model that includes its feature encoding."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import domain, schemas
from ledgerwatch.concurrency import run_concurrently
from ledgerwatch.fraud.bins import Bins, with_bins
from ledgerwatch.fraud.features import (
    AMOUNT_FEATURE,
    DISCRETE_FEATURES,
    FEATURES,
    LABEL,
    FeatureEncoding,
)
from ledgerwatch.fraud.sampling import (
    SEED,
    deterministic_random,
    stratified_split_index,
)
from ledgerwatch.fraud.trees import TreeParams, grow_trees
from ledgerwatch.fraud.votes import predict_probability
from ledgerwatch.functions.grid import Grid
from ledgerwatch.sources.workspace import (
    Stage,
    materialize,
    path_exists,
    scratch_dir,
    small_frame,
)

SCORE_COLUMNS = ("probabilidad_sospechosa", "prediccion_binaria")

_IMPORTANCES_SCHEMA = schemas.struct(
    posicion=schemas.INT, variable=schemas.TEXT, importancia=schemas.DOUBLE
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Training is deterministic for the same data and settings.

    Training uses all labelled rows unless ``max_rows`` caps the count (to within one row), in which
    case a hash-based stratified sample is used. Scoring always covers every row.
    """

    trees: int = 200
    max_depth: int = 12
    min_split_rows: int = 5
    seed: int = SEED
    max_rows: int | None = None


FOREST = ForestSettings()


@dataclass(frozen=True)
class Forest:
    """A fitted forest, held as nodes and parameters in Spark ML's persistence format."""

    nodes: DataFrame
    features: Sequence[str]
    params: Mapping[str, int] = field(default_factory=dict)

    @cached_property
    def score(self) -> Column:
        """The predicted probability of the suspicious class. The trees are sent to the executors only once."""
        return predict_probability(self.nodes, self.features)

    @cached_property
    def amount_thresholds(self) -> list[float]:
        """The sorted, distinct split thresholds on the amount across all trees, at most one per bin."""
        splits = self.nodes.select("nodeData.split.*")
        amount_splits = splits.filter(
            F.col("featureIndex") == self.features.index(AMOUNT_FEATURE)
        )
        return sorted(
            row[0]
            for row in amount_splits.select(F.explode("leftCategoriesOrThreshold"))
            .distinct()
            .collect()
        )


def build_training_examples(balanced: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return the label and unrounded features of each training row, with a random sampling key ``ticket``.

    Only synthetic rows are materialized. Real rows are cheaper to re-encode from their materialized inputs.
    """
    sampling_key = deterministic_random(
        "event_id, sintetico_id", settings.seed, "example"
    ).alias("ticket")
    is_real = F.isnull("sintetico_id")
    real, synthetic = (
        balanced.filter(condition).select(sampling_key, LABEL, *FEATURES)
        for condition in (is_real, ~is_real)
    )
    examples = real.union(materialize(synthetic))
    fraction = (
        1 if settings.max_rows is None else settings.max_rows / max(examples.count(), 1)
    )
    return (
        examples
        if fraction >= 1
        else examples.filter(
            stratified_split_index(examples, F.col("ticket"), [fraction]) == 0
        )
    )


def fit_forest(
    examples: DataFrame,
    class_counts: Mapping[int, int],
    settings: ForestSettings,
    bins: Bins | None = None,
) -> Forest:
    """Fit a forest on :func:`build_training_examples` output, with balanced class weights from ``class_counts``.

    ``bins`` are fitted here unless provided. Rows are counted once per cell, and each tree draws
    its own bootstrap sample of the full training set from those counts.
    """
    if settings.trees < 1 or settings.min_split_rows < 1 or settings.max_depth < 0:
        raise ValueError(f"no forest can be grown with {settings}")
    total_rows = sum(class_counts.values())
    class_weights = [
        total_rows / (len(class_counts) * class_counts.get(label, 1))
        for label in (0, 1)
    ]
    bins = bins or Bins.fit(examples, total_rows, settings.seed)
    # The minimum applies per child, so requiring half of min_split_rows in each stops smaller nodes from splitting.
    tree_params = TreeParams(
        settings.max_depth,
        math.ceil(settings.min_split_rows / 2),
        class_weights,
        settings.seed,
    )
    nodes = grow_trees(bins.counts(examples), settings.trees, tree_params)
    params = {
        "numTrees": settings.trees,
        "maxDepth": tree_params.max_depth,
        "minInstancesPerNode": tree_params.min_child_rows,
        "seed": tree_params.seed,
    }
    return Forest(
        materialize(_to_spark_ml_nodes(nodes, bins, class_weights)), FEATURES, params
    )


def _to_spark_ml_model(forest: Forest) -> RandomForestClassificationModel:
    """Convert the forest to a Spark ML model by saving it to a scratch directory and loading it back."""
    with scratch_dir(forest.nodes.sparkSession) as folder:
        _write_forest(forest, folder)
        return RandomForestClassificationModel.load(folder)


def _write_forest(forest: Forest, folder: str) -> None:
    """Write the forest in Spark ML's persistence format, directly from the executors."""
    spark = forest.nodes.sparkSession
    shared_params = {"impurity": "gini", **forest.params}
    num_trees = shared_params.pop("numTrees")

    def build_metadata(model_type: str, **params: int | str) -> Column:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "uid": model_type,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": shared_params | params,
            "defaultParamMap": {},
            "numFeatures": len(FEATURES),
            "numClasses": 2,
            "numTrees": num_trees,
        }
        return F.lit(json.dumps(metadata)).alias("metadata")

    forest_metadata = spark.range(1, numPartitions=1).select(
        build_metadata("RandomForest", numTrees=num_trees, featureSubsetStrategy="sqrt")
    )
    trees_metadata = spark.range(num_trees, numPartitions=1).select(
        F.col("id").cast("int"), build_metadata("DecisionTree"), F.lit(1.0)
    )
    writes = [
        lambda: forest_metadata.write.text(f"{folder}/metadata"),
        lambda: trees_metadata.toDF("_1", "_2", "_3").write.parquet(
            f"{folder}/treesMetadata"
        ),
        lambda: forest.nodes.write.parquet(f"{folder}/data"),
    ]
    run_concurrently(spark, writes)


def _get_stage_paths(folder: str, uids: Sequence[str]) -> list[str]:
    return [f"{folder}/stages/{index}_{uid}" for index, uid in enumerate(uids)]


def _to_spark_ml_nodes(
    nodes: DataFrame, bins: Bins, class_weights: Sequence[float]
) -> DataFrame:
    """Convert the nodes from :func:`grow_trees` to the schema of a saved Spark ML forest."""
    neg_weight = F.col("negatives") * class_weights[0]
    pos_weight = F.col("positives") * class_weights[1]
    is_internal = F.col("child") >= 0
    thresholds = F.from_json(F.lit(json.dumps(bins.thresholds)), "array<array<double>>")
    threshold = F.array(thresholds[F.col("feature")][F.col("bin")])
    split = F.struct(
        F.when(is_internal, F.col("feature")).otherwise(-1).alias("featureIndex"),
        F.when(is_internal, threshold)
        .otherwise(F.array())
        .alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        F.col("node").alias("id"),
        (pos_weight > neg_weight).cast("double").alias("prediction"),
        F.zeroifnull(
            F.try_divide(2 * neg_weight * pos_weight, (neg_weight + pos_weight) ** 2)
        ).alias("impurity"),
        F.array(neg_weight, pos_weight).alias("impurityStats"),
        F.expr("negatives + positives AS rawCount"),
        F.when(is_internal, F.col("gain")).otherwise(-1.0).alias("gain"),
        F.col("child").alias("leftChild"),
        F.when(is_internal, F.col("child") + 1).otherwise(-1).alias("rightChild"),
        split.alias("split"),
    )
    return nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData"))


def with_scores(forest: Forest, rows: DataFrame) -> DataFrame:
    """Add the predicted probability of the suspicious class and the resulting binary prediction."""
    is_flagged = F.col("probabilidad_sospechosa") > domain.DECISION_SCORE
    scored = rows.withColumn("probabilidad_sospechosa", forest.score)
    return scored.withColumn("prediccion_binaria", is_flagged.cast("int"))


def _with_cell_scores(forest: Forest, encoded: DataFrame, stage: Stage) -> DataFrame:
    """Score encoded transactions like :func:`with_scores`, but evaluate the trees only once per cell.

    Rows share a cell if they differ only in amount and fall in the same amount bin. The encoding allows
    about half a million cells, so the cell scores can be broadcast regardless of the row count.
    """
    thresholds = forest.amount_thresholds or [0.0]
    grid = Grid({"_bin": len(thresholds) + 1, **DISCRETE_FEATURES})
    binned = with_bins(encoded, {AMOUNT_FEATURE: thresholds}, ["_bin"])
    rows_with_cell = binned.withColumn("_cell", grid.cell())
    cells = rows_with_cell.groupBy("_cell").agg(
        F.max(AMOUNT_FEATURE).alias(AMOUNT_FEATURE)
    )
    # The cells are small but expensive to score, so they must not be coalesced into one partition.
    repartitioned = cells.repartition(
        encoded.sparkSession.sparkContext.defaultParallelism
    )
    cell_features = repartitioned.selectExpr("*", *grid.coordinates("_cell"))
    cell_scores = stage(
        with_scores(forest, cell_features).select("_cell", *SCORE_COLUMNS)
    )
    return rows_with_cell.drop(*SCORE_COLUMNS).join(
        F.broadcast(cell_scores), "_cell", "left"
    )


@dataclass(frozen=True)
class FraudModel:
    """A standard Spark ML pipeline that scores model inputs: feature encoding, vector assembly and random forest.

    ``trees`` holds the same forest in a form suited to batch scoring. It is sufficient for saving,
    loading and scoring, so the Spark ML model, which is slow to build, is created lazily.
    """

    encode: SQLTransformer
    assembler: VectorAssembler
    trees: Forest
    forest_dir: str | None = None

    @classmethod
    def assemble(cls, encoding: FeatureEncoding, forest: Forest) -> "FraudModel":
        """Combine the fitted encoding and forest so that they are always saved and used together."""
        encoder = SQLTransformer(
            statement=f"SELECT *, {', '.join(encoding.expressions())} FROM __THIS__"
        )
        return cls(
            encoder,
            VectorAssembler(inputCols=list(forest.features), outputCol="features"),
            forest,
        )

    @classmethod
    def load(cls, folder: str) -> "FraudModel":
        """Load a model written by :meth:`save`."""
        spark = PipelineModel.read().sparkSession
        metadata = json.loads(spark.read.text(f"{folder}/metadata").first().value)
        encoder_dir, assembler_dir, forest_dir = _get_stage_paths(
            folder, metadata["paramMap"]["stageUids"]
        )
        reads = [
            lambda: SQLTransformer.load(encoder_dir),
            lambda: VectorAssembler.load(assembler_dir),
            lambda: spark.read.parquet(f"{forest_dir}/data"),
        ]
        encoder, assembler, nodes = run_concurrently(spark, reads)
        return cls(
            encoder, assembler, Forest(nodes, assembler.getInputCols()), forest_dir
        )

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        """The fitted forest as a Spark ML model."""
        return (
            RandomForestClassificationModel.load(self.forest_dir)
            if self.forest_dir
            else _to_spark_ml_model(self.trees)
        )

    @cached_property
    def pipeline(self) -> PipelineModel:
        """All three stages as a Spark ML ``PipelineModel``."""
        return PipelineModel([self.encode, self.assembler, self.forest])

    def save(self, folder: str) -> None:
        """Save the model to a new directory. An existing model is never overwritten."""
        spark = self.trees.nodes.sparkSession
        if self.forest_dir or path_exists(spark, folder):
            # Spark ML's writer preserves all parameters of a loaded forest and fails if the path already exists.
            self.pipeline.save(folder)
            return
        uids = [self.encode.uid, self.assembler.uid, "RandomForest"]
        writers = [
            self.encode.save,
            self.assembler.save,
            partial(_write_forest, self.trees),
        ]
        run_concurrently(spark, map(partial, writers, _get_stage_paths(folder, uids)))
        metadata = {
            "class": "org.apache.spark.ml.PipelineModel",
            "uid": "FraudModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "paramMap": {"stageUids": uids},
            "defaultParamMap": {},
        }
        # Write the metadata last so that a partially saved model cannot be loaded.
        spark.range(1, numPartitions=1).select(F.lit(json.dumps(metadata))).write.text(
            f"{folder}/metadata"
        )

    def score(self, inputs: DataFrame, stage: Stage = materialize) -> DataFrame:
        """Add the score and predicted class to rows from :func:`build_model_inputs`, without shuffling them.

        Batch inputs are read twice, so they should be materialized first. ``stage`` persists
        the per-cell scores until the result has been read.
        """
        encoded = self.encode.transform(inputs)
        can_score_by_cell = not inputs.isStreaming and all(
            (name, "int") in encoded.dtypes for name in DISCRETE_FEATURES
        )
        scored = (
            _with_cell_scores(self.trees, encoded, stage)
            if can_score_by_cell
            else with_scores(self.trees, encoded)
        )
        return scored.select(*inputs.columns, *SCORE_COLUMNS)

    def importances(self, spark: SparkSession, limit: int = 15) -> DataFrame:
        """Return the top ``limit`` features, ranked by importance (normalized impurity decrease)."""
        importance_by_feature = dict(
            zip(FEATURES, self.forest.featureImportances.toArray().tolist())
        )
        top_features = sorted(
            importance_by_feature, key=lambda name: (-importance_by_feature[name], name)
        )[:limit]
        rows = [
            (rank, name, importance_by_feature[name])
            for rank, name in enumerate(top_features, start=1)
        ]
        return small_frame(spark, rows, _IMPORTANCES_SCHEMA)
