"""Card-ownership classifier over the raw user export.

The export is parsed into 13 integer features and the label ``is_card``; features are
split exactly 80/20 with a seed, min-max scaled over all users, and a boosted-stump model
(100 depth-1 trees, learning rate 1.0, log loss) is trained on the training rows with
MLlib. The fitted model is saved under the shared work folder and, with its scaling
ranges, reused by the scoring, accuracy and importance jobs of the same session for the
same input, so one training run serves all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.operators.scaling import apply_ranges, fitted_ranges, min_max_scale, ranges_long
from lessonlens.operators.split import exact_split
from lessonlens.session import work_path
from lessonlens.sources.tables import read_table
from lessonlens.sources.text import parse_user_export

FEATURES = ["status", "create_days", "login_days", "pv", "lesson_num", "duration_num",
            "topic_posting_num", "topic_up_num", "topic_reply_num", "talk_posting_num",
            "talk_up_num", "talk_reply_num", "circlepv"]
LABEL = "is_card"


@dataclass(frozen=True)
class BoostingParams:
    rounds: int = 100
    depth: int = 1
    step: float = 1.0
    seed: int = 0
    train_fraction: float = 0.8
    split_seed: int = 0


def feature_table(users: DataFrame) -> DataFrame:
    """uid, the 13 integer features and the label, from the parsed export."""
    return users.select("uid", *FEATURES, LABEL)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(parse_user_export(read_table(spark, data_dir, "user_export")))


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export line: uid, the 13 features, the card label."""
    return user_features(spark, data_dir)


def user_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and range of every feature over all users."""
    return ranges_long(user_features(spark, data_dir), FEATURES)


def user_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with each feature scaled to [0, 1] over all users."""
    return min_max_scale(user_features(spark, data_dir), FEATURES)


def user_train_test_split(spark: SparkSession, data_dir: str, fraction: float = 0.8,
                          seed: int = 0) -> DataFrame:
    """Feature rows flagged ``is_train`` on exactly ``floor(fraction * n)`` of them."""
    return exact_split(user_features(spark, data_dir), fraction, seed)


def assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def export_version(spark: SparkSession, data_dir: str) -> tuple[str, int, int]:
    """The export's folder with a digest of its files' names, sizes and times."""
    files = read_table(spark, data_dir, "user_export").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
    found = files.agg(F.count(F.lit(1)), F.coalesce(digest, F.lit(0))).first()
    return data_dir, found[0], int(found[1])


# Feature ranges computed in this session, by version of the export.
_ranges: dict[tuple[str, int, int], dict] = {}


def feature_ranges(spark: SparkSession, data_dir: str) -> dict:
    """Minimum and maximum of every feature over all exported users, computed once for a version."""
    version = export_version(spark, data_dir)
    if version not in _ranges:
        _ranges[version] = fitted_ranges(user_features(spark, data_dir), FEATURES)
    return _ranges[version]


def prepared_rows(spark: SparkSession, data_dir: str, params: BoostingParams) -> DataFrame:
    """Scaled, assembled feature rows with the split flag and a double label.

    The split is that of ``user_train_test_split``: it is taken before scaling.
    """
    split = user_train_test_split(spark, data_dir, params.train_fraction, params.split_seed)
    scaled = apply_ranges(split, FEATURES, feature_ranges(spark, data_dir))
    return assembled(scaled).withColumn("label", F.col(LABEL).cast("double"))


def boosted_stumps(params: BoostingParams) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=params.rounds,
                         maxDepth=params.depth, stepSize=params.step, seed=params.seed,
                         lossType="logistic")


# Models trained in this session, by version of the export and parameters: where they are saved.
_trained: dict[tuple[tuple[str, int, int], BoostingParams], str] = {}


def card_model(spark: SparkSession, data_dir: str,
               params: BoostingParams = BoostingParams()) -> GBTClassificationModel:
    """The fitted model for this input, trained once for each version of it and saved for reuse."""
    key = (export_version(spark, data_dir), params)
    if key in _trained:
        return GBTClassificationModel.load(_trained[key])
    rows = prepared_rows(spark, data_dir, params)
    train = rows.where("is_train").select("features", "label").persist()
    try:
        model = boosted_stumps(params).fit(train)
    finally:
        train.unpersist()
    path = work_path(spark, "card-model")
    model.write().save(path)
    _trained[key] = path
    return model


def user_card_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the fitted model (non-negative, summing to 1)."""
    model = card_model(spark, data_dir)
    weights = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(FEATURES, [float(w) for w in weights])),
                                 "feature string, importance double")


def user_card_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and the share of test rows predicted correctly."""
    params = BoostingParams()
    model = card_model(spark, data_dir, params)
    rows = prepared_rows(spark, data_dir, params)
    scored = model.transform(rows)
    correct = (F.col("prediction") == F.col("label")).cast("double")
    return scored.agg(
        F.count_if("is_train").cast("bigint").alias("train_rows"),
        F.count_if(~F.col("is_train")).cast("bigint").alias("test_rows"),
        F.coalesce(F.avg(F.when(~F.col("is_train"), correct)), F.lit(0.0)).alias("accuracy"))


def score_users(model: GBTClassificationModel, users: DataFrame, ranges: dict) -> DataFrame:
    """uid, label, probability of a card and predicted class of parsed export rows.

    ``ranges`` are the scaling ranges the model was trained with; works on streams too.
    """
    rows = assembled(apply_ranges(feature_table(users), FEATURES, ranges))
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(
        "uid", LABEL, p.alias("probability"),
        F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def user_card_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported user with the probability of holding a card and the predicted class."""
    model = card_model(spark, data_dir, BoostingParams())
    users = parse_user_export(read_table(spark, data_dir, "user_export"))
    return score_users(model, users, feature_ranges(spark, data_dir))


def user_card_next_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next day's exported users, scored by a model and scaling learned from all of today's."""
    model = card_model(spark, data_dir, BoostingParams(train_fraction=1.0))
    users = parse_user_export(read_table(spark, data_dir, "user_export_next"))
    return score_users(model, users, feature_ranges(spark, data_dir))


def round_margins(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """``df`` with ``contrib``: each tree's weighted output, in boosting order."""
    out = df
    names = []
    for i, tree in enumerate(model.trees):
        name = f"_tree_{i}"
        out = tree.copy().setFeaturesCol("features").setPredictionCol(name).transform(out)
        names.append(name)
    weights = model.treeWeights
    return out.withColumn("contrib", F.array(*[F.col(n) * F.lit(float(w))
                                               for n, w in zip(names, weights)])).drop(*names)


def boosting_curve(model: GBTClassificationModel, test: DataFrame) -> DataFrame:
    """Test accuracy of the first k trees, for every k.

    One pass over a row's trees keeps the running margin and notes after each whether its sign
    is right. Exploding the notes and averaging per round is combined map-side, so only one row
    per round and task is shuffled.
    """
    margins = round_margins(model, test)

    def add_tree(so_far: Column, tree: Column) -> Column:
        margin = so_far["margin"] + tree
        hit = (F.when(margin > 0, 1.0).otherwise(0.0) == F.col("label")).cast("double")
        return F.struct(margin.alias("margin"), F.concat(so_far["hits"], F.array(hit)).alias("hits"))

    start = F.struct(F.lit(0.0).alias("margin"), F.array().cast("array<double>").alias("hits"))
    hits = F.aggregate("contrib", start, add_tree, lambda done: done["hits"])
    return (margins.select(F.posexplode(hits).alias("pos", "hit"))
            .groupBy("pos").agg(F.avg("hit").alias("accuracy"))
            .select((F.col("pos") + 1).cast("int").alias("round"), "accuracy"))


def user_card_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy after each boosting round."""
    params = BoostingParams()
    model = card_model(spark, data_dir, params)
    test = prepared_rows(spark, data_dir, params).where(~F.col("is_train"))
    return boosting_curve(model, test)
