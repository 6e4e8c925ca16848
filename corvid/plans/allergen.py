"""Allergen detection for dishes: keyword labels, text and texture
features, and three MLlib classifiers.

Every fitted stage (label codes, vocabulary, principal components, scaler
and classifiers) is fitted on the training split only and kept as a
``PipelineModel``, so new dishes are scored with exactly the transformation
the models were trained on, also after saving and loading them.  Labels come from the same ingredient text the
text features are built from, so accuracy here says little about real
detection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, IndexToString, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.images import glcm_udf, grayscale_udf, pad_square_udf, texture_udf
from corvid.functions.stages import FunctionStage, MajorityVote, Projection
from corvid.operators.components import principal_components
from corvid.operators.relational import spread_rows
from corvid.session import cut_lineage, scratch_path
from corvid.sources.tables import read_table

#: The twelve allergen terms matched in ingredient text.
ALLERGEN_TERMS = ["milk", "egg", "peas", "peanut", "soy", "fish", "mustard", "wheat",
                  "almonds", "cashews", "oats", "bread"]

CONTAINS = "contains_allergen"
NONE = "doesnot_contains_allergen"
SPLITS = ["train", "test"]

#: A term with no letter, digit or '_' before it and no letter or digit after
#: it.  Combining marks are not part of words.
ALLERGEN_PATTERN = ("(?<![\\p{L}\\p{Nd}_])(?:" + "|".join(ALLERGEN_TERMS)
                    + ")(?![\\p{L}\\p{Nd}])")
TOKEN_PATTERN = "[\\p{L}\\p{Nd}_]{2,}"


# --------------------------------------------------------------------------
# Labels
# --------------------------------------------------------------------------

def keyword_label(dishes: DataFrame, text: str = "ingredients",
                  pattern: str = ALLERGEN_PATTERN) -> DataFrame:
    """``allergens`` is contains_allergen when the text holds a term as a
    word, otherwise doesnot_contains_allergen; null for null text."""
    label = (F.when(F.col(text).isNull(), F.lit(None).cast("string"))
             .when(F.col(text).rlike(pattern), F.lit(CONTAINS)).otherwise(F.lit(NONE)))
    return dishes.withColumn("allergens", label).withColumn("split", F.col("benchmark_a"))


def run_keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_label(read_table(spark, data_dir, "dishes")).select(
        "filename", "split", "allergens")


def class_balance(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("split", "allergens").agg(F.count(F.lit(1)).alias("dishes"))


def run_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes per allergen label and split."""
    return class_balance(keyword_label(read_table(spark, data_dir, "dishes")))


def fit_label_codes(train: DataFrame):
    """Alphabetical label codes fitted on the training rows."""
    return StringIndexer(inputCol="allergens", outputCol="__code",
                         stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)


def encode_labels(labelled: DataFrame, indexer=None) -> DataFrame:
    """Adds ``label_code``; a label unseen in training gets null."""
    kept = labelled.filter(F.col("allergens").isNotNull() & F.col("split").isin(SPLITS))
    model = indexer or fit_label_codes(kept.filter(F.col("split") == "train"))
    n = len(model.labels)
    coded = model.transform(kept)
    return coded.withColumn("label_code", F.when(F.col("__code") < n, F.col("__code"))
                            .cast("int")).drop("__code")


def decode_labels(coded: DataFrame, indexer, code: str = "label_code",
                  name: str = "label_name") -> DataFrame:
    """Adds the label that each code stands for, such as the class a model
    predicts; a null or unknown code gets null.  ``indexer`` comes from
    ``fit_label_codes``."""
    labels = F.array(*[F.lit(label) for label in indexer.labels])
    return coded.withColumn(name, F.get(labels, F.col(code).cast("int")))


def run_encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_labels(keyword_label(read_table(spark, data_dir, "dishes"))).select(
        "filename", "split", "allergens", "label_code")


# --------------------------------------------------------------------------
# Text features
# --------------------------------------------------------------------------

def tokenize(dishes: DataFrame, text: str = "ingredients") -> DataFrame:
    """``tokens``: maximal runs of two or more word characters of the
    lower-cased text."""
    return dishes.withColumn("tokens", F.regexp_extract_all(F.lower(F.col(text)),
                                                            F.lit(TOKEN_PATTERN), 0))


def _text_rows(dishes: DataFrame) -> DataFrame:
    d = dishes.withColumn("split", F.col("benchmark_a"))
    return tokenize(d.filter(F.col("ingredients").isNotNull() & F.col("split").isin(SPLITS)))


def token_counts(dishes: DataFrame) -> DataFrame:
    """Per dish and training-vocabulary token, its number of occurrences."""
    rows = _text_rows(dishes)
    counts = (rows.select("filename", "split", F.explode("tokens").alias("token"))
              .groupBy("filename", "split", "token").agg(F.count(F.lit(1)).alias("count")))
    vocab = counts.filter(F.col("split") == "train").select("token").distinct()
    return (counts.join(vocab, "token", "left_semi")
            .select("filename", "split", "token", "count"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts(read_table(spark, data_dir, "dishes"))


def fit_text_features(train: DataFrame, k: int = 15) -> PipelineModel:
    """Vocabulary, principal components and centring fitted on training
    rows with a ``tokens`` column; the model adds ``pca`` (k values).

    Components follow the largest-magnitude-loading-positive sign
    convention, and projections are centred on the training mean.
    """
    cv = CountVectorizer(inputCol="tokens", outputCol="__counts", minDF=1.0,
                         vocabSize=1 << 24).fit(train)
    counts = F.unwrap_udt("__counts")
    rows = cut_lineage(cv.transform(train).select(counts["indices"].alias("indices"), counts["values"].alias("values")))
    mean, components = principal_components(rows, len(cv.vocabulary), k)
    return PipelineModel(stages=[cv, Projection("__counts", "pca", components, mean @ components)])


def fit_dish_text(dishes: DataFrame, k: int = 15) -> PipelineModel:
    """Text features fitted on all training dishes with ingredients, whether
    they have a photo or not."""
    return fit_text_features(_text_rows(dishes).filter(F.col("split") == "train"), k)


def pca_project(dishes: DataFrame, k: int = 15) -> DataFrame:
    """Each dish's token counts projected on the k leading principal
    components fitted on the training split."""
    rows = _text_rows(dishes)
    model = fit_dish_text(dishes, k)
    out = model.transform(rows)
    return (out.select("filename", "split",
                       F.posexplode(vector_to_array("pca")).alias("__i", "value"))
            .select("filename", "split", (F.col("__i") + 1).cast("int").alias("component"),
                    "value"))


def run_pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca_project(read_table(spark, data_dir, "dishes"))


# --------------------------------------------------------------------------
# Image features
# --------------------------------------------------------------------------

def to_grayscale(dishes: DataFrame) -> DataFrame:
    return (dishes.filter(F.col("photo").isNotNull() & F.col("photo.data").isNotNull())
            .select("filename", F.col("photo.height").alias("height"),
                    F.col("photo.width").alias("width"), grayscale_udf("photo").alias("gray")))


def run_to_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey levels in [0, 1] of each dish photo."""
    return to_grayscale(read_table(spark, data_dir, "dishes"))


def pad_to_square(dishes: DataFrame) -> DataFrame:
    side = F.greatest("photo.height", "photo.width")
    return (dishes.filter(F.col("photo").isNotNull() & F.col("photo.data").isNotNull())
            .select("filename", side.alias("height"), side.alias("width"),
                    F.col("photo.nChannels").alias("nChannels"),
                    pad_square_udf("photo").alias("data")))


def run_pad_to_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish photos padded with zeros on the right or bottom to a square."""
    return pad_to_square(read_table(spark, data_dir, "dishes"))


def glcm_features(dishes: DataFrame, distance: int = 5) -> DataFrame:
    ok = (F.col("photo").isNotNull() & F.col("photo.data").isNotNull()
          & (F.col("photo.width") > distance))
    return (dishes.filter(ok).select("filename", glcm_udf("photo").alias("__g"))
            .select("filename", F.col("__g")[0].alias("dissimilarity"),
                    F.col("__g")[1].alias("correlation")))


def run_glcm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey-level co-occurrence dissimilarity and correlation of each dish photo."""
    return glcm_features(read_table(spark, data_dir, "dishes"))


TEXTURE_NAMES = ["gabor_0", "gabor_45", "gabor_90", "gabor_180",
                 "dissimilarity", "correlation"]


def texture_features(dishes: DataFrame) -> DataFrame:
    """Four Gabor means and two co-occurrence statistics per photo, after
    padding to a square and resizing to 200 x 200."""
    ok = (F.col("photo").isNotNull() & F.col("photo.data").isNotNull()
          & (F.col("photo.width") > 0))
    feats = spread_rows(dishes.filter(ok), "filename").select(
        "filename", texture_udf("photo").alias("__t"))
    return feats.select("filename", *[F.col("__t")[i].alias(n)
                                      for i, n in enumerate(TEXTURE_NAMES)])


def run_texture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return texture_features(read_table(spark, data_dir, "dishes"))


# --------------------------------------------------------------------------
# Classifiers
# --------------------------------------------------------------------------

MODELS = ["linear_svc", "random_forest", "logistic"]

#: Training rows in a partition.
ROWS_PER_PARTITION = 10_000


def _labelled_photos(dishes: DataFrame) -> DataFrame:
    return keyword_label(dishes).filter(
        F.col("allergens").isNotNull() & F.col("split").isin(SPLITS)
        & F.col("photo").isNotNull() & F.col("photo.data").isNotNull())


def model_table(dishes: DataFrame) -> DataFrame:
    """Dishes with a label, a photo and a train or test split, with label
    codes (fitted on train), tokens and texture features.  The texture
    features are the costly part, so the result is cached."""
    kept = _labelled_photos(dishes)
    coded = encode_labels(kept)
    tex = texture_features(kept)
    return tokenize(coded.join(tex, "filename")).drop("photo").cache()


def fit_feature_model(train: DataFrame, text: PipelineModel) -> PipelineModel:
    """The fitted ``text`` features, the 21-feature vector and its
    standardisation with the mean and population deviation of ``train``."""
    assemble = VectorAssembler(inputCols=["__tex", "pca"], outputCol="__raw")
    staged = assemble.transform(text.transform(_texture_vector(train)))
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="__raw",
                            outputCol="__z").fit(staged)
    n = train.count()
    width = len(scaler.mean)
    factor = math.sqrt(n / (n - 1)) if n > 1 else 1.0
    pop = ElementwiseProduct(scalingVec=Vectors.dense([factor] * width), inputCol="__z",
                             outputCol="features")
    return PipelineModel(stages=[text, assemble, scaler, pop])


def _texture_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("__tex", array_to_vector(F.array(*TEXTURE_NAMES)))


def fit_allergen_models(table: DataFrame, text: PipelineModel, names: Sequence[str] = MODELS,
                        c: float = 0.1, trees: int = 25, depth: int = 3,
                        seed: int = 42) -> dict[str, PipelineModel]:
    """Fits the feature pipeline and the classifiers in ``names`` on the
    training rows and returns one complete scoring pipeline per model.

    ``text`` holds the text features of ``fit_dish_text``.  Rows are laid out
    by file name and number alone, so that the forest's samples do not depend
    on how the table was partitioned.
    """
    train = table.filter(F.col("split") == "train").withColumn(
        "label", F.col("label_code").cast("double"))
    n = train.count()
    features = fit_feature_model(train, text)
    prepared = (features.transform(_texture_vector(train))
                .repartition(1 + n // ROWS_PER_PARTITION, "filename")
                .sortWithinPartitions("filename").cache())
    reg = 1.0 / (c * n)
    learners = {
        "linear_svc": LinearSVC(regParam=reg, standardization=False, maxIter=50, tol=1e-6),
        "random_forest": RandomForestClassifier(numTrees=trees, maxDepth=depth,
                                                featureSubsetStrategy="sqrt", seed=seed),
        "logistic": LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False,
                                       maxIter=200, tol=1e-8, family="binomial"),
    }
    fitted = {name: learners[name].fit(prepared) for name in names}
    if "random_forest" in fitted:
        fitted["random_forest"] = MajorityVote(fitted["random_forest"])
    prepared.unpersist()
    return {name: PipelineModel(stages=[features, model]) for name, model in fitted.items()}


def predict(model: PipelineModel, table: DataFrame) -> DataFrame:
    out = model.transform(_texture_vector(table))
    cols = ["filename", "split", "label_code",
            F.col("prediction").cast("int").alias("prediction")]
    if "probability" in out.columns:
        cols.append(vector_to_array("probability")[1].alias("probability_1"))
    return out.select(*cols)


def _predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    dishes = read_table(spark, data_dir, "dishes")
    table = model_table(dishes)
    return predict(fit_allergen_models(table, fit_dish_text(dishes), [name])[name], table)


def run_fit_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear support vector classifier on the dish features, predictions for both splits."""
    return _predictions(spark, data_dir, "linear_svc").drop("probability_1")


def run_fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shallow random forest on the dish features, predictions for both splits."""
    return _predictions(spark, data_dir, "random_forest").drop("probability_1")


def run_fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on the dish features, predictions and probabilities for both splits."""
    return _predictions(spark, data_dir, "logistic")


def all_predictions(table: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    parts = [predict(m, table).select(F.lit(name).alias("model"), "filename", "split",
                                      "label_code", "prediction")
             for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classifier_metrics(preds: DataFrame) -> DataFrame:
    """Accuracy and per-class recall of each model on each split."""
    right = (F.col("prediction") == F.col("label_code")).cast("double")
    return (preds.groupBy("model", "split")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(right).alias("accuracy"),
                 F.avg(F.when(F.col("label_code") == 0, right)).alias("recall_allergen"),
                 F.avg(F.when(F.col("label_code") == 1, right)).alias("recall_none")))


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Counts per (model, split, true, predicted) with empty cells as 0 and
    shares normalised by the true class."""
    cells4 = F.array(*[F.struct(F.lit(t).alias("true_code"), F.lit(p).alias("predicted_code"))
                       for t in (0, 1) for p in (0, 1)])
    grid = (preds.select("model", "split").distinct()
            .select("model", "split", F.explode(cells4).alias("__c"))
            .select("model", "split", "__c.true_code", "__c.predicted_code"))
    counts = (preds.groupBy("model", "split", F.col("label_code").alias("true_code"),
                            F.col("prediction").alias("predicted_code"))
              .agg(F.count(F.lit(1)).alias("count")))
    cells = (grid.join(counts, ["model", "split", "true_code", "predicted_code"], "left")
             .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))
    totals = (cells.groupBy("model", "split", "true_code")
              .agg(F.sum("count").alias("__t")))
    return (cells.join(totals, ["model", "split", "true_code"])
            .withColumn("share", F.when(F.col("__t") > 0, F.col("count") / F.col("__t")))
            .drop("__t"))


def allergen_classifier(dishes: DataFrame, model_dir: str | None = None) -> DataFrame:
    """The whole job: labels, features, three classifiers fitted on train,
    and their accuracy and recalls per split.  With ``model_dir`` the fitted
    classifiers are saved there for naming the class of new dishes."""
    table = model_table(dishes)
    models = fit_allergen_models(table, fit_dish_text(dishes))
    if model_dir:
        save_classifiers(models, dishes, model_dir)
    return classifier_metrics(all_predictions(table, models))


def run_allergen_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return allergen_classifier(read_table(spark, data_dir, "dishes"))


def run_allergen_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the three allergen classifiers per split, normalised by true class."""
    dishes = read_table(spark, data_dir, "dishes")
    table = model_table(dishes)
    return confusion_matrix(all_predictions(table, fit_allergen_models(table, fit_dish_text(dishes))))


# --------------------------------------------------------------------------
# Saved classifiers for new dishes
# --------------------------------------------------------------------------

def dish_features(dishes: DataFrame) -> DataFrame:
    """Tokens and texture of raw dishes with a photo, for a saved classifier.
    Missing ingredients count as empty text.  Dishes that have gone through this
    step pass unchanged, so several classifiers can share it."""
    if "__tex" in dishes.columns:
        return dishes
    usable = F.col("photo").isNotNull() & F.col("photo.data").isNotNull() & (F.col("photo.width") > 0)
    rows = tokenize(dishes.filter(usable).withColumn("ingredients", F.coalesce("ingredients", F.lit(""))))
    return spread_rows(rows, "filename").withColumn("__tex", array_to_vector(texture_udf("photo")))


def save_classifiers(models: dict[str, PipelineModel], dishes: DataFrame, model_dir: str) -> None:
    """Saves each model of :func:`fit_allergen_models` in a folder of its own,
    complete with the steps that turn a raw dish into features and the predicted
    code into the name of a class.  ``dishes`` are those it was fitted on."""
    labels = fit_label_codes(_labelled_photos(dishes).filter("split = 'train'")).labels
    name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    for model, fitted in models.items():
        complete = PipelineModel(stages=[FunctionStage(dish_features), fitted, name])
        complete.write().save(f"{model_dir.rstrip('/')}/{model}")


def score_dishes(dishes: DataFrame, model_dir: str, names: Sequence[str] = MODELS) -> DataFrame:
    """Names the class of every dish with a photo by each saved classifier.
    Needs ``filename``, ``ingredients`` and ``photo`` only."""
    ready = cut_lineage(dish_features(dishes.select("filename", "ingredients", "photo")).drop("photo"))
    parts = [PipelineModel.load(f"{model_dir.rstrip('/')}/{name}").transform(ready)
             .select(F.lit(name).alias("model"), "filename", "predicted") for name in names]
    return reduce(DataFrame.unionByName, parts)


def run_score_new_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the three classifiers, loads them again and names the class of every dish."""
    dishes, model_dir = read_table(spark, data_dir, "dishes"), scratch_path(spark, "allergen-models")
    save_classifiers(fit_allergen_models(model_table(dishes), fit_dish_text(dishes)), dishes, model_dir)
    return score_dishes(dishes, model_dir)
