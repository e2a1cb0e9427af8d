"""Models learned from the catalogue and crop tables with Spark ML.

* :func:`subject_classifier` learns a listing's subject from its title
  (multinomial naive Bayes over hashed word counts: one pass over the
  training rows, a model whose size does not grow with them).
* :func:`production_regression` learns log production from crop, season and
  state (one-hot codes), year, log area, and how far yields in the district
  usually lie from the crop's.  Districts grow with the table, so each one
  adds a joined figure, not a code: the model keeps its size, and its normal
  equations are summed across tasks in one pass.
* :func:`district_clusters` groups districts by their mix of crops, as
  shares of sown area (k-means on one vector per district).

Fitting and scoring are distributed Spark ML jobs; only model parameters
reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, NGram, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.plans.courses import cleaned_courses
from furrow.plans.crops import CLEAN_COLUMNS, cleaned_crops

# The four catalogue subjects a listing can be assigned to, as spelled in reports.
SUBJECTS = ("Web Development", "Business Finance", "Musical Instruments", "Graphic Design")


def subject_label(col: str = "subject"):
    """Index of the subject among :data:`SUBJECTS`, matched case-insensitively; else NULL."""
    low = F.lower(F.col(col))
    label = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(SUBJECTS))):
        label = F.when(low == name.lower(), F.lit(float(i))).otherwise(label)
    return label


def held_out(col: str = "course_id"):
    """Rows kept out of training to measure quality: ids divisible by 5."""
    return F.col(col) % 5 == 0


def subject_classifier(courses: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Predicted subject for every listing with a title, learned from titles alone.

    Training rows are labelled listings outside the held-out ids.  Features are
    lower-cased word and word-pair counts, hashed; fitting is one aggregation
    pass (IDF weighting was measured to add a pass without improving accuracy).
    """
    titled = courses.where(F.col("course_title").isNotNull()).select(
        "course_id", "course_title", subject_label().alias("label")
    )
    train = titled.where(F.col("label").isNotNull() & ~held_out())
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="course_title", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="_words", outputCol="_pairs"),
            HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=num_features),
            HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=num_features),
            VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="features"),
            NaiveBayes(modelType="multinomial", smoothing=0.5, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    names = F.array(*[F.lit(s) for s in SUBJECTS])
    scored = model.transform(titled)
    return scored.select("course_id", "course_title", names[F.col("prediction").cast("int")].alias("predicted"))


def course_subject_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_classifier(cleaned_courses(spark, root))


def held_out_accuracy(courses: DataFrame, predictions: DataFrame) -> DataFrame:
    """Share of held-out labelled rows whose prediction equals the label."""
    labelled = courses.where(F.col("course_title").isNotNull() & held_out()).select(
        "course_id", "course_title", subject_label().alias("label")
    ).where(F.col("label").isNotNull())
    names = F.array(*[F.lit(s) for s in SUBJECTS])
    truth = labelled.withColumn("_truth", names[F.col("label").cast("int")])
    # rows are matched by position-free keys; repeated rows predict alike
    joined = truth.join(predictions.dropDuplicates(["course_id", "course_title"]), ["course_id", "course_title"])
    return joined.agg(F.avg((F.col("_truth") == F.col("predicted")).cast("double")).alias("accuracy"))


REGRESSION_HOLDOUT_YEAR = 2014
CATEGORICAL = ["crop", "season", "state_name"]
DISTRICT = ["state_name", "district_name"]
DISTRICT_DOUBT = 10.0  # records; a district's figure is drawn to 0 as if it had so many more of usual yield


def district_effects(train: DataFrame) -> DataFrame:
    """Per district, how far ``_log_yield`` usually lies from its crop's mean; stored, so that joins can split hot districts."""
    parts = train.groupBy(*DISTRICT, "crop").agg(F.sum("_log_yield").alias("_sum"), F.count("_log_yield").alias("_n")).checkpoint()
    usual = parts.groupBy("crop").agg((F.sum("_sum") / F.sum("_n")).alias("_usual"))
    beyond = F.sum(F.col("_sum") - F.col("_n") * F.col("_usual")) / (F.sum("_n") + DISTRICT_DOUBT)
    return parts.join(usual, "crop").groupBy(*DISTRICT).agg(beyond.alias("_district")).checkpoint()


def production_regression(crops: DataFrame, holdout_year: int = REGRESSION_HOLDOUT_YEAR) -> DataFrame:
    """Predicted production for every record with area above 0 (repeats included).

    Learns ``ln(1 + production)`` from one-hot crop, season and state, the
    district's usual distance from the crop's yield, the year and ``ln(1 + area)`` on rows with a
    production figure outside ``holdout_year``; predictions are ``exp(.) - 1`` clipped at 0.
    A district without such rows counts as usual.
    """
    sown = crops.where(F.col("area") > 0).withColumn("_log_area", F.log1p("area")).withColumn(
        "_year", F.col("crop_year").cast("double")
    )
    sown = sown.withColumn("label", F.log1p(F.greatest(F.col("production"), F.lit(0.0))))  # of use where production is known
    learned = F.col("production").isNotNull() & (F.col("crop_year") != holdout_year)
    effects = district_effects(sown.where(learned).withColumn("_log_yield", F.col("label") - F.col("_log_area")))
    sown = sown.join(effects, DISTRICT, "left").na.fill(0.0, ["_district"])
    train = sown.where(learned)
    # one indexer for all three columns counts their values in a single pass
    indexers = [
        StringIndexer(
            inputCols=CATEGORICAL, outputCols=[f"_{c}_i" for c in CATEGORICAL], handleInvalid="keep"
        )
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_i" for c in CATEGORICAL], outputCols=[f"_{c}_v" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"_{c}_v" for c in CATEGORICAL] + ["_district", "_log_area", "_year"], outputCol="features")
    model = Pipeline(
        stages=[*indexers, encoder, assembler, LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4, solver="normal")]
    ).fit(train)
    scored = model.transform(sown)
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return scored.select(*CLEAN_COLUMNS, predicted.alias("predicted_production"))


def crop_production_regression_job(spark: SparkSession, root: str) -> DataFrame:
    return production_regression(cleaned_crops(spark, root))


def holdout_r2(predictions: DataFrame, holdout_year: int = REGRESSION_HOLDOUT_YEAR) -> DataFrame:
    """Coefficient of determination of log predictions on the held-out year."""
    rows = predictions.where((F.col("crop_year") == holdout_year) & F.col("production").isNotNull())
    y = F.log1p("production")
    yhat = F.log1p("predicted_production")
    stats = rows.agg(
        F.sum((y - yhat) ** 2).alias("sse"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.select((1 - F.col("sse") / (F.col("syy") - F.col("sy") ** 2 / F.col("n"))).alias("r2"))


N_CLUSTERS = 8


def district_clusters(crops: DataFrame, k: int = N_CLUSTERS, seed: int = 7) -> DataFrame:
    """Each district (state, district) with its cluster of crop mix, its main crop and that crop's share.

    Shares are each crop's part of the district's sown area over all years.
    Crops are indexed by a fitted indexer (a model of the crop list, which does
    not grow with the table), so the per-district vector has fixed width.
    """
    sown = crops.where(F.col("area") > 0)
    per_crop = sown.groupBy("state_name", "district_name", "crop").agg(F.sum("area").alias("_area"))
    district_area = F.sum("_area").over(Window.partitionBy("state_name", "district_name"))
    shares = per_crop.withColumn("_share", F.col("_area") / district_area)
    indexer = StringIndexer(inputCol="crop", outputCol="_crop_i").fit(shares)
    crops_in_order = list(indexer.labels)
    wide = shares.groupBy("state_name", "district_name").pivot("crop", crops_in_order).agg(F.first("_share"))
    wide = wide.na.fill(0.0, subset=crops_in_order)
    main = shares.groupBy("state_name", "district_name").agg(
        F.max_by("crop", F.struct("_share", F.col("crop"))).alias("main_crop"), F.max("_share").alias("main_share")
    )
    # k-means reads its input once per iteration: store the vectors instead of recomputing the pivot
    features = VectorAssembler(inputCols=crops_in_order, outputCol="features").transform(wide)
    features = features.select("state_name", "district_name", "features").checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features).select("state_name", "district_name", F.col("cluster").cast("int"))
    return clustered.join(main, ["state_name", "district_name"])


def district_crop_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return district_clusters(cleaned_crops(spark, root))
