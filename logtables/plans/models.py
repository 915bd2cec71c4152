"""Models over per-cookie and per-impression features, trained with Spark ML.

Features are built with DataFrame aggregations (partial aggregation handles
hot cookies), checkpointed to the shared folder once, and fed to Spark's
distributed estimators, so training scales with the cluster and its passes
do not recompute the features. Held-out rows are chosen by a hash of the cookie,
so a cookie's rows never straddle the split and reruns pick the same rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.functions.text import utc_day, utc_hour_of_day
from logtables.operators.cells import current_cells
from logtables.plans.cookies import visit_days
from logtables.session import shared_dir
from logtables.sources.logs import impressions
from logtables.sources.tables import read_table

SEED = 7
# Share of cookies held out for evaluation (by hash of the cookie).
HOLDOUT_SHARE = 0.2


def _held_out(col: str, share: float = HOLDOUT_SHARE):
    return F.pmod(F.xxhash64(F.lit(SEED), F.col(col)), F.lit(1000)) < F.lit(int(share * 1000))


# ------------------------------------------------------------ segments

SEGMENT_FEATURES = ["n_visits", "active_days", "n_impressions", "n_clicks", "n_media", "n_places"]
N_SEGMENTS = 6


def cookie_features(cookie_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """Per-cookie activity from both logs (zeros where a cookie is absent from one)."""
    log = visit_days(cookie_lines).groupBy("cookie").agg(
        F.sum("n_visits").alias("n_visits"), F.count(F.lit(1)).alias("active_days")
    )
    per_media = impressions(impression_lines, "cookie", "media_id", "place_id", "event_type").groupBy("cookie", "media_id", "place_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("event_type") == "click").alias("_c")
    )
    imp = per_media.groupBy("cookie").agg(
        F.sum("_n").alias("n_impressions"),
        F.sum("_c").alias("n_clicks"),
        F.count_distinct("media_id").alias("n_media"),
        F.count_distinct("place_id").alias("n_places"),
    )
    joined = log.join(imp, "cookie", "full_outer")
    return joined.select("cookie", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in SEGMENT_FEATURES])


def cookie_segments_kmeans_of(cookie_lines: DataFrame, impression_lines: DataFrame, k: int = N_SEGMENTS) -> DataFrame:
    """K-means segments over log-scaled, standardised activity features."""
    shared_dir(cookie_lines.sparkSession)
    feats = cookie_features(cookie_lines, impression_lines).checkpoint(eager=True)
    logged = feats.select("cookie", *[F.log1p(c).alias(c) for c in SEGMENT_FEATURES], *[F.col(c).alias(f"raw_{c}") for c in SEGMENT_FEATURES])
    vec = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw").transform(logged)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment").fit(scaled)
    out = model.transform(scaled)
    return out.select(
        "cookie", F.col("segment").cast("int"),
        *[F.col(f"raw_{c}").cast("long").alias(c) for c in SEGMENT_FEATURES],
    )


def cookie_segments_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behavioural segments of cookies from activity in both logs."""
    return cookie_segments_kmeans_of(
        read_table(spark, base_dir, "cookie_lines"), read_table(spark, base_dir, "impression_lines")
    )


# ------------------------------------------------------------ return within a week

RETURN_WINDOW_DAYS = 7
RETURN_FEATURES = ["visits_so_far", "days_so_far", "tenure_days", "visits_today", "gap_days", "impressions_so_far"]


def return_examples(cookie_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """One example per (cookie, visit day): activity up to that day, and whether
    the cookie visits again within the next seven days.

    Impressions count on every day up to then, also on days without a visit.
    Days closer than seven days to the end of the log, the day its last line
    arrived, have no known outcome and are left out.
    """
    none = F.lit(0).cast("long")
    visits = visit_days(cookie_lines).select("cookie", "day", "n_visits", none.alias("_imps"))
    shown = impressions(impression_lines, "cookie", "day").groupBy("cookie", "day").agg(F.count(F.lit(1)).alias("_imps"))
    days = visits.unionByName(shown.withColumn("n_visits", none)).groupBy("cookie", "day").agg(
        F.sum("n_visits").alias("n_visits"), F.sum("_imps").alias("_imps")
    ).withColumn("_visit", F.when(F.col("n_visits") > 0, F.col("day")))
    w = Window.partitionBy("cookie").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(1, Window.unboundedFollowing)
    log_end = cookie_lines.agg(utc_day(F.max("received"))).first()[0]
    ex = days.select(
        "cookie", "day", "_visit",
        F.sum("n_visits").over(upto).cast("double").alias("visits_so_far"),
        F.count("_visit").over(upto).cast("double").alias("days_so_far"),
        F.datediff("day", F.min("_visit").over(upto)).cast("double").alias("tenure_days"),
        F.col("n_visits").cast("double").alias("visits_today"),
        F.coalesce(F.datediff("day", F.max("_visit").over(before)), F.lit(0)).cast("double").alias("gap_days"),
        F.sum("_imps").over(upto).cast("double").alias("impressions_so_far"),
        F.coalesce(F.datediff(F.min("_visit").over(after), "day") <= RETURN_WINDOW_DAYS, F.lit(False))
        .cast("double").alias("label"),
    )
    return ex.where(F.col("_visit") <= F.date_sub(F.lit(log_end).cast("date"), RETURN_WINDOW_DAYS)).drop("_visit")


def cookie_return_model_of(cookie_lines: DataFrame, impression_lines: DataFrame) -> DataFrame:
    """Logistic regression of a return within seven days; held-out predictions.

    Output: cookie, day, label, p_return, prediction, and the held-out AUC.
    """
    shared_dir(cookie_lines.sparkSession)
    ex = return_examples(cookie_lines, impression_lines).checkpoint(eager=True)
    logged = ex.select("cookie", "day", "label", *[F.log1p(c).alias(c) for c in RETURN_FEATURES])
    vec = VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features").transform(logged)
    train, test = vec.where(~_held_out("cookie")), vec.where(_held_out("cookie"))
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label").fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return scored.select(
        "cookie", "day", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_return"),
        F.col("prediction").cast("int").alias("prediction"),
        F.lit(float(auc)).alias("test_auc"),
    )


def cookie_return_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of whether a cookie returns within seven days."""
    return cookie_return_model_of(
        read_table(spark, base_dir, "cookie_lines"), read_table(spark, base_dir, "impression_lines")
    )


# ------------------------------------------------------------ click probability

CLICK_FEATURES = ["media_id", "place_id", "device", "hour_of_day"]
HASHED_FEATURES = 1 << 18


def click_probability_model_of(impression_lines: DataFrame) -> DataFrame:
    """Logistic regression of a click on hashed media, placement, device and hour.

    Every distinct event line is an example, labelled 1 for a click. Held-out
    rows are those of held-out cookies. Output: the held-out rows with their
    click probability, and the held-out AUC.
    """
    events = impressions(impression_lines, "cookie", "media_id", "place_id", "device", "event_ts", "event_type").select(
        "cookie",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ["media_id", "place_id", "device"]],
        utc_hour_of_day("event_ts").cast("string").alias("hour_of_day"),
        (F.col("event_type") == "click").cast("double").alias("label"),
    )
    shared_dir(impression_lines.sparkSession)
    hashed = FeatureHasher(inputCols=CLICK_FEATURES, outputCol="features", numFeatures=HASHED_FEATURES,
                           categoricalCols=CLICK_FEATURES).transform(events.checkpoint(eager=True))
    train, test = hashed.where(~_held_out("cookie")), hashed.where(_held_out("cookie"))
    model = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label").fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return scored.select(
        "media_id", "place_id", "device", "hour_of_day", F.col("label").cast("int").alias("clicked"),
        vector_to_array("probability")[1].alias("p_click"), F.lit(float(auc)).alias("test_auc"),
    )


def click_probability_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out click probabilities from media, placement, device and hour."""
    return click_probability_model_of(read_table(spark, base_dir, "impression_lines"))


# ------------------------------------------------------------ missing segments

INTEREST_FEATURES = 512
# Segments of fewer labelled profiles than this share can't be learned.
RAREST_SEGMENT = 0.01


def interests(impression_lines: DataFrame, size: int = INTEREST_FEATURES) -> DataFrame:
    """cookie, features: its shares of impressions by media, placement and hour, hashed to ``size`` numbers."""
    shown = impressions(impression_lines, "cookie", "media_id", "place_id", "event_ts").where(F.col("cookie") != "")
    places = ["media_id", "place_id", utc_hour_of_day("event_ts").cast("string")]
    slots = F.array(*[F.pmod(F.xxhash64(F.lit(i), F.coalesce(c, F.lit(""))), F.lit(size)) for i, c in enumerate(places)])
    counts = shown.select("cookie", F.explode(slots).alias("_slot")).groupBy("cookie", "_slot").agg(F.count(F.lit(1)).alias("_n"))
    # A cookie has at most one count for each slot, however many impressions it has.
    per_cookie = counts.groupBy("cookie").agg(F.map_from_entries(F.collect_list(F.struct("_slot", "_n"))).alias("_counts"), F.sum("_n").alias("_all"))
    share = lambda i: F.coalesce(F.try_element_at("_counts", i), F.lit(0)) / F.col("_all")
    return per_cookie.select("cookie", array_to_vector(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")), share)).alias("features"))


def profile_segment_model_of(impression_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Multinomial logistic regression of a profile's segment on what its cookie was shown.

    Learns from profiles with a segment and fills in those without one (absent
    or empty). Output: row_key, segment, its probability, and two shares of
    held-out profiles: those predicted right, and those of the most frequent
    segment. Profiles without impressions get no prediction.
    """
    shared_dir(impression_lines.sparkSession)
    current = current_cells(versions)
    named = current.where("family = 'info' and qualifier = 'segment' and value <> ''").select("row_key", F.col("value").alias("_segment"))
    sizes = named.groupBy("_segment").count()
    usual = sizes.where(F.col("count") >= RAREST_SEGMENT * named.count()).select("_segment")
    known = named.join(usual, "_segment")
    rows = (
        current.select("row_key").distinct().join(interests(impression_lines).withColumnRenamed("cookie", "row_key"), "row_key")
        .join(known, "row_key", "left").join(named.select("row_key", F.lit(True).alias("_named")), "row_key", "left").checkpoint(eager=True)
    )
    labelled, missing = rows.where("_segment is not null"), rows.where("_named is null")
    none = "row_key string, segment string, probability double, test_accuracy double, most_frequent_share double"
    train, test = labelled.where(~_held_out("row_key")), labelled.where(_held_out("row_key"))
    if train.isEmpty():
        return rows.sparkSession.createDataFrame([], none)
    index = StringIndexer(inputCol="_segment", outputCol="label", handleInvalid="keep").fit(train)
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01).fit(index.transform(train))
    scored = model.transform(index.transform(test))
    right, frequent = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg((F.col("label") == 0).cast("double"))).first()
    names = F.array(*[F.lit(s) for s in index.labels])
    return model.transform(missing).select(
        "row_key", F.get(names, F.col("prediction").cast("int")).alias("segment"), F.array_max(vector_to_array("probability")).alias("probability"),
        F.lit(right).cast("double").alias("test_accuracy"), F.lit(frequent).cast("double").alias("most_frequent_share"),
    )


def profile_segment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A predicted segment for each profile that lacks one."""
    return profile_segment_model_of(read_table(spark, base_dir, "impression_lines"), read_table(spark, base_dir, "cell_versions"))
