"""K-Means segments on standardised recency, frequency, spend and tenure.

The features are median-filled, z-scored with the population deviation and
clustered into ``k`` groups by Euclidean K-Means over all customers.  Clusters
are then ranked by their centres -- recency ascending, then frequency, spend
and tenure descending -- and named in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.config import RunParams, ScoreRules
from tillsight.operators.joins import with_one_row
from tillsight.operators.kmeans import fit_centres
from tillsight.operators.metrics import FEATURES, impute_median_features
from tillsight.sources.sinks import write_and_read

Z_FEATURES = tuple(f"z_{c}" for c in FEATURES)


def feature_scales(features: DataFrame) -> DataFrame:
    """One row with the mean, the population deviation and the constancy of each feature."""
    return features.agg(*[F.avg(c).alias(f"mean_{c}") for c in FEATURES],
                        *[F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES],
                        *[(F.min(c) == F.max(c)).alias(f"constant_{c}") for c in FEATURES])


def standardize_features(features: DataFrame) -> DataFrame:
    """z = (x - mean) / population sd per feature; a constant feature becomes 0."""
    out = with_one_row(features, feature_scales(features))
    z = [F.when(F.col(f"constant_{c}"), F.lit(0.0))
          .otherwise((F.col(c) - F.col(f"mean_{c}")) / F.col(f"sd_{c}")).alias(f"z_{c}") for c in FEATURES]
    return out.select("customer_id", *z)


def check_clusterable(metrics: DataFrame, k: int) -> None:
    """Fail when K-Means cannot run.

    There must be at least ``k`` customers and at least one known tenure.
    """
    row = metrics.agg(F.count(F.lit(1)).alias("n"), F.count("loyalty_days").alias("known")).first()
    if row["n"] < k:
        raise ValueError(f"K-Means needs at least {k} customers, got {row['n']}")
    if row["known"] == 0:
        raise ValueError("K-Means needs at least one customer with a known tenure")


def nearest_centre(centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    d = [sum((F.col(z) - F.lit(c[i])) ** 2 for i, z in enumerate(Z_FEATURES)) for c in centres]
    best = F.least(*d) if len(d) > 1 else d[0]
    idx = F.lit(len(d) - 1)
    for j in range(len(d) - 2, -1, -1):
        idx = F.when(d[j] == best, F.lit(j)).otherwise(idx)
    return idx.cast("int")


def centers_frame(spark: SparkSession, centers) -> DataFrame:
    rows = [(i, *c) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster int, " + ", ".join(f"c_{c} double" for c in FEATURES))


def with_distance(assigned: DataFrame, standardized: DataFrame, centers: DataFrame) -> DataFrame:
    """Euclidean distance of each customer to its own centre (at most ``k`` centres, broadcast)."""
    joined = (assigned.join(standardized, "customer_id")
                      .join(F.broadcast(centers), "cluster"))
    sq = sum((F.col(f"z_{c}") - F.col(f"c_{c}")) ** 2 for c in FEATURES)
    return joined.select("customer_id", "cluster", F.sqrt(sq).alias("distance"))


def cluster_means(assigned: DataFrame, features: DataFrame) -> DataFrame:
    """Size and mean filled features per non-empty cluster, in original units."""
    return (assigned.join(features, "customer_id")
                    .groupBy("cluster")
                    .agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in FEATURES]))


def rank_clusters(means: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Rank at most ``k`` cluster centres and attach their labels.

    Order: recency ascending, then frequency, monetary and loyalty_days
    descending, remaining ties by cluster number.  The window runs over the
    centre table only, which holds one row per cluster.
    """
    order = Window.orderBy(F.col("recency").asc(), F.col("frequency").desc(), F.col("monetary").desc(),
                           F.col("loyalty_days").desc(), F.col("cluster").asc())
    labels = F.array(*[F.lit(x) for x in rules.cluster_labels])
    ranked = means.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.withColumn("cluster_segment", F.element_at(labels, F.col("rank")))


def label_customers(assigned: DataFrame, ranked: DataFrame) -> DataFrame:
    return assigned.join(F.broadcast(ranked.select("cluster", "cluster_segment")), "cluster", "left")


class KMeansRun:
    """One clustering run over customer metrics; its tables are written below ``work_dir``."""

    def __init__(self, spark: SparkSession, metrics: DataFrame, params: RunParams, work_dir: str):
        self.params = params
        self.metrics = metrics
        check_clusterable(metrics, params.k)
        self.features = write_and_read(spark, impute_median_features(metrics), f"{work_dir}/features")
        self.standardized = write_and_read(spark, standardize_features(self.features), f"{work_dir}/standardized")
        self.centers = fit_centres(self.standardized, Z_FEATURES, params.k, params.seed, params.n_init, params.max_iter).tolist()
        self.assigned = write_and_read(spark, self.standardized.select("customer_id", nearest_centre(self.centers).alias("cluster")), f"{work_dir}/assigned")
        self.ranked = write_and_read(spark, rank_clusters(cluster_means(self.assigned, self.features), params.rules), f"{work_dir}/ranked")
        self.centers_df = centers_frame(spark, self.centers)

    def clusters(self) -> DataFrame:
        """customer_id, cluster, distance."""
        return with_distance(self.assigned, self.standardized, self.centers_df)

    def segments(self) -> DataFrame:
        """customer_id, cluster, cluster_segment."""
        return label_customers(self.assigned, self.ranked).select("customer_id", "cluster", "cluster_segment")

    def centroids(self) -> DataFrame:
        """One row per non-empty cluster: rank, label, size and mean features."""
        return self.ranked.select("cluster", "rank", "cluster_segment", "size", *FEATURES)

    def saved_centres(self) -> DataFrame:
        """The fitted centres in standardised units, with their labels where non-empty."""
        return self.centers_df.join(self.ranked.select("cluster", "cluster_segment", "size"), "cluster", "left")


def stand_in_segments(metrics: DataFrame, rules: ScoreRules = ScoreRules(), groups: int = 5) -> DataFrame:
    """Label a fixed stand-in assignment (customer_id mod ``groups``) by ranking its centres."""
    features = impute_median_features(metrics)
    assigned = features.select("customer_id", F.pmod(F.col("customer_id"), F.lit(groups)).cast("int").alias("cluster"))
    ranked = rank_clusters(cluster_means(assigned, features), rules)
    return label_customers(assigned, ranked).select("customer_id", "cluster", "cluster_segment")


def cluster_segment_counts(segments: DataFrame, as_of) -> DataFrame:
    """Customers per K-Means label, stamped with the run time and the constant resolution 'day'."""
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return (segments.groupBy("cluster_segment").agg(F.count(F.lit(1)).alias("count"))
                    .select("cluster_segment", "count", F.lit(stamp).alias("timestamp"),
                            F.lit("day").alias("resolution"))
                    .orderBy(F.col("count").desc(), F.col("cluster_segment").asc()))


def cluster_report(segments: DataFrame, metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per-customer view of the K-Means labels with gender and the unfilled metrics."""
    return (segments.join(metrics, "customer_id")
                    .join(profiles.select("customer_id", "predicted_gender"), "customer_id", "left")
                    .select("customer_id", "predicted_gender", "recency", "frequency", "monetary",
                            "cluster_segment"))


def cluster_rule_crosstab(segments: DataFrame, rule_segmented: DataFrame) -> DataFrame:
    return (segments.join(rule_segmented.select("customer_id", "segment"), "customer_id")
                    .groupBy("cluster_segment", "segment").agg(F.count(F.lit(1)).alias("customers")))


def label_stability(labels: DataFrame) -> DataFrame:
    """Add ``kept`` and ``share`` to ``labels(customer_id, label_before, label_after)``.

    ``kept`` is NULL for a customer missing from either run; ``share`` is the
    part of the others who keep their label, the same on every row.
    """
    kept = labels.withColumn("kept", F.col("label_before") == F.col("label_after"))
    return with_one_row(kept, kept.agg(F.avg(F.col("kept").cast("int")).alias("share"))) \
        .select("customer_id", "label_before", "label_after", "kept", "share")
