"""A fitted clustering that later runs reuse.

The model holds all that labelling needs: the medians that fill gaps, the means
and deviations of the features, the centres and their labels.  It is a few
dozen numbers whatever the number of customers, and is stored as a one-row
table.  Labelling is a projection: no fit, no shuffle and no Python workers.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.clustering import Z_FEATURES, KMeansRun, feature_scales, nearest_centre
from tillsight.operators.medians import exact_medians
from tillsight.operators.metrics import FEATURES
from tillsight.sources.sinks import publish_table

SCHEMA = ("features array<string>, medians array<double>, means array<double>, deviations array<double>, "
          "centres array<array<double>>, labels array<string>")


@dataclass(frozen=True)
class ClusterModel:
    """``medians``, ``means`` and ``deviations`` follow ``features``; a constant feature has deviation 0."""

    features: list[str]
    medians: list[float]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]
    labels: list[str]

    @classmethod
    def of(cls, run: KMeansRun) -> ClusterModel:
        """The model of a finished clustering run."""
        medians = exact_medians(run.metrics, FEATURES)
        scales = feature_scales(run.features).first()
        labels = {r.cluster: r.cluster_segment for r in run.ranked.select("cluster", "cluster_segment").collect()}
        return cls(list(FEATURES), [medians[c] for c in FEATURES], [scales[f"mean_{c}"] for c in FEATURES],
                   [0.0 if scales[f"constant_{c}"] else scales[f"sd_{c}"] for c in FEATURES],
                   run.centers, [labels.get(i) for i in range(len(run.centers))])

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a new table at ``path``."""
        publish_table(spark.createDataFrame([tuple(asdict(self).values())], SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        model = cls(**spark.read.schema(SCHEMA).parquet(path).first().asDict())
        if model.features != list(FEATURES):
            raise ValueError(f"the model at '{path}' was fitted to {model.features}, not to {list(FEATURES)}")
        return model

    def label(self, metrics: DataFrame) -> DataFrame:
        """``customer_id, cluster, cluster_segment``: the nearest saved centre of every customer of ``metrics``."""
        scaled = [
            (F.lit(0.0) if deviation == 0 else (F.coalesce(F.col(c).cast("double"), F.lit(median)) - mean) / deviation).alias(z)
            for z, c, median, mean, deviation in zip(Z_FEATURES, self.features, self.medians, self.means, self.deviations)]
        clustered = metrics.select("customer_id", *scaled).select("customer_id", nearest_centre(self.centres).alias("cluster"))
        labels = F.array(*[F.lit(label) for label in self.labels])
        return clustered.withColumn("cluster_segment", F.element_at(labels, F.col("cluster") + 1))
