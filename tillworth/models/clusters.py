"""Behavioural segmentation of repeat buyers using k-means on recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, expr, lit, log1p

from tillworth.models.layout import repartition_for_training
from tillworth.operators.rfm import days_since_last_purchase
from tillworth.operators.splits import compute_scaler_stats
from tillworth.settings import SEED

CLUSTER_FEATURES = ("days_silent", "frequency", "monetary_value")
MAX_ITERATIONS = 50
# K-means has converged when no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def cluster_households(
    buyers: DataFrame, num_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each repeat buyer a ``cluster_id``; cluster 1 has the highest spend per purchase date.

    Features are log-transformed and standardised so that outliers don't get their own clusters.
    """
    features = buyers.withColumn("days_silent", days_since_last_purchase()).select(
        "household_key", *CLUSTER_FEATURES
    )
    row_count = features.count()
    if row_count == 0:
        return features.withColumn("cluster_id", lit(1))
    log_columns = {f"log_{name}": log1p(name) for name in CLUSTER_FEATURES}
    log_df = features.withColumns(log_columns)
    z_scores = array(
        [
            expr(stats.z_score)
            for stats in compute_scaler_stats(log_df, list(log_columns))
        ]
    )
    train = repartition_for_training(
        log_df.select(*features.columns, array_to_vector(z_scores).alias("features")),
        row_count,
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    )
    # MLlib's block solver fails when there are fewer distinct points than clusters.
    assigned = kmeans.setSolver("row").fit(train).transform(train)
    avg_spend = dict(
        assigned.groupBy("prediction").agg(avg("monetary_value")).collect()
    )
    ranked_clusters = sorted(
        avg_spend, key=lambda cluster: (-avg_spend[cluster], cluster)
    )
    cluster_id = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return assigned.select(*features.columns, cluster_id.alias("cluster_id"))
