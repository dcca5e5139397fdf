"""Customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.customers import customer_activity

_MEASURES = ["recency_days", "invoices", "revenue"]


def customer_segments(sales: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster customers by recency, invoice count and spend; segment 0 has the lowest spend.

    The measures are heavy-tailed, so each is transformed with ``ln(1 + x)`` and then standardised.
    """
    customers = customer_activity(sales)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    log_features = F.array(*(F.log1p(F.col(name).cast("double")) for name in _MEASURES))
    vectorised = customers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        vectorised
    )
    scaled = scaler.transform(vectorised)
    # Unlike the block solver, the row solver handles fewer distinct customers than segments.
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        scaled
    )

    centroid_spend = [
        centroid[_MEASURES.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(scaled).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
