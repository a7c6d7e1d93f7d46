"""RFM-style buyer segmentation by order recency, frequency and volume."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.predicates import all_not_null
from starforge.session import truncate_lineage, run_in_parallel

RFM_FEATURES = ("recency_days", "order_rows", "units")

_CELLS_PER_STDDEV = 16
_GRID_PARTITIONS = 2
_NUM_INITS = 3


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and total units per buyer, over orders with positive units."""
    buyers = truncate_lineage(
        orders.filter(
            all_not_null("counterparty_id", "created_at") & (F.col("units_sold") > 0)
        )
        .groupBy("counterparty_id")
        .agg(
            F.to_date(F.max("created_at")).alias("last_day"),
            F.count("*").alias("order_rows"),
            F.sum("units_sold").alias("units"),
        )
    )
    recency = F.datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.withColumn("recency_days", recency).select(
        "counterparty_id", *RFM_FEATURES
    )


def _fit_on_grid(
    df: DataFrame, scaled_features: list[Column], num_clusters: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    The input is binned into a fine grid in one scan, and k-means runs on the count-weighted cells.
    Unit-variance features occupy at most about 100,000 cells, regardless of row count. Fixed
    partitioning and sort order make the random initialization, and so the result, reproducible.
    """
    cell = F.array(
        *[F.rint(x * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for x in scaled_features]
    )
    grid = truncate_lineage(
        df.select(cell.alias("cell"))
        .groupBy("cell")
        .count()
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(F.col("cell")).alias("features"), "count")
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, weightCol="count", maxIter=40, tol=0.01, solver="row"
        )
        return kmeans.setSeed(seed).fit(grid)

    models = run_in_parallel(df.sparkSession, fit, range(_NUM_INITS)).values()
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_buyers(orders: DataFrame, segments: int = 5) -> DataFrame:
    """Return the ``compute_rfm_features`` columns and a ``segment`` for each buyer.

    Features are log-transformed and standardized, so neither the largest buyers nor the feature
    with the largest scale dominate. Segments are numbered in ascending order of units.
    """
    buyers = compute_rfm_features(orders)
    log_features = [F.log1p(name) for name in RFM_FEATURES]
    count, means, stddevs = buyers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if count == 0:
        return buyers.withColumn("segment", F.lit(0))

    scaled = [
        (x - mean) / (stddev or 1)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]
    model = _fit_on_grid(buyers, scaled, segments)
    centroid_units = [
        centroid[RFM_FEATURES.index("units")] for centroid in model.clusterCenters()
    ]
    clusters_by_units = sorted(
        range(len(centroid_units)), key=centroid_units.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_units), F.col("prediction")).cast("int") - 1
    )
    features = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    return model.transform(features).select(*buyers.columns, segment.alias("segment"))
