"""Clustering routes by their distribution of delay causes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import ratio, sum_of
from tarmac.functions.status import cause_minutes, has_delay_causes
from tarmac.models.training import StoppingCriteria
from tarmac.schema import CAUSE_SHARES, CAUSES, ROUTE
from tarmac.sources.scratch import materialize


def route_cause_shares(flights: DataFrame) -> DataFrame:
    """Return each cause's share of delay minutes per route, excluding routes with no delay."""
    total = sum_of(CAUSES)
    return (
        flights.filter(has_delay_causes())
        .groupBy(*ROUTE)
        .agg(*[F.sum(cause_minutes(cause)).alias(cause) for cause in CAUSES])
        .filter(total > 0)
        .select(
            *ROUTE,
            *[ratio(c, total).alias(share) for c, share in zip(CAUSES, CAUSE_SHARES)]
        )
    )


def cluster_routes(
    flights: DataFrame,
    k: int = 4,
    seed: int = 1,
    stopping: StoppingCriteria = StoppingCriteria(tolerance=0.002),
) -> DataFrame:
    """Assign each route to one of ``k`` clusters using k-means on its unscaled cause shares."""
    routes = materialize(route_cause_shares(flights))
    # Spark's k-means requires at least two distinct points for initialisation.
    if routes.select(*CAUSE_SHARES).distinct().count() < 2:
        return routes.withColumn("cluster", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(CAUSE_SHARES), outputCol="features"
    ).transform(routes)
    kmeans = KMeans(k=k, seed=seed, tol=stopping.tolerance, maxIter=stopping.max_passes)
    model = kmeans.setPredictionCol("cluster").fit(features_df)
    stopping.report(model.summary.numIter)
    return model.transform(features_df).drop("features")
