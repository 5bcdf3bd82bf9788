"""Climate zones from k-means clustering of standardised long-term district profiles."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from rainledger.analyses.climate import PROFILE_MEASURES, build_district_profiles
from rainledger.models.cases import SEED
from rainledger.workspace import materialize

_MAX_ITERATIONS = 1000
_ATTEMPTS = 10


def assign_zones(summary: DataFrame, num_zones: int = 4, seed: int = SEED) -> DataFrame:
    """Return each district's profile with its ``zone``, numbered from 1 for the coolest.

    If there are at most ``num_zones`` distinct profiles, each is assigned its own zone.
    """
    profiles = materialize(
        build_district_profiles(summary).sortWithinPartitions("district")
    )
    profile_col = array(*PROFILE_MEASURES)
    distinct_profiles = [
        row[0] for row in profiles.select(profile_col).distinct().take(num_zones + 1)
    ]
    if len(distinct_profiles) <= num_zones:
        sorted_profiles = lit(sorted(distinct_profiles)).cast("array<array<double>>")
        return profiles.withColumn(
            "zone", array_position(sorted_profiles, profile_col).cast("int")
        )

    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(PROFILE_MEASURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        ]
    )
    scaled_df = scaling_pipeline.fit(profiles).transform(profiles)
    # k-means can leave a cluster empty, so retry with a new seed and more initialisation steps.
    for attempt in range(_ATTEMPTS):
        kmeans = KMeans(k=num_zones, seed=seed + attempt, initSteps=2 + attempt)
        clustered_df = (
            kmeans.setMaxIter(_MAX_ITERATIONS).fit(scaled_df).transform(scaled_df)
        )
        centroids = clustered_df.groupBy("prediction").avg(*PROFILE_MEASURES).collect()
        if len(centroids) == num_zones:
            clusters_by_temp = [
                centroid[0] for centroid in sorted(centroids, key=lambda row: row[1:])
            ]
            zone = array_position(lit(clusters_by_temp), col("prediction")).cast("int")
            return clustered_df.select(*profiles.columns, zone.alias("zone"))
    raise RuntimeError(f"found no {num_zones} non-empty zones in {_ATTEMPTS} attempts")
