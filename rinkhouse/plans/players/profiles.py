"""Player similarity and role clustering based on per-game statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkhouse.operators.neighbors import nearest_neighbors
from rinkhouse.plans.definitions import alias_expressions
from rinkhouse.sources.scratch import materialize
from rinkhouse.sources.tables import read_table

PROFILE_MEASURES = (
    "goals",
    "assists",
    "shots",
    "penalty_minutes",
    "time_on_ice_seconds",
)


def build_player_profiles(facts: DataFrame, min_appearances: int = 10) -> DataFrame:
    """Build a feature `vector` of standardised per-game means for each player with at least `min_appearances`.

    Only appearances with a plausible ice time are counted.
    """
    means = materialize(
        facts.filter("player_id IS NOT NULL AND time_on_ice_seconds BETWEEN 1 AND 7200")
        .groupBy("player_id")
        .agg(
            *alias_expressions(
                appearances="count(*)",
                **{name: f"avg(coalesce({name}, 0))" for name in PROFILE_MEASURES},
            )
        )
        .filter(f"appearances >= {min_appearances}")
    )
    stats = means.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in PROFILE_MEASURES)
    ).first()
    z_scores = [
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(PROFILE_MEASURES, stats)
    ]
    return means.selectExpr(
        "player_id", "appearances", f"array({', '.join(z_scores)}) AS vector"
    )


def find_nearest_neighbors(profiles: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by profile vector."""
    neighbors = nearest_neighbors(
        profiles.selectExpr("player_id AS id", "vector"),
        len(PROFILE_MEASURES),
        num_neighbors,
    )
    return neighbors.withColumnRenamed("id", "player_id")


def cluster_roles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each player a `role_id` by k-means clustering. If all profiles are identical, there is a single role."""
    if profiles.filter("exists(vector, score -> score <> 0)").isEmpty():
        return profiles.selectExpr("player_id", "appearances", "0 AS role_id")
    features = profiles.withColumn("features", array_to_vector(col("vector")))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="role_id"
    ).fit(features)
    return model.transform(features).select("player_id", "appearances", "role_id")


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar players to each player, by per-game statistics.

    A profile is a player's mean goals, assists, shots, penalty minutes and ice time, each standardised. Distances
    are exact, but the search is approximate on large inputs and may occasionally miss a true neighbour.
    """
    return find_nearest_neighbors(
        build_player_profiles(read_table(spark, data_dir, "player_game_stats"))
    )


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six roles by per-game statistics.

    Clustering uses the same profiles as `similar_players` and ignores the listed position. Role ids are arbitrary
    labels.
    """
    return cluster_roles(
        build_player_profiles(read_table(spark, data_dir, "player_game_stats"))
    )
