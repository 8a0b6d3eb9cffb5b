"""Connected components of the team-mate graph, within which drivers can be compared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit

from laplake.operators.graph import count_neighbours, bfs_from_roots
from laplake.operators.joins import join_lookup
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_results
from laplake.storage.scratch import materialize


def find_teammate_components(results: DataFrame) -> DataFrame:
    """Return each driver's component, labelled by its lowest id, and the hop distance to that id."""
    entries = current_results(results, "driver_id", "team_name").dropna(
        subset=["driver_id"]
    )
    # A driver without a team forms a single-member clique.
    team_key = concat(col("session_ref").cast("string"), lit("/"), "team_name")
    clique_key = coalesce(team_key, col("driver_id").cast("string"))
    cliques = entries.select(
        col("driver_id").alias("member"), clique_key.alias("clique")
    )
    cliques = materialize(cliques.distinct(), "line-ups")

    components = bfs_from_roots(cliques)
    sizes = components.groupBy("root").agg(count("*").alias("group_size"))
    return (
        join_lookup(components, sizes, ["root"])
        .join(count_neighbours(cliques), "member")
        .select(
            col("member").alias("driver_id"),
            col("root").alias("group_id"),
            "group_size",
            col("neighbours").alias("teammate_count"),
            "hops",
        )
    )


def teammate_network(spark: SparkSession, source: str) -> DataFrame:
    """Compute every driver's component, degree and hop distance in the team-mate graph."""
    return find_teammate_components(Feeds(spark, source).results)
