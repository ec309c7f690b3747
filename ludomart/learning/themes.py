"""Community detection and embeddings on the tag co-occurrence graph."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import TAGS
from ludomart.operators.communities import louvain, modularity
from ludomart.operators.embedding import TOLERANCE, dot, compute_spectral_embeddings
from ludomart.operators.graphs import cached_graph
from ludomart.warehouse.catalog import Catalog

log = logging.getLogger(__name__)


def detect_tag_communities(catalog: Catalog) -> DataFrame:
    """Return the Louvain community (theme) of each tag that co-occurs with another tag.

    `community_id` and `community_name` come from the community's tag with the highest weighted degree.
    """
    with cached_graph(
        catalog.tag_sets().pair_counts().select("item_a", "item_b", "baskets")
    ) as graph:
        labels = louvain(graph)
        if log.isEnabledFor(logging.INFO):
            log.info("the themes have a modularity of %.3f", modularity(graph, labels))
    labeled_tags = catalog.dimension(TAGS).join(
        labels.withColumnRenamed("node", "tag_id"), "tag_id"
    )
    sort_key = F.struct(-F.col("strength"), "tag_id")
    communities = labeled_tags.groupBy("community").agg(
        F.min_by("tag_id", sort_key).alias("community_id"),
        F.min_by("tag_name", sort_key).alias("community_name"),
        F.count("*").alias("community_size"),
    )
    return labeled_tags.join(communities, "community").drop("community", "strength")


def compute_tag_embeddings(
    catalog: Catalog, dimensions: int = 32, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return a unit-length embedding `vector` for each tag that co-occurs with another tag.

    Tags with similar neighbors get similar embeddings, even if they never appear on the same game.
    """
    with cached_graph(
        catalog.tag_sets().pair_counts().select("item_a", "item_b", "closeness")
    ) as graph:
        embeddings = compute_spectral_embeddings(graph, dimensions, tolerance)
    return catalog.dimension(TAGS).join(
        embeddings.withColumnRenamed("node", "tag_id"), "tag_id"
    )


def find_related_tags(
    embeddings: DataFrame, tag_id: int, places: int = 10
) -> DataFrame:
    """Return the `places` nearest neighbors of a tag, ranked by cosine `similarity`."""
    query_vector = embeddings.where(F.col("tag_id") == tag_id).select("vector").scalar()
    return (
        embeddings.where(F.col("tag_id") != tag_id)
        .withColumn("own", query_vector)
        .select(
            "tag_id", "tag_name", dot(F.col("vector"), F.col("own")).alias("similarity")
        )
        .dropna(subset="similarity")
        .orderBy(F.desc("similarity"), "tag_id")
        .limit(places)
    )
