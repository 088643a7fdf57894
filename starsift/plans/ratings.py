"""Rating matrix analysis: item catalog, item and user similarity, and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numeric import rank_key
from starsift.operators import ratings, similarity
from starsift.operators.components import rating_components
from starsift.operators.distribute import top_k
from starsift.operators.sampled_pairs import (
    NEIGHBOUR_SAMPLES,
    approx_similar_items,
    similar_item_pairs,
)
from starsift.plans.inputs import Inputs
from starsift.sources.scratch import materialize
from starsift.sources.workspace import Workspace

__all__ = [
    "item_catalog",
    "rating_matrix",
    "rating_pivot",
    "item_similarity",
    "approx_item_similarity",
    "centred_item_neighbours",
    "approx_centred_item_neighbours",
    "user_neighbours",
    "approx_user_neighbours",
    "rating_graph_components",
]


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name found for each item in the reviews, flagging the display name used in recommendations."""
    return ratings.item_catalog(Inputs(spark, data_dir).reviews)


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed entries of the train and test rating matrices, averaging duplicate user-item ratings."""
    inputs = Inputs(spark, data_dir)
    return ratings.rating_matrix(
        inputs.reviews.withColumn("split", inputs.rating_split.side()), "split"
    )


def rating_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Pivot the training ratings of the `k` most rated items into one row per user, with 0 for unrated items.

    The `pivot_columns` table maps the columns `item_1`, `item_2`, ... to item IDs.
    """
    cells = Inputs(spark, data_dir).train_cells
    mapping = ratings.most_rated_items(cells, k).selectExpr(
        "'item_' || rank AS column_name", "item_id", "n_raters"
    )
    joined = cells.join(
        Workspace(spark, output_dir).save("pivot_columns", mapping), "item_id", "left"
    )
    return ratings.pivot_matrix(
        joined,
        "user_id",
        "column_name",
        "rating",
        [f"item_{n}" for n in range(1, k + 1)],
    )


def item_similarity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_raters: int = 1,
) -> DataFrame:
    """Write the cosine similarity of every co-rated item pair, in both directions, to `item_similarity`.

    Only items with at least `min_raters` raters are included, since similarities based on very few raters are noisy.
    """
    cells = Inputs(spark, data_dir).train_cells
    pairs = similarity.item_similarity(cells)
    if min_raters > 1:
        eligible_items = ratings.item_popularity(cells).filter(
            F.col("n_raters") >= min_raters
        )
        pairs = similarity.restrict_similarity(pairs, materialize(eligible_items))
    return Workspace(spark, output_dir).save("item_similarity", pairs.drop("dot"))


def approx_item_similarity(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.1
) -> DataFrame:
    """Find item pairs with a cosine similarity of at least `min_similarity` by sampling rating pairs.

    A few pairs may be missed, but the reported similarities are exact.
    """
    return similar_item_pairs(Inputs(spark, data_dir).train_cells, min_similarity)


def centred_item_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Find each item's `k` nearest neighbours after mean-centring the ratings by user."""
    return similarity.similar_items(
        materialize(similarity.centre_by_user(Inputs(spark, data_dir).train_cells)), k
    )


def approx_centred_item_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, draws: int = NEIGHBOUR_SAMPLES
) -> DataFrame:
    """Approximate `centred_item_neighbours` by sampling rating pairs. The reported similarities are exact.

    The exact job generates all pairs of each user's ratings. This one samples up to about `draws` pairs per item.
    """
    return approx_similar_items(
        materialize(similarity.centre_by_user(Inputs(spark, data_dir).train_cells)),
        k,
        draws,
    )


def user_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, user: str | None = None
) -> DataFrame:
    """Find the exact `k` nearest neighbours by rating similarity for every user, or for a single `user`."""
    inputs = Inputs(spark, data_dir)
    if user is None:
        return similarity.similar_users(inputs.train_cells, k)
    pairs = similarity.user_similarity(
        inputs.train_cells, inputs.requests(user)
    ).filter("user_id <> other_user_id")
    neighbours = top_k(
        pairs, ["user_id"], [rank_key("similarity").desc(), "other_user_id"], k
    )
    return neighbours.selectExpr(
        "user_id", "rank", "other_user_id AS neighbour_id", "similarity"
    )


def approx_user_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Approximate `user_neighbours` in linear time regardless of item skew. The reported similarities are exact."""
    return similarity.similar_users(Inputs(spark, data_dir).train_cells, k, exact=False)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph. Collaborative filtering never recommends across them."""
    return rating_components(Inputs(spark, data_dir).train_cells)
