"""Basket segmentation using k-means over each basket's frequent items."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame

from basketmine.execution import materialize
from basketmine.operators.baskets import compact_baskets, prune_baskets
from basketmine.operators.items import Census, rank_items


def segment_baskets(
    baskets: DataFrame,
    n_segments: int,
    min_support: float,
    max_unexplained_ratio: float = 0.45,
    max_attempts: int = 5,
) -> DataFrame:
    """Assign each ``basket_id`` a zero-based ``segment``.

    Baskets are multi-hot encoded over the frequent items, and the model is trained on the weighted
    distinct vectors. Because k-means can converge to a poor local optimum, up to ``max_attempts``
    seeds are tried, stopping once the fraction of unexplained variance is at most
    ``max_unexplained_ratio``.
    """
    item_stats = Census.of(baskets)
    ranked_items = rank_items(item_stats.frequent(min_support))
    # Safe to collect: these are the model's features, which Spark ML holds on the driver anyway.
    vocabulary = ranked_items.orderBy("rank").collect()
    variance = sum(
        row.freq * (1 - row.freq / item_stats.n_baskets) for row in vocabulary
    )
    if not variance:
        return baskets.selectExpr("basket_id", "0 AS segment")
    encoder = CountVectorizerModel.from_vocabulary(
        [str(row.item) for row in vocabulary], inputCol="words", outputCol="features"
    )

    def encode_baskets(df: DataFrame) -> DataFrame:
        return encoder.transform(
            df.selectExpr("*", "CAST(items AS ARRAY<STRING>) AS words")
        )

    distinct_baskets = compact_baskets(prune_baskets(baskets, ranked_items))
    training_data = materialize(
        encode_baskets(distinct_baskets).select("features", "weight")
    )
    kmeans = KMeans(k=n_segments, weightCol="weight", predictionCol="segment", tol=0.02)
    models = []
    for seed in range(max_attempts):
        models.append(kmeans.setSeed(seed).fit(training_data))
        if models[-1].summary.trainingCost <= max_unexplained_ratio * variance:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(encode_baskets(baskets)).select("basket_id", "segment")
