"""Play styles: k-means clusters of per-game hero combat, death and movement statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from lanewatch.functions.names import hero_key
from lanewatch.models.store import Sections, settle
from lanewatch.operators import heroes
from lanewatch.operators.snapshots import share_messages
from lanewatch.properties import HERO_KEYS

NUM_STYLES = 4

_COUNT_FEATURES = ("hits_on_heroes", "other_hits", "deaths")
_FEATURES = (*_COUNT_FEATURES, "distance")
_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8


def aggregate_hero_stats(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate hits, deaths and distance travelled per game and hero."""
    messages = share_messages(messages, heroes.STEP_COLUMNS)
    deaths = (
        heroes.find_deaths(messages).groupBy(*HERO_KEYS).agg(count("*").alias("deaths"))
    )
    hit_counts = hits.groupBy("game", "attacker_key").agg(
        count_if("on_other_hero").alias("hits_on_heroes"),
        count_if(~col("on_other_hero")).alias("other_hits"),
    )
    return (
        heroes.distance_travelled(messages)
        .join(deaths, list(HERO_KEYS), "left")
        .withColumn("attacker_key", hero_key("name"))
        .join(hit_counts, ["game", "attacker_key"], "left")
        .fillna(0, list(_COUNT_FEATURES))
        .select(*HERO_KEYS, *_FEATURES)
    )


def fit(df: DataFrame, num_styles: int = NUM_STYLES, seed: int = 42) -> Sections:
    """Fit k-means on the log-transformed, standardized features.

    Returns each feature's ``mean`` and ``scale``, and a ``style_<n>`` section per centroid.
    """
    row_count, *stats = df.selectExpr(
        "count(*)",
        *(
            f"struct(avg(log1p({c})), if(min({c}) < max({c}), 1 / stddev_pop(log1p({c})), 0))"
            for c in _FEATURES
        ),
    ).first()
    model = {
        "mean": {
            feature: settle(mean or 0.0) for feature, (mean, _) in zip(_FEATURES, stats)
        },
        "scale": {
            feature: settle(scale) for feature, (_, scale) in zip(_FEATURES, stats)
        },
    }
    centroids = [[0.0] * len(_FEATURES)]
    if any(model["scale"].values()):
        # Initial centroids are sampled by row position, so reproducible runs need deterministic
        # partitioning and row order.
        vectors = (
            df.repartition(
                row_count // _ROWS_PER_PARTITION + _MIN_PARTITIONS, *HERO_KEYS
            )
            .sortWithinPartitions(*HERO_KEYS)
            .select(
                array_to_vector(
                    array(*map(F.expr, _standardized_feature_exprs(model)))
                ).alias("features")
            )
        )
        kmeans_model = KMeans(k=num_styles, seed=seed, maxIter=30, tol=1e-2).fit(
            vectors
        )
        centroids = sorted(
            centroid.tolist() for centroid in kmeans_model.clusterCenters()
        )
    for style, centroid in enumerate(centroids):
        model[f"style_{style}"] = dict(zip(_FEATURES, map(settle, centroid)))
    return model


def assign(df: DataFrame, model: Sections) -> DataFrame:
    """Add a ``style`` column with the index of the nearest centroid."""
    candidates = []
    for section, centroid in model.items():
        if section.startswith("style_"):
            squared_diffs = (
                f"pow({expr} - {centroid[feature]!r}D, 2)"
                for feature, expr in zip(_FEATURES, _standardized_feature_exprs(model))
            )
            candidates.append(
                f"struct({' + '.join(squared_diffs)}, {section.removeprefix('style_')} AS style)"
            )
    return df.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})).style AS style"
    )


def _standardized_feature_exprs(model: Sections) -> list[str]:
    mean, scale = model["mean"], model["scale"]
    return [
        f"(log1p({feature}) - {mean[feature]!r}D) * {scale[feature]!r}D"
        for feature in _FEATURES
    ]
