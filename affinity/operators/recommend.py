"""Collaborative filtering: fit, save, load and score an ALS recommender.

Ratings are explicit (the constant implicit weights of favorites and
purchases are fitted as values). Rank 10, 10 iterations and regularization
0.01 are the defaults; Spark's own default of 0.1 shrinks every factor so
much on these small weights that all scores collapse to about zero.

Scoring is always batched through the model: Spark blocks the factor
matrices and keeps a bounded top-k per user inside each block, so no
user-by-plan table is ever materialized.
"""

from __future__ import annotations

import json
import time
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import to_int_checked
from ..session import materialize

USER_COL = "user_id"
ITEM_COL = "plan_id"
RATING_COL = "rating"


def fit_recommender(
    ratings: DataFrame,
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.01,
    seed: int = 42,
    checkpoint_interval: int = 10,
) -> ALSModel:
    """Fit explicit-feedback ALS to ``user_id INT, plan_id INT, rating DOUBLE``.

    Repeated (user, plan) pairs are separate ratings. With a checkpoint
    folder set on the context, ALS cuts its lineage every
    ``checkpoint_interval`` iterations, so long fits survive lost executors.
    """
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        userCol=USER_COL,
        itemCol=ITEM_COL,
        ratingCol=RATING_COL,
        seed=seed,
        coldStartStrategy="drop",
        checkpointInterval=checkpoint_interval,
    )
    return als.fit(ratings)


def factors(model: ALSModel) -> DataFrame:
    """The model's factors: ``side`` ('user' or 'plan'), ``id``, ``features`` as floats."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    plans = model.itemFactors.select(F.lit("plan").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(plans).select(
        "side", "id", F.col("features").cast("array<float>").alias("features")
    )


def save_recommender(model: ALSModel, path: str, overwrite: bool = False) -> None:
    """Write the model under ``path``; an existing path fails unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def _legacy_to_current(spark: SparkSession, path: str, target: str) -> None:
    """Rewrite plain factor tables (``data/user``, ``data/product``) as a model folder.

    The older layout holds ``id int, features array<double>`` per side. The
    factors are copied as floats next to a metadata record naming the rank
    and the column names this library uses, which ``ALSModel.load`` reads.
    """
    users = spark.read.parquet(f"{path}/data/user")
    items = spark.read.parquet(f"{path}/data/product")
    first = users.select(F.size("features").alias("rank")).limit(1).collect()
    if not first:
        raise ValueError(f"no user factors under {path}/data/user")
    rank = int(first[0]["rank"])
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": "ALSModel_converted",
        "paramMap": {"userCol": USER_COL, "itemCol": ITEM_COL, "predictionCol": "prediction"},
        "defaultParamMap": {"coldStartStrategy": "nan", "blockSize": 4096},
        "rank": rank,
    }
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{target}/metadata")
    for side, df in (("userFactors", users), ("itemFactors", items)):
        df.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features")).write.parquet(
            f"{target}/{side}"
        )


def load_recommender(spark: SparkSession, path: str, scratch: str | None = None) -> ALSModel:
    """Load a model saved by ``save_recommender``, or one in the older factor layout.

    The older layout is first rewritten under ``scratch`` (a fresh folder in
    shared storage) and loaded from there. A missing path fails.
    """
    try:
        return ALSModel.load(path)
    except Exception as current_error:
        try:
            spark.read.parquet(f"{path}/data/user").schema
        except Exception:
            raise current_error from None
        if scratch is None:
            raise ValueError("loading the older factor layout needs a scratch folder") from current_error
        _legacy_to_current(spark, path, scratch)
        return ALSModel.load(scratch)


def _ranked(recs: DataFrame, k: int) -> DataFrame:
    """Explode per-user recommendation arrays into ranked rows.

    Each user's array is re-sorted by score descending and plan id ascending,
    so equal scores are ranked by the smaller plan id.
    """
    ordered = F.array_sort(
        F.transform("recommendations", lambda r: F.struct((-r["rating"]).alias("neg"), r[ITEM_COL].alias("plan"), r["rating"].alias("score"))),
    )
    exploded = recs.select(USER_COL, F.posexplode(ordered).alias("pos", "rec"))
    return exploded.select(
        F.col(USER_COL).cast("int").alias(USER_COL),
        F.col("rec.plan").cast("int").alias(ITEM_COL),
        F.col("rec.score").cast("double").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)


def recommend(model: ALSModel, users: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Each user's ``k`` best plans: ``user_id, plan_id, score, rank``.

    ``users`` (a frame with ``user_id``) limits scoring to those users; users
    the model does not know give no rows. ``None`` scores every user of the
    model. The score is the dot product of the factors, not a probability.
    Candidates are all plans known to the model.
    """
    # Spark keeps the best by score alone. One plan more than asked for shows
    # whether the k-th score is tied beyond the cut; only such users are scored
    # again, with twice the limit, until the tie ends or the catalog does.
    wanted, found = k + 1, None
    users = None if users is None else users.select(USER_COL).distinct()
    while True:
        recs = model.recommendForAllUsers(wanted) if users is None else model.recommendForUserSubset(users, wanted)
        recs = materialize(recs, "recommendations")
        score = F.reverse(F.array_sort(F.col("recommendations.rating")))
        cut_tie = (F.size("recommendations") == wanted) & (F.get(score, F.lit(k - 1)) == F.get(score, F.lit(wanted - 1)))
        closed = recs.where(~cut_tie)
        found = closed if found is None else found.unionByName(closed)
        users = recs.where(cut_tie).select(USER_COL)
        if users.isEmpty():
            return _ranked(found, k)
        wanted *= 2


def top_k(scores: DataFrame, k: int = 5, user_col: str = USER_COL, item_col: str = ITEM_COL) -> DataFrame:
    """Each user's ``k`` highest-scoring items by ``score``, ties to the smaller item id.

    Adds ``rank`` (1 to k, no gaps). Spark keeps only the best ``k`` rows of
    each user in every input partition before the shuffle, so a user with
    very many candidates costs at most ``k`` rows per partition.
    """
    w = Window.partitionBy(user_col).orderBy(F.col("score").desc(), F.col(item_col).asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def target_users(scoped_favorites: DataFrame, n: int | None = 10) -> DataFrame:
    """The first ``n`` distinct non-NULL users of scoped favorites, by id; ``None`` means all."""
    users = scoped_favorites.where(F.col(USER_COL).isNotNull()).select(USER_COL).distinct()
    users = users.orderBy(USER_COL)
    return users if n is None else users.limit(n)


def with_plan_names(recs: DataFrame, scope: DataFrame, item_col: str = ITEM_COL) -> DataFrame:
    """Add ``name``: the plan's catalog name when it is in scope, else NULL.

    A left join to the scoped catalog, a small dimension table that Spark
    broadcasts when its size estimate allows it.
    """
    names = scope.select(F.col("plan_id").alias("named_plan_id"), F.col("name"))
    return recs.join(names, recs[item_col] == names["named_plan_id"], "left").drop("named_plan_id")


def exclude_purchased(recs: DataFrame, purchased: DataFrame, item_col: str = ITEM_COL) -> DataFrame:
    """Recommendations whose (user, plan) was never bought.

    ``purchased`` has ``user_id`` and ``plan_id`` already read as integers;
    NULL ids match nothing. A left anti join on both ids.
    """
    bought = purchased.select(
        F.col(USER_COL).alias("bought_user"), F.col("plan_id").alias("bought_plan")
    ).where(F.col("bought_user").isNotNull() & F.col("bought_plan").isNotNull())
    # Keep only the purchases of users who got recommendations: that side is
    # small and can be broadcast, so the purchase log is cut down before the
    # anti join shuffles it.
    users = recs.select(F.col(USER_COL).alias("rec_user")).distinct()
    bought = bought.join(users, bought["bought_user"] == users["rec_user"], "left_semi")
    cond = (recs[USER_COL] == bought["bought_user"]) & (recs[item_col] == bought["bought_plan"])
    return recs.join(bought, cond, "left_anti")


def recommendation_records(recs: DataFrame, with_name: bool = False) -> DataFrame:
    """Rows in the document sink's record shape: ``userId INT, productId INT, rating DOUBLE``.

    Columns are picked by name; ``with_name`` keeps the plan ``name`` too. A
    plan id outside INT fails the job.
    """
    cols = [
        to_int_checked(F.col(USER_COL), "user id").alias("userId"),
        to_int_checked(F.col(ITEM_COL), "plan id").alias("productId"),
        F.col("score").cast("double").alias("rating"),
    ]
    if with_name:
        cols.append(F.col("name"))
    return recs.select(*cols)

