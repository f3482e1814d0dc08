"""Runnable jobs over a folder of shop tables.

Each function takes a ``SparkSession`` and the folder holding the shop's
Parquet tables (``plans.parquet``, ``favorites.parquet``, ...), registers those
files as catalog tables and returns the job's result as a DataFrame. Reports
are lazy; jobs that load tables, train models or need an intermediate result
twice write files when called.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.rates import rounded_rate as rounded_rate_fn
from .functions.text import category_or_zero
from .operators import bundles
from .operators import conversion as conv
from .operators import demand
from .operators import interactions as inter
from .operators import lines as text_ops
from .operators import predict as pred_ops
from .operators import recommend as rec_ops
from .operators import propensity, shopping
from .plans import conversion as conversion_plan
from .plans import prediction as pred_plan
from .plans import recommendation as rec_plan
from .plans import ingest as ingest_plan
from .plans import sql_access as sql_plan
from .session import materialize, new_run_folder, tune_for_jobs
from .sources.documents import DocumentStore, profile_collections
from .sources.jdbc import write_jdbc
from .sources.tables import SHOP_TABLES, read_table, register_parquet_tables, row_counts, save_table

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    tune_for_jobs(spark)
    register_parquet_tables(spark, data_dir, names)
    return [spark.table(n) for n in names]


def _frames(spark: SparkSession, data_dir: str, **options) -> conversion_plan.ConversionFrames:
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    return conversion_plan.conversion_frames(plans, favorites, purchases, **options)


# ---------------------------------------------------------------- conversion


def product_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog plans of the five core insurance lines."""
    (plans,) = _tables(spark, data_dir, "plans")
    return conv.scope_products(plans)


def scoped_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorites of in-scope plans with the plan's parent category."""
    plans, favorites = _tables(spark, data_dir, "plans", "favorites")
    return conv.scope_favorites(favorites, plans)


def scoped_favorites_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorites matched to the catalog by product id instead of plan id."""
    plans, favorites = _tables(spark, data_dir, "plans", "favorites")
    return conv.scope_favorites(favorites, plans, product_key="product_id")


def purchases_after_favorite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (purchase, earlier favorite) pair of the same user and plan."""
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    return conv.purchases_after_favorite(purchases, conv.scope_favorites(favorites, plans), conv.scope_keys(plans))


def favorite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped favorites per user and parent category."""
    return conv.favorite_counts(scoped_favorites(spark, data_dir))


def _conversion_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    scoped = conv.scope_favorites(favorites, plans)
    return scoped, conv.conversion_counts(purchases, scoped, conv.scope_keys(plans))


def conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions per user and raw purchase category text."""
    return _conversion_counts(spark, data_dir)[1]


def total_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default denominator: number of scoped favorite rows."""
    return conv.total_favorites(scoped_favorites(spark, data_dir))


def total_favorite_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative denominator: number of (user, category) favorite groups."""
    return conv.total_favorite_groups(favorite_counts(spark, data_dir))


def conversions_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts with the grand total of scoped favorites on every row."""
    scoped, counts = _conversion_counts(spark, data_dir)
    return conv.with_total(counts, conv.total_favorites(scoped))


def rounded_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion counts with their total and the rounded rate."""
    return conversions_with_total(spark, data_dir).withColumn("rate", rounded_rate_fn("n", "total"))


def category_or_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase's raw category text next to its integer category."""
    (purchases,) = _tables(spark, data_dir, "purchases")
    return purchases.select(
        "order_id",
        F.col("category_id").alias("category_text"),
        category_or_zero("category_id").alias("category_id"),
    )


def user_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user's favorite category, the rounded rate into each bought category."""
    return conversion_plan.public_user_rates(_frames(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion matrix with default options, read from catalog tables."""
    tune_for_jobs(spark)
    register_parquet_tables(spark, data_dir, ("plans", "favorites", "purchases"))
    return conversion_plan.category_conversion_from_catalog(spark)


def category_conversion_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix with product-id matching and a denominator of one (counts)."""
    tune_for_jobs(spark)
    register_parquet_tables(spark, data_dir, ("plans", "favorites", "purchases"))
    return conversion_plan.category_conversion_from_catalog(spark, product_key="product_id", denominator="one")


def category_conversion_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix with exact decimal rounding up to thousandths."""
    tune_for_jobs(spark)
    register_parquet_tables(spark, data_dir, ("plans", "favorites", "purchases"))
    return conversion_plan.category_conversion_from_catalog(spark, rounding="exact")


def category_conversion_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix of unrounded rates."""
    tune_for_jobs(spark)
    register_parquet_tables(spark, data_dir, ("plans", "favorites", "purchases"))
    return conversion_plan.category_conversion_from_catalog(spark, rounding="none")


def category_conversion_by_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix whose denominator is the number of favorite groups."""
    tune_for_jobs(spark)
    register_parquet_tables(spark, data_dir, ("plans", "favorites", "purchases"))
    return conversion_plan.category_conversion_from_catalog(spark, denominator="groups")


def plan_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan, the share of users who favorited it and later bought it."""
    return conv.plan_conversion(*_tables(spark, data_dir, "plans", "favorites", "purchases"))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how long users take from favoriting a plan to buying it."""
    return shopping.time_to_purchase(*_tables(spark, data_dir, "plans", "favorites", "purchases"))


def similar_plans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each plan, the plans most favored by the same users."""
    return shopping.similar_plans(*_tables(spark, data_dir, "plans", "favorites"), k=k)


def purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the share of favorited plans still not bought after each number of days."""
    return demand.purchase_survival(*_tables(spark, data_dir, "plans", "favorites", "purchases"))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which one account favorites unusually much."""
    return demand.activity_bursts(*_tables(spark, data_dir, "favorites"))


def audience_size(spark: SparkSession, data_dir: str, first_day: date = date(2025, 7, 1), last_day: date = date(2025, 9, 30)) -> DataFrame:
    """Distinct users who favorited each plan in a range of days, from stored daily summaries."""
    (favorites,) = _tables(spark, data_dir, "favorites")
    return demand.audience_size(materialize(demand.daily_audiences(favorites), "audiences"), first_day, last_day)


def rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed user rates per category pair, with the number of user rate rows."""
    return _frames(spark, data_dir).matrix


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` cells of the conversion matrix by category ids, NULLs first."""
    return conversion_plan.ordered_preview(
        category_conversion(spark, data_dir), ["favorite_category_id", "purchase_category_id"], n
    )


# ---------------------------------------------------------------- tables


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favorites table with the columns the conversion jobs read."""
    _tables(spark, data_dir, "favorites")
    return read_table(spark, "favorites", ["user_id", "plan_id", "ts"])


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the shop's input tables."""
    _tables(spark, data_dir, *SHOP_TABLES)
    return row_counts(spark, SHOP_TABLES)


# ---------------------------------------------------------------- interactions


def event_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorites and purchases in one event shape with text ids."""
    favorites, purchases = _tables(spark, data_dir, "favorites", "purchases")
    return inter.event_projection(favorites, purchases)


def weighted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped favorites (0.1) and all purchases (0.01) as weighted events."""
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    return rec_plan.weighted(plans, favorites, purchases)


def interaction_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw interaction list: user, plan (text) and rating, repeats kept."""
    return inter.interactions(weighted_events(spark, data_dir))


def valid_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions with non-blank user and plan ids."""
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    return rec_plan.valid_interactions(plans, favorites, purchases)


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer user, integer plan and double rating triples."""
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    return rec_plan.ratings(plans, favorites, purchases)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan each user bought, ascending, repeats kept."""
    (purchases,) = _tables(spark, data_dir, "purchases")
    return inter.purchase_history(purchases)


# ---------------------------------------------------------------- text


def keyword_lines(spark: SparkSession, data_dir: str, keyword: str = "spark") -> DataFrame:
    """Lines of the operations handbook containing ``keyword``."""
    (lines,) = _tables(spark, data_dir, "file_lines")
    return text_ops.matching_lines(lines, keyword)


def keyword_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per keyword over the operations handbook."""
    (lines,) = _tables(spark, data_dir, "file_lines")
    return text_ops.keyword_counts(lines)


# ---------------------------------------------------------------- documents

RATING_DOCUMENT = "userId BIGINT, productId BIGINT, rating DOUBLE"
PREDICTION_DOCUMENT = "favoriteCategoryId INT, insureCategoryId INT, prediction DOUBLE, pcount BIGINT"


def _store(spark: SparkSession, data_dir: str) -> DocumentStore:
    (docs,) = _tables(spark, data_dir, "store_docs")
    return DocumentStore(spark, export=docs)


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default collection (user_product_rating) as typed rows."""
    return _store(spark, data_dir).read("user_product_rating", RATING_DOCUMENT)


def document_scan_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored prediction documents, read with a secondary-preferred read preference."""
    return _store(spark, data_dir).read(
        "favor_predict", PREDICTION_DOCUMENT, **{"readPreference.name": "secondaryPreferred"}
    )


def json_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence documents parsed to ``test INT``, quoted or unquoted key."""
    return _store(spark, data_dir).read("test_seq", "test INT")


def collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and first document of each collection."""
    (docs,) = _tables(spark, data_dir, "store_docs")
    return profile_collections(docs)


# ---------------------------------------------------------------- rate model


def _model_input(spark: SparkSession, data_dir: str, max_categories: int = 4, train: bool = True):
    frames = _frames(spark, data_dir)
    return pred_plan.prepare(frames.user_rates, max_categories=max_categories, train=train)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with their three features as doubles."""
    return pred_plan.feature_rows(_model_input(spark, data_dir, train=False))


def indexed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with features and categorical indices (at most 4 values)."""
    return pred_plan.indexed_rows(_model_input(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with their repeatable 70/30 side."""
    return pred_plan.split_rows(_model_input(spark, data_dir, train=False))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a random forest fitted on train rows."""
    return pred_plan.model_predictions(_model_input(spark, data_dir), "forest")


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a single regression tree fitted on train rows."""
    return pred_plan.model_predictions(_model_input(spark, data_dir), "tree")


def chained_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the indexer and forest chained as one model."""
    return pred_plan.chained_scores(_model_input(spark, data_dir))


def prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forest prediction and scored rows per category pair."""
    return pred_plan.prediction_matrix(chained_model_scores(spark, data_dir))


def observed_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean observed rate and rows per category pair over train rows."""
    return pred_plan.observed_rate_matrix(_model_input(spark, data_dir, train=False))


def prediction_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against predicted mean rate per category pair on test rows."""
    return pred_plan.prediction_vs_observed(chained_model_scores(spark, data_dir))


def prediction_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the prediction job's test error (``rmse``) and the number of scored rows."""
    return pred_ops.rmse(chained_model_scores(spark, data_dir))


def predict_conversion_jdbc(
    spark: SparkSession, data_dir: str, url: str, options: dict[str, str] | None = None
) -> DataFrame:
    """The whole prediction job with the matrix appended to table ``favorite_insure``.

    The database must be reachable from every executor. The test RMSE is
    logged, and ``prediction_run_report`` returns it; the appended records are
    returned.
    """
    frames = _frames(spark, data_dir)
    run = pred_plan.predict_conversion(
        frames.user_rates, lambda records: write_jdbc(records, url, "favorite_insure", options or {})
    )
    log.info("prediction job: test RMSE %s over %d rows", run.rmse, run.test_rows)
    return run.records


def predict_conversion_documents(spark: SparkSession, data_dir: str, store: DocumentStore | None = None) -> DataFrame:
    """The whole prediction job with the matrix appended to collection ``favorPredict``."""
    store = store or DocumentStore(spark, root=new_run_folder(spark, "documents"))
    frames = _frames(spark, data_dir)
    run = pred_plan.predict_conversion(
        frames.user_rates, lambda records: store.append(records, "favorPredict", write_concern="majority")
    )
    log.info("prediction job: test RMSE %s over %d rows", run.rmse, run.test_rows)
    return run.records


# ---------------------------------------------------------------- recommender


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    return rec_plan.ratings(plans, favorites, purchases)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of an ALS recommender fitted to the typed ratings."""
    return rec_ops.factors(rec_ops.fit_recommender(_ratings(spark, data_dir)))


def train_recommender(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build ratings, train the recommender and save it; returns the saved factors."""
    path = path or new_run_folder(spark, "recommender")
    model = rec_plan.train_and_save(_ratings(spark, data_dir), path)
    return rec_ops.factors(rec_ops.load_recommender(spark, path))


def als_save(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save a fitted recommender and read its factors back from the saved model."""
    path = path or new_run_folder(spark, "recommender")
    model = rec_ops.fit_recommender(_ratings(spark, data_dir))
    rec_ops.save_recommender(model, path)
    return rec_ops.factors(rec_ops.load_recommender(spark, path))


def als_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load a saved recommender (current or older factor layout) and return its factors."""
    if path is None:
        path = new_run_folder(spark, "recommender")
        rec_ops.save_recommender(rec_ops.fit_recommender(_ratings(spark, data_dir)), path)
    return rec_ops.factors(rec_ops.load_recommender(spark, path, new_run_folder(spark, "converted")))


def target_users(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The first ``n`` users of scoped favorites by id."""
    plans, favorites = _tables(spark, data_dir, "plans", "favorites")
    return rec_plan.target_users(plans, favorites, n)


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best plans of each target user by the recommender's score."""
    plans, favorites = _tables(spark, data_dir, "plans", "favorites")
    model = rec_ops.fit_recommender(_ratings(spark, data_dir))
    return rec_ops.recommend(model, rec_plan.target_users(plans, favorites, 10), 5)


def publish_recommendations(
    spark: SparkSession, data_dir: str, model_path: str | None = None, store: DocumentStore | None = None
) -> DataFrame:
    """Load the saved recommender, recommend to target users and write documents."""
    plans, favorites = _tables(spark, data_dir, "plans", "favorites")
    if model_path is None:
        model_path = new_run_folder(spark, "recommender")
        rec_plan.train_and_save(_ratings(spark, data_dir), model_path)
    store = store or DocumentStore(spark, root=new_run_folder(spark, "documents"))
    return rec_plan.publish_recommendations(
        spark, model_path, plans, favorites, store, scratch=new_run_folder(spark, "converted")
    )


def recommend_unpurchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, recommend to target users, drop bought plans and name the rest."""
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    return rec_plan.recommend_unpurchased(plans, favorites, purchases)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best plans of every rated user, with names, in one batch."""
    (plans,) = _tables(spark, data_dir, "plans")
    model = rec_ops.fit_recommender(_ratings(spark, data_dir))
    return rec_plan.recommend_all_users(model, plans)


def recommender_evaluation(spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01 00:00:00", k: int = 5) -> DataFrame:
    """Purchases from ``cutoff`` on that a recommender trained on earlier events foresaw, against popular plans."""
    return rec_plan.evaluate_recommender(*_tables(spark, data_dir, "plans", "favorites", "purchases"), cutoff=cutoff, k=k)


# ---------------------------------------------------------------- SQL access


def sql_views(spark: SparkSession, data_dir: str, prefix: str = "conv_") -> DataFrame:
    """Register the conversion views and report each view's row count."""
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    frames = conversion_plan.conversion_frames(plans, favorites, purchases)
    names = sql_plan.register_views(spark, frames, purchases, prefix)
    return sql_plan.view_row_counts(spark, names)


def sql_functions(spark: SparkSession, data_dir: str, prefix: str = "conv_") -> DataFrame:
    """Register the rate and category functions and compute user rates in SQL."""
    plans, favorites, purchases = _tables(spark, data_dir, "plans", "favorites", "purchases")
    frames = conversion_plan.conversion_frames(plans, favorites, purchases)
    sql_plan.register_views(spark, frames, purchases, prefix)
    return sql_plan.user_rates_sql(spark, prefix)


def plan_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of plans that many users bought together, for bundles and cross-selling offers."""
    return bundles.plan_bundles(*_tables(spark, data_dir, "purchases"))


def purchase_propensity(spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 10, 1)) -> DataFrame:
    """How likely each favorited plan that is not bought by ``cutoff`` is to be bought in the 30 days after it."""
    return propensity.purchase_propensity(*_tables(spark, data_dir, "plans", "favorites", "purchases"), cutoff)


# ---------------------------------------------------------------- warehouse loads


def _fresh_name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:10]}"


def favorites_csv_ingest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the favorites export lines into a new catalog table, quarantining bad lines.

    Returns the loaded table; counts are logged.
    """
    (lines,) = _tables(spark, data_dir, "favorite_export")
    table = table or _fresh_name("favorites_export_loaded")
    report = ingest_plan.ingest_favorites_export(spark, lines, table, f"{table}_quarantine")
    log.info("export load: %d lines loaded into %s, %d quarantined", report.loaded, table, report.rejected)
    return spark.table(report.table)


def clean_purchases(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the usable purchase orders into a new typed table, the others into a quarantine.

    Returns the loaded table; counts are logged.
    """
    (purchases,) = _tables(spark, data_dir, "purchases")
    table = table or _fresh_name("purchases_clean")
    report = ingest_plan.clean_purchases(spark, purchases, table, f"{table}_quarantine")
    log.info("orders: %d loaded into %s, %d quarantined", report.loaded, table, report.rejected)
    return spark.table(report.table)


def table_sink(spark: SparkSession, data_dir: str, table: str | None = None, mode: str = "error") -> DataFrame:
    """Save the valid export rows as a managed table and read it back."""
    (lines,) = _tables(spark, data_dir, "favorite_export")
    rows = ingest_plan.valid_rows(ingest_plan.parse_export_lines(lines))
    return save_table(rows, table or _fresh_name("favorites_export"), mode=mode)
