"""SQL access: session functions and views over the conversion job."""

from affinity import jobs
from affinity.plans import conversion as plan
from affinity.plans import sql_access

from .fixtures import shop_frames
from .support import data_dir


def test_sql_user_rates_equal_the_dataframe_job(spark):
    plans, favorites, purchases = shop_frames(spark)
    frames = plan.conversion_frames(plans, favorites, purchases)
    sql_access.register_views(spark, frames, purchases, "hand_")
    got = sql_access.user_rates_sql(spark, "hand_")
    want = plan.public_user_rates(frames)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_views_are_replaced_on_rerun(spark):
    first = {r.view_name: r.rows for r in jobs.sql_views(spark, data_dir("sf0.001"), "v_").collect()}
    again = {r.view_name: r.rows for r in jobs.sql_views(spark, data_dir("odd"), "v_").collect()}
    assert set(first) == {"v_scoped_favorites", "v_favorite_counts", "v_conversion_counts", "v_weighted_purchases"}
    assert spark.table("v_weighted_purchases").count() == again["v_weighted_purchases"]
    assert first != again
