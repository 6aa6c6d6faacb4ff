"""Ranked-list measures and the import of rating files."""

from granary import jobs
from granary.operators.ratings import parse_rating_lines
from granary.plans import factorization, recommend
from oracle_compare import compare


def test_backtest_matches_its_sql(spark, tiny):
    compare(recommend.recommendation_backtest(spark, tiny), tiny, recommend.RECOMMENDATION_BACKTEST_SQL)


def test_rating_lines_match_their_sql(spark, tiny):
    compare(factorization.rating_file_import(spark, tiny), tiny, factorization.RATING_FILE_IMPORT_SQL)


def test_rating_lines_by_hand(spark):
    lines = ["7::12::3.5::1767225600", "7::12::3.5", "7::12::3::5::::", "7::12::3::5:", "7::12::.5::5", "7::12::3.::5", " 7::12::3::5",
             "7::12::3::5\n", "", "7::12::3::5::6", "99999999999999999999::1::1::1"]  # made-up lines
    rows = parse_rating_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.valid for r in rows] == [True, False, True, *[False] * 7, True]
    assert (rows[0].user_id, rows[0].item_id, rows[0].rating, rows[0].rated_at.isoformat()[:4]) == (7, 12, 3.5, "2026")
    assert rows[-1].user_id is None


def test_import_job_sets_unusable_lines_aside(spark, tiny, scratch):
    report = jobs.rating_import(spark, tiny, f"{scratch}/out")
    assert report["unusable_lines"] == factorization.rating_file_import(spark, tiny).where("NOT valid").count() > 0
    assert report["test_rmse"] > 0
