"""Revenue at the close of each month against revenue now."""

from conftest import assert_columns, assert_same_rows
from stratum.plans import history


def test_revenue_restatement(spark, sf_dir, duck):
    df = history.revenue_restatement(spark, sf_dir)
    assert_columns(df, "month_start date, closing_revenue decimal(28,2), current_revenue decimal(28,2), "
                       "restated_txns bigint, late_txns bigint")
    assert_same_rows(df, duck, history.REVENUE_RESTATEMENT_SQL)
    assert df.filter("restated_txns > 0").count() > 0
