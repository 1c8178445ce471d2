from starload.plans.summary import apply_load, get_dealer_summary_table
from tests.helpers import collect_row_counts, make_sale, sales


def test_apply_load_rewrites_only_bucket_of_affected_month(spark, partitioned):
    apply_load(
        partitioned,
        1,
        sales(spark, *(make_sale(sale_month=month) for month in [None, *range(1, 13)])),
    )
    files_before = set(get_dealer_summary_table(partitioned).read().inputFiles())
    apply_load(partitioned, 2, sales(spark, make_sale(sale_month=3)))

    summary_df = get_dealer_summary_table(partitioned).read()
    assert (
        len(files_before) > 1 and len(files_before - set(summary_df.inputFiles())) == 1
    )
    assert collect_row_counts(summary_df, "row_count", "last_load") == {
        (1, 1): 12,
        (2, 2): 1,
    }
