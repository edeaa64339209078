from tests.comparison import assert_rows_equal
from tests.rows import history, slip
from tillbook.analytics.branches import shared_customers
from tillbook.analytics.customers import resolve_identities, compute_vip_progress
from tillbook.audits.facts import reconcile_facts
from tillbook.layers.books import Books
from tillbook.layers.facts import transaction_fact
from tillbook.operators.cuts import ROWS_PER_SLICE_SETTING
from tillbook.policy import Policy


def test_multi_branch_customer_fans_out_fact_rows_unless_joined_on_branch(spark):
    books = Books(
        history(spark, [slip(1), slip(2, branch_name="Market", myphone="01200000002")])
    )
    fact_df = books.transaction_fact.select("transaction_id", "customer_key")
    assert sorted(fact_df.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    own_branch_df = transaction_fact(
        books.ledger, books.dimensions, own_branch=True
    ).select("transaction_id", "customer_key")
    assert sorted(own_branch_df.collect()) == [(1, 1), (2, 2)]


def test_reconciliation_matches_fact_table_totals(spark, awkward_data):
    books = Books.of_history(spark, awkward_data)
    profits_df = books.daily_fact.groupBy("date_key").sum("profit")
    commissions_df = books.transaction_fact.groupBy("date_key").sum("commission")
    dates_df = books.dimensions.date.select("date_key", "full_date")
    expected_df = (
        dates_df.join(profits_df, "date_key", "left")
        .join(commissions_df, "date_key", "left")
        .drop("date_key")
        .fillna(0)
    )
    report_df = reconcile_facts(books.ledger, books.dimensions)
    assert_rows_equal(
        report_df.select(
            "full_date", "shift_profit", "transaction_commission"
        ).collect(),
        expected_df.collect(),
    )


def test_dropped_dimension_rows_leave_key_gaps_and_dropped_facts_count_toward_profit(
    spark,
):
    books = Books(
        history(spark, [slip(1, customer_name=None), slip(2, branch_name=None)])
    )
    assert books.dimensions.branch.collect() == [(2, "Harbor")]
    assert books.transaction_fact.count() == 0
    assert books.daily_fact.select("branch_key", "profit").collect() == [(2, 5)]


def test_shift_cash_uses_first_and_last_rows_even_if_null(spark):
    rows = [
        slip(3, cash=700),
        slip(1, cash=None, myphone="01200000002"),
        slip(2, cash=900),
    ]
    shift = Books(history(spark, rows)).shifts.first()
    assert (
        shift.cash_start,
        shift.cash_end,
        shift.difference,
        shift.is_true_shift,
    ) == (None, 700, None, False)


def test_closing_balance_uses_cashout_flag_and_opening_balance_uses_threshold(spark):
    next_day = "2024-03-02 09:00:00"
    rows = [
        slip(1, balance=195_000),
        slip(2, balance=40, is_cashout_row=True, timestamp_text=next_day),
    ]
    shifts_df = (
        Books(history(spark, rows))
        .shifts.orderBy("date")
        .select("wallet_sum_start", "wallet_sum_end")
    )
    assert shifts_df.collect() == [(0, 195_000), (0, 0)]


def test_customer_becomes_vip_exactly_at_threshold(spark, configure):
    configure(ROWS_PER_SLICE_SETTING, 400)
    rows = [slip(i * 2) for i in range(2879)]
    rows += [slip(i * 2 + 1, customer_name=None) for i in range(2880)]
    books = Books(history(spark, rows))
    segments_df = books.dimensions.customer.select("customer_key", "customer_segment")
    assert sorted(segments_df.collect()) == [(1, "VIP"), (2, "Normal")]
    progress_df = compute_vip_progress(books.standardized).select(
        "customer_key", "rows_to_vip", "promoted_at_id"
    )
    assert sorted(progress_df.collect()) == [(1, 0, 5759), (2, 1, None)]


def test_identity_resolution_links_shared_phones_and_names_transitively(spark):
    rows = [
        slip(
            i,
            customer_phone_number=f"010{i // 2:08d}",
            customer_name=f"Name {(i + 1) // 2}",
        )
        for i in range(60)
    ]
    identities_df = resolve_identities(
        Books(history(spark, rows)).standardized, Policy(vip_transactions=60)
    )
    assert identities_df.drop("customer_key").distinct().collect() == [
        (1, 60, 30, 60, "VIP")
    ]


def test_shared_customers_is_independent_of_branch_block_size(spark):
    rows = [
        slip(
            1,
            customer_phone_number=f"010{customer:08d}",
            branch_name=f"Branch {branch}",
        )
        for customer in range(1, 6)
        for branch in range(0, 20, customer)
    ]
    standardized_df = Books(history(spark, rows)).standardized
    single_block_rows = sorted(shared_customers(standardized_df).collect())
    assert len(single_block_rows) == 20 * 19 // 2
    assert (
        sorted(shared_customers(standardized_df, branches_per_block=3).collect())
        == single_block_rows
    )
