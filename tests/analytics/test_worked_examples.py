"""Tests for each report against hand-computed results, covering ties, nulls and boundaries."""

from tests.support.building import make_sale
from tests.support.worked import bought, make_stock_count, make_return, version
from tillhouse.analytics import queries


def test_top_products(answer):
    gold = [bought("01-01", 5, product=9)] * 2 + [bought("12-31", 10, product=2)]
    gold += [bought("06-01", 10, product=None), bought("06-01", -1, product=4)]
    gold += [bought("06-01", None, product=n, units=None) for n in (5, 6)]
    gold += [bought(day, 99) for day in ("2023-12-31", "2025-01-01", None)]
    gold += [make_return("06-01", 99), bought("06-01", 99, is_return=None)]
    expected = ["2 1 10", "9 2 10", "- 1 10", "4 1 -1", "5 - -"]
    assert answer(queries.top_products, ordered=True, gold=gold) == expected


def test_monthly_sales_and_mom_growth(answer):
    amounts = {
        "2023-12-31": 1,
        "02-29": 800,
        "04-01": 799,
        "05-01": 0,
        "06-01": 5,
        "07-01": None,
    }
    gold = [
        *map(bought, amounts, amounts.values()),
        bought("08-01", 3),
        make_return("03-01"),
    ]
    assert answer(queries.mom_growth, ordered=True, gold=gold) == [
        *("02-01 800 0", "04-01 799 -0.13", "05-01 0 -100"),
        *("06-01 5 0", "07-01 - -", "08-01 3 0"),
    ]
    assert answer(queries.monthly_sales, gold=gold[:3]) == ["02-01 800", "04-01 799"]


def test_active_gold_customers(answer):
    history = [version(n) for n in (1, 1, 2, 3, 4, 6, None)] + [version(5, tier="gold")]
    gold = [
        bought("07-01", by=1),
        bought(None, "100.01", by=1),
        bought("2030-01-01", 101, by=6),
    ]
    gold += [
        bought("07-01", 100, by=2),
        bought("06-30", 101, by=3),
        make_return("08-01", 101, by=4),
    ]
    gold += [bought("08-01", 101, by=5), bought("08-01", 101, by=None)]
    assert answer(queries.active_gold_customers, gold=gold * 2, history=history) == [
        "2"
    ]


def test_latest_transactions(answer):
    gold = [
        bought("01-01", 9, sale_id="a", landed=1),
        bought("01-01", None, sale_id="a"),
    ]
    gold += [bought("01-01", sale_id="A"), make_return("01-01", sale_id="A")]
    gold += [bought(None, 9, sale_id=None), bought("01-02", 1, sale_id=None)]
    expected = [
        "- 01-02 1 1 1 1 1 False",
        "A 01-01 1 1 1 1 10 True",
        "a 01-01 1 1 1 1 - False",
    ]
    for rows in (gold, gold[::-1] * 2, gold[1::2]):
        assert answer(queries.latest_transactions, gold=rows) == [
            f"{r} 12-30T00" for r in expected
        ]


def test_customer_lifetime_value(answer):
    history = [version(n) for n in (1, 1, 2, 3, 4, None)] + [version(5, end="02-01")]
    gold = [
        bought(None, 10, is_return=None),
        make_return("01-01", 3),
        make_return("01-01", -1),
    ]
    gold += [bought("01-01", None, by=2), make_return("01-01", 4, by=3)]
    gold += [bought("01-01", by=5), bought("01-01", by=None)]
    expected = ["1 DE 8", "1 DE 8", "3 DE -4", "2 DE -"]
    assert answer(queries.clv, ordered=True, gold=gold, history=history) == expected


def test_clv_since_registration(answer):
    history = [version(1), version(1, "02-01", country="FR", registered="03-01")]
    history += [version(2), version(3), version(4, registered=None)]
    gold = [
        bought("02-29", 50),
        bought("03-01", 7),
        bought(None),
        bought("01-01", 7, by=2),
    ]
    gold += [bought("01-01", None, by=3), bought("01-01", by=4)]
    expected = ["1 FR 7 1", "2 DE 7 1", "3 DE 0 3"]
    assert (
        answer(queries.clv_since_registration, gold=gold, history=history) == expected
    )


def test_last_purchase(answer):
    gold = [
        bought("01-01"),
        bought("02-01"),
        make_return("03-01"),
        make_return("03-01", by=2),
    ]
    assert answer(queries.last_purchase, gold=gold) == ["1 02-01"]


def test_store_growth_is_null_when_comparison_month_is_missing(answer):
    amounts = {
        "2023-01-31": 5,
        "2023-12-01": 20,
        "01-15": 10,
        "03-01": None,
        "04-01": 4,
    }
    gold = [*map(bought, amounts, amounts.values()), bought("02-01", store=None)]
    expected = ["1 01-01 10 -50 100", "1 03-01 0 - -", "1 04-01 4 - -"]
    assert answer(queries.store_monthly_growth, gold=gold) == expected


def test_rolling_sales(answer):
    gold = [
        bought("2023-12-26", 100),
        bought("01-02", 10),
        make_return("01-02", 1),
        bought(None),
    ]
    daily_rows = answer(queries.rolling_store_sales, gold=gold)
    assert len(daily_rows) == 366
    assert [daily_rows[i] for i in (0, 1, 7, 8, 21, 22, 365)] == [
        *(
            "1 01-01 0 100 100 0",
            "1 01-02 9 9 109 9",
            "1 01-08 0 9 109 9",
            "1 01-09 0 0 109 9",
        ),
        *("1 01-22 0 0 109 9", "1 01-23 0 0 9 9", "1 12-31 0 0 0 9"),
    ]


def test_rollup_distinguishes_null_keys_from_subtotals(answer):
    gold = [
        bought("01-05", store=0),
        make_return("01-06", 3, store=None),
        bought(None, None, by=None),
    ]
    history = [version(1), version(1, country="FR")]
    assert answer(queries.net_sales_rollup, gold=gold, history=history) == [
        *("0 - - - 10 3 7 1", "1 - - - 0 0 0 0", "1 01-01 - - 10 3 7 1"),
        *("2 - - - 0 0 0 0", "2 01-01 FR - 10 3 7 1", "3 - - store 0 0 0 0"),
        *("3 01-01 FR online 10 0 10 1", "3 01-01 FR store 0 3 -3 1"),
    ]


def test_tier_at_sale(answer):
    history = [
        version(1, "01-02", "01-04", "Bronze"),
        version(1, "01-04", "01-05", None),
    ]
    history += [version(1, "01-06", tier=tier) for tier in ("Gold", "Silver")]
    gold = [bought(f"01-0{day}", day) for day in range(1, 7)] + [make_return(None)]
    assert answer(queries.sales_by_tier_at_sale, gold=gold, history=history) == [
        *("- False - 1 -10", "01-01 False - 2 6", "01-01 True - 1 4"),
        *("01-01 True Bronze 2 5", "01-01 True Silver 1 6"),
    ]


def test_top_products_per_country(answer):
    gold = [bought("01-01", product=n) for n in (7, 7, 6, 5, 4, 3, 2, 1, None)]
    gold += [bought("01-01", None, by=None), bought("01-01", 0, by=9)]
    assert answer(
        queries.top_products_per_country, gold=gold, history=[version(1)]
    ) == [
        *("- 1 1 2 0 -", "DE 1 7 2 20 0.25", "DE 2 1 1 10 0.125"),
        *("DE 3 2 1 10 0.125", "DE 4 3 1 10 0.125", "DE 5 4 1 10 0.125"),
    ]


def test_abc_class_boundaries(answer):
    gold = [bought("01-01", a, product=n) for n, a in enumerate((0, 40, 40, 15, 5, -3))]
    expected = ["1 40 1 0.4 A", "2 40 2 0.8 A", "3 15 3 0.95 B", "4 5 4 1 C"]
    assert answer(queries.product_abc_classes, gold=gold) == expected


def test_return_rates(answer):
    gold = [
        bought(None, units=2),
        make_return(None, 4, units=3, store=None),
        make_return(None, store=0),
    ]
    gold += [bought(None, is_return=None), bought(None, product=None)]
    expected = ["1 online 0 1 0 10 -", "1 store 2 3 10 4 1.5"]
    assert answer(queries.product_return_rates, gold=gold) == expected


def test_return_matching(answer):
    gold = [bought("01-05", sale_id=sale_id) for sale_id in ("p", "q", None)] + [
        bought("01-09")
    ]
    gold += [make_return(day, sale_id=day) for day in ("01-04", "01-05", "01-08")]
    assert answer(queries.return_matching, gold=gold) == [
        "01-04 1 1 01-04 10 - - -",
        "01-05 1 1 01-05 10 q 01-05 0",
        "01-08 1 1 01-08 10 q 01-05 3",
    ]


def test_product_pairs_and_frequent_itemsets(answer):
    baskets = [
        (2, 9, 10),
        (2, 9, 10),
        (2, 9, 10, 10),
        (2, 9),
        (2, 5),
        (2, 5),
        (5,),
        (7,),
    ]
    silver = [
        make_sale(f"{day}/{line}", day, product_id=product)
        for day, basket in enumerate(baskets, start=1)
        for line, product in enumerate(basket)
    ]
    silver += [
        make_sale("undone", 7, landed=1, product_id=2),
        make_sale("undone", 7, is_return=True),
    ]
    expected_pairs = ["2 9 4 0.6667 1 1.333", "2 10 3 0.5 1 1.333", "9 10 3 0.75 1 2"]
    assert sorted(answer(queries.product_pairs, silver=silver)) == sorted(
        expected_pairs
    )
    expected_itemsets = ["2,10 2 3", "2,9 2 4", "2,9,10 3 3", "9,10 2 3"]
    assert answer(queries.frequent_product_sets, silver=silver) == expected_itemsets


def test_active_customers_by_month(answer):
    gold = [bought("2023-06-01"), bought("01-01", by=2), bought("01-01", by=None)]
    monthly_rows = answer(queries.active_customers_by_month, gold=gold)
    assert len(monthly_rows) == 13
    assert [monthly_rows[i] for i in (0, 1, 6, 7, 12)] == [
        *(
            "01-01 0 0 1",
            "02-01 1 1 0",
            "07-01 1 0 0",
            "08-01 0 0 1",
            "2025-01-01 0 0 0",
        ),
    ]


def test_cohort_retention(answer):
    gold = [
        bought("2023-12-31"),
        bought("2023-12-01", None, by=2),
        make_return("2023-01-01"),
    ]
    gold += [bought("01-01")] * 2
    expected = ["2023-12-01 0 2 2 1 10", "2023-12-01 1 1 2 0.5 20"]
    assert answer(queries.cohort_retention, gold=gold) == expected


def test_tied_values_get_equal_rfm_scores(answer):
    gold = [
        bought("01-01", 5),
        bought("01-01", 5),
        bought("01-02", by=2),
        bought("2025-01-01"),
    ]
    gold += [
        bought("01-01", None, by=3),
        bought("12-31", 1, by=3),
        make_return("06-01", by=3),
    ]
    expected = ["1 01-01 1 10 1 1 2", "2 01-02 1 10 2 1 2", "3 12-31 2 1 4 4 1"]
    assert answer(queries.rfm_scores, gold=gold) == expected


def test_channel_mix(answer):
    gold = [bought(None, None, store=0)] * 3 + [
        bought(None, store=n) for n in (5, 3, None)
    ]
    gold += [bought(None, store=0, by=2), make_return(None, by=2)]
    expected = ["1 0 20 2 3 both", "2 10 0 0 - online_only"]
    assert answer(queries.customer_channel_mix, gold=gold) == expected


def test_scd2_as_of_and_current_profiles(answer):
    history = [version(1, "07-01"), version(1, "07-01", country=None), version(None)]
    history += [version(2, end="07-01"), version(2, "07-02", tier="Silver")]
    assert answer(queries.scd2_as_of, history=history) == [
        "1 DE 2023-01-01 Gold 07-01T00 2"
    ]
    current = [
        line.split()[:4] for line in answer(queries.scd2_current, history=history)
    ]
    assert current == [
        ["1", "DE", "2023-01-01", "Gold"],
        ["2", "DE", "2023-01-01", "Silver"],
    ]


def test_tier_migration(answer):
    tiers = [
        ("01-01", "Gold"),
        ("01-03", "Gold"),
        ("01-05", None),
        ("02-01", "Gold"),
        ("02-01", None),
    ]
    history = [version(1, start, tier=tier) for start, tier in tiers]
    history += [version(2, "01-01"), version(2, "01-02", tier=None)]
    expected = ["01-01 Gold - 2 2 2.5", "02-01 - Gold 1 1 27"]
    assert answer(queries.tier_migration, history=history) == expected


def test_stock_valuation_preserves_precision(answer):
    stock = [
        make_stock_count("10-01", 99),
        make_stock_count("10-01", 3, "0.000000001", landed=2),
    ]
    stock += [
        make_stock_count("10-01", None, landed=3),
        make_stock_count("10-01", -1, None, product=2),
    ]
    assert answer(queries.stock_valuation, stock=stock) == [
        "10-01 1 2 1 1 2 0.000000003"
    ]


def test_missing_day_ends_stockout(answer):
    stock = [
        make_stock_count(f"10-0{day}", units)
        for day, units in ((1, 0), (2, -1), (4, 0), (5, 0), (5, 1))
    ]
    expected = ["1 1 10-01 10-02 2 False", "1 1 10-04 10-04 1 True"]
    assert answer(queries.stockout_spells, stock=stock) == expected


def test_stock_is_forward_filled_but_not_backfilled(answer):
    stock = [
        make_stock_count("10-01", 5, None),
        make_stock_count("10-02", 4, 3),
        make_stock_count("10-04", 1, None),
    ]
    expected = [
        "1 1 10-01 5 - 0",
        "1 1 10-02 4 3 0",
        "1 1 10-03 4 3 1",
        "1 1 10-04 1 3 0",
    ]
    assert answer(queries.stock_daily_fill, stock=stock) == expected


def test_reverted_price_starts_new_period(answer):
    prices = ((1, 2), (3, 2), (4, None), (5, 1), (5, 3), (6, 2))
    stock = [make_stock_count(f"10-0{day}", None, price) for day, price in prices]
    expected = ["1 1 10-01 10-05 2 - 2", "1 1 10-05 10-06 3 2 1", "1 1 10-06 - 2 3 1"]
    assert answer(queries.price_history, stock=stock) == expected


def test_days_of_cover(answer):
    stock = [
        make_stock_count("11-30", 3),
        make_stock_count("12-01", 99),
        make_stock_count("10-01", -2, product=2),
    ]
    stock += [make_stock_count("10-01", 5, product=3)]
    gold = [bought(day) for day in ("11-02", "11-03", "11-30", "12-01")]
    gold += [bought("11-09", product=2)]
    expected = ["1 1 11-30 3 2 42", "1 2 10-01 -2 1 0", "1 3 10-01 5 0 -"]
    assert answer(queries.stock_days_of_cover, stock=stock, gold=gold) == expected


def test_stock_sales_reconciliation(answer):
    stock = [
        make_stock_count("10-01", 10),
        make_stock_count("10-05", 5),
        make_stock_count("10-06", 9),
        make_stock_count("10-01", 1, product=2),
    ]
    gold = [
        bought("10-01", units=50),
        bought("10-05", units=3),
        make_return("10-06"),
        bought("10-07"),
    ]
    assert answer(queries.stock_sales_reconciliation, stock=stock, gold=gold) == [
        "1 1 2 2 3 2"
    ]


def test_sales_at_list_price(answer):
    stock = [make_stock_count("10-02", 1, 4), make_stock_count("10-09", 1, 6)]
    gold = [
        bought("10-01"),
        bought("10-02", 7, units=2),
        bought("10-31", 5),
        bought("10-31", None),
    ]
    assert answer(queries.sales_at_list_price, stock=stock, gold=gold) == [
        "1 10-01 3 2 12 14 2"
    ]
