"""Test checks and audits against hand-computed results. Malformed payloads are synthetic."""

from tests.support.building import december, raw, make_sale
from tests.support.worked import bought, make_return, version
from tillhouse.quality import checks, queries


def test_dq_report_counts_duplicate_ids_and_dq_violations_lists_their_rows(answer):
    gold = [
        make_sale(None),
        make_sale(None),
        make_sale("a", quantity=None),
        make_sale("A", amount=0),
        *[make_sale("b")] * 3,
    ]
    gold += [
        make_sale("c", quantity=0, is_return=None),
        make_sale("d", sale_amount=None),
    ]
    history = [version(1, tier=tier) for tier in (None, "", "Gold ", "gold")]
    assert answer(queries.dq_report, ordered=True, gold=gold, history=history) == [
        f"{checks.CUSTOMER_NOT_NULL} PASS 0",
        f"{checks.AMOUNT_NOT_NEGATIVE} PASS 0",
        f"{checks.TIER_VALID} FAIL 3",
        f"{checks.ID_UNIQUE} FAIL 2",
        f"{checks.ID_NOT_NULL} FAIL 2",
        f"{checks.QUANTITY_POSITIVE} FAIL 1",
    ]
    assert [line.split()[:2] for line in answer(queries.dq_violations, gold=gold)] == [
        *([checks.ID_UNIQUE, sale_id] for sale_id in "--bbb"),
        [checks.QUANTITY_POSITIVE, "a"],
        *[[checks.ID_NOT_NULL, "-"]] * 2,
    ]


def test_finance_reconciliation(answer):
    undated_sale = make_sale("u", sale_date=None, store_id=None)
    silver = [
        undated_sale,
        undated_sale,
        make_sale("a", 9, landed=1),
        make_sale("a", 1),
        make_sale("b", 2, store_id=0),
    ]
    gold = [
        undated_sale,
        make_sale("a", 1),
        make_sale("a", 1, sale_amount=None),
        make_sale("c", 3, is_return=True),
    ]
    assert answer(queries.finance_reconciliation, silver=silver, gold=gold) == [
        "- store 1 1 10 10 0 balanced",
        "12-01 store 1 2 10 10 0 different",
        "12-02 online 1 0 10 0 -10 silver_only",
        "12-03 store 0 1 0 -10 -10 gold_only",
    ]


def test_scd2_integrity(answer):
    history = [
        version(1, end="01-01"),
        version(1, "01-01"),
        version(None),
        version(None),
    ]
    history += [
        version(2),
        version(2),
        version(3, "02-01", "01-01"),
        version(3, "03-01", "04-01"),
    ]
    assert answer(queries.scd2_integrity, history=history) == [
        "2 2 2 0 1 0",
        "3 2 0 1 0 1",
    ]


def test_orphan_customers(answer):
    history = [version(1), version(2, end="01-01"), version(None)]
    gold = [bought("01-01", by=customer_id) for customer_id in (1, 2, None)]
    gold += [make_return("02-01", 4, by=2), bought(None, None, by=3)]
    expected = ["2 True 2 6 01-01 02-01", "3 False 1 0 - -"]
    assert answer(queries.orphan_customers, history=history, gold=gold) == expected


def test_lookback_misses(answer):
    silver = [make_sale(sale_id, landed=28) for sale_id in "abcd"] + [
        make_sale("d", landed=29)
    ]
    gold = [
        make_sale("b", landed=27),
        make_sale("c", landed=27),
        make_sale("c", landed=28),
    ]
    expected = [
        "a missing 12-28T00 - 12-01 10",
        "b outdated 12-28T00 12-27T00 12-01 10",
    ]
    assert answer(queries.lookback_misses, silver=silver, gold=gold) == expected


def test_late_arrivals(answer):
    silver = [
        make_sale("a", 9, landed=2),
        make_sale("b", landed=2, sale_ts=december(1, 1)),
    ]
    silver += [
        make_sale("c", landed=1, sale_ts=None),
        *[make_sale("c", 1, landed=2)] * 2,
    ]
    expected = ["POS -1 1 1 0.25", "POS 0 1 1 0.5", "POS 1 2 0 1"]
    assert answer(queries.late_arrival_profile, silver=silver) == expected


def test_corrections_ignore_unchanged_redeliveries(answer):
    silver = [
        make_sale("a", landed=1),
        make_sale("a", landed=2),
        make_sale("a", landed=2, sale_amount=None),
    ]
    silver += [make_sale("a", landed=3, store_id=None, is_return=True)]
    expected = ["a 12-03T00 12-02T00 store_id,is_return -20"]
    assert answer(queries.transaction_corrections, silver=silver) == expected


def test_cross_source_id_collisions(answer):
    silver = [
        make_sale("a", amount=3),
        make_sale("a", amount=4),
        make_sale("a", landed=1, amount=9),
        make_sale("b"),
    ]
    silver += [
        make_sale("a", sale_amount=None, source_system="ECOM"),
        make_sale("b", source_system="ecom"),
    ]
    expected = ["a 3 1 12-30T00 12-30T00 4 - tie"]
    assert answer(queries.cross_source_id_collisions, silver=silver) == expected


def test_volume_anomalies_are_flagged_beyond_four_deviations(answer):
    gold = [bought("01-01")] * 5 + [bought("01-02")] * 4 + [bought("2023-11-08")] * 136
    expected = ["1 01-01 5 0 high", "1 01-03 0 17 low"]
    assert answer(queries.store_volume_anomalies, gold=gold) == expected


def test_load_balance_counts_all_raw_rows_and_schema_drift_reports_all_keys(answer):
    pos_events = [
        *[raw(2, transaction_id="a", amount=3)] * 2,
        raw(2),
        raw(2) | {"payload": '{"x":'},
    ]
    orders = [raw(1, order_id="a", Extra={"nested": None})]
    expected = ["ECOM 12-01 1 0 1 0 0", "POS 12-02 4 2 1 1 3"]
    assert (
        answer(queries.bronze_load_balance, tills=pos_events, orders=orders) == expected
    )
    assert answer(queries.payload_schema_drift, tills=pos_events, orders=orders) == [
        *(f"ECOM {name} 1 1 12-01T00 12-01T00" for name in ("Extra", "order_id")),
        *(
            f"POS {name} 2 0.6667 12-02T00 12-02T00"
            for name in ("amount", "transaction_id")
        ),
    ]


def test_untraced_facts(answer):
    silver = [
        make_sale("a", landed=5, store_id=None),
        make_sale("a", landed=7, amount=8),
    ] * 2
    gold = [silver[0], make_sale("old", landed=4), make_sale(None, landed=5)]
    gold += [
        make_sale("a", landed=7, store_id=None),
        *[make_sale("a", landed=5, amount=9)] * 2,
    ]
    assert answer(queries.untraced_facts, silver=silver, gold=gold) == [
        "- 12-01 1 1 1 1 10 False 12-05T00 no_delivery - False",
        "a 12-01 1 - 1 1 10 False 12-07T00 restamped 12-07T00 False",
        *["a 12-01 1 1 1 1 9 False 12-05T00 altered 12-07T00 True"] * 2,
    ]
