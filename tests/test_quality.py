from patronlens.operators.frames import create_literal_df
from patronlens.quality.checks import WARN, Check, run_checks
from patronlens.quality.jobs import dq_all_tests, source_freshness
from tests.shops import ago


def test_each_check_type_reports_failure_count_and_status(spark):
    child_rows = [
        ("a", 0.0),
        ("a", 1.0),
        ("a", None),
        ("x", 1.1),
        ("x", -0.1),
        ("", 0.5),
    ]
    tables = {
        "child": create_literal_df(
            spark, "id string, share double", [*child_rows, *[(None, 0.5)] * 4]
        ),
        "parent": create_literal_df(
            spark, "id string", [("a",), ("a",), ("b",), (None,)]
        ),
    }
    checks = [
        Check("child", "id", "not_null"),
        Check("child", "id", "unique"),
        Check("child", "id", "accepted_values", WARN, values=("a", "")),
        Check("child", "id", "relationships", parent="parent"),
        Check("child", "share", "in_range"),
        Check("parent", "id", "accepted_values", values=("a", "b")),
    ]
    report = run_checks(checks, tables.__getitem__).collect()
    assert {(row.relation, row.test): (row.failures, row.status) for row in report} == {
        ("child", "not_null"): (4, "error"),
        ("child", "unique"): (2, "error"),
        ("child", "accepted_values"): (1, "warn"),
        ("child", "relationships"): (3, "error"),
        ("child", "in_range"): (2, "error"),
        ("parent", "accepted_values"): (0, "pass"),
    }


def test_source_is_stale_only_past_freshness_threshold(spark, shop):
    data_dir = shop(
        customers=[{"_loaded_at": ago(hours=25)}],
        orders=[{"_loaded_at": ago(hours=25, microseconds=1)}],
        transactions=[{"_loaded_at": ago(hours=6)}],
        clickstream=[{"_loaded_at": ago(hours=6, seconds=1)}],
        campaigns=[{"_loaded_at": None}],
        products=[{"_loaded_at": ago(hours=-3)}],
    )
    assert dict(
        source_freshness(spark, data_dir).select("source", "status").collect()
    ) == {
        "customers": "pass",
        "orders": "warn",
        "order_items": "error",
        "transactions": "warn",
        "clickstream": "error",
        "campaigns": "error",
        "products": "pass",
    }
