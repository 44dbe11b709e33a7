import pytest
from pyspark.sql.streaming import StreamingQuery

from patronlens.cli import JOBS, LIVE_TABLES, main
from tests.shops import NOW, customer, make_payment


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run stg_events --input nowhere --resume", "does not take resume"),
        ("run daily_build --input nowhere --resume", "needs the --as-of"),
        ("metrics happiness --store nowhere", "Unknown metric happiness"),
        (
            "metrics churn_rate --between 2025-02-01 2025-01-01 --store nowhere",
            "ends before",
        ),
        ("facts happiness --store nowhere", "Unknown fact happiness"),
    ],
)
def test_rejects_invalid_arguments_before_running(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments.split())


def test_publish_and_test_exit_codes_reflect_quality_checks(
    spark, shop, store_dir, capsys
):
    store_args = ["--store", store_dir, "--environment", "DEV"]
    data_dir = shop(customers=[customer("a")])
    assert main(["publish", "dim_customers", "--input", data_dir, *store_args]) == 0
    shop(customers=[customer("b", loyalty_tier="diamond")])
    assert main(["publish", "dim_customers", "--input", data_dir, *store_args]) == 1
    assert main(["test", "--tables", "dim_customers", *store_args]) == 1
    assert "dim_customers.loyalty_tier accepted_values: 1" in capsys.readouterr().out


def test_follow_ingests_new_files_while_streaming(spark, shop, store_dir, monkeypatch):
    def add_file_and_stop(query):
        query.processAllAvailable()
        shop(transactions=[make_payment("t2", "a", NOW)])
        # Wait twice: the first call may return based on a listing taken just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", add_file_and_stop)
    data_dir = shop(transactions=[make_payment("t1", "a", NOW)])
    table = LIVE_TABLES["current_payments"](spark, data_dir, store_dir)
    path_args = ["--input", data_dir, "--store", store_dir]
    assert main(["follow", table.name, *path_args, "--interval", "1 second"]) == 0
    assert {row.transaction_id for row in table.read().collect()} == {"t1", "t2"}


def test_end_to_end_from_landing_files_to_metrics(spark, tmp_path, store_dir):
    # The customer and the order are synthetic test data.
    files = {
        "landing/customers/1.csv": "header\nC1,,,c1@shop.example,,,,2025-01-01,,,,,,,GOLD,true",
        "landing/orders/1.csv": "header\nO1,c1,2025-06-30 12:00:00,shipped,80.50,0.50,,,,,,,,",
        "segments.csv": "header,,,,,,,,\n0,Everyone,0,0,100,100,All,Say hello,email|sms",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    commands = [
        f"load --landing {tmp_path}/landing --segments {tmp_path}/segments.csv",
        f"refresh --landing {tmp_path}/landing --as-of 2025-07-03",
        "score --as-of 2025-07-03",
        "facts max_order_value --by signup_date --how max",
        f"metrics total_revenue avg_recency_days --by loyalty_tier --output {tmp_path}/answer",
    ]
    for command in commands:
        assert main([*command.split(), "--store", store_dir]) == 0
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [("gold", 80, 3)]
