from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

import pytest

from sluicebox import cli
from sluicebox.cli import main
from sluicebox.registry import get_all_jobs
from sluicebox.schemas import ORDERS, PAYMENTS
from tests.building import at, make_change_message, write_tables
from tests.comparing import collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path):
    orders = [
        {"order_id": 1, "created_at": at("11:58")},
        {"order_id": 2, "created_at": at("11:59:30")},
    ]
    data_dir = write_tables(tmp_path / "tables", shop_orders=orders)
    options = [
        "--clock",
        "2024-01-01T13:00+01:00",
        "--grace",
        "60",
        "--save",
        f"{tmp_path}/result",
    ]
    assert main(["run", "unpaid_orders", data_dir, *options]) == 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "order_id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("clock", "status", "verdict"), [("12:00", 0, "PASS"), ("12:30", 1, "FAIL")]
)
def test_models_exit_code_reflects_data_test_results(
    tmp_path, capsys, clock, status, verdict
):
    order = {"order_id": 1, "shop_id": 1, "created_at": at("11:59")}
    silver_dir = write_tables(tmp_path / "tables", orders_cleansed=[order])
    args = [
        "--silver",
        f"{silver_dir}/orders_cleansed.parquet",
        "--quarantine",
        f"{tmp_path}/quarantine",
    ]
    args += ["--output", f"{tmp_path}/models"]
    assert main(["models", *args, "--clock", f"2024-01-01 {clock}"]) == status
    assert f"{verdict} no_late_arrival" in capsys.readouterr().out


def test_job_clock_defaults_to_current_time(spark, tmp_path):
    versions = [
        {
            "order_id": 1,
            "shop_id": 1,
            "created_at": datetime.now(timezone.utc).replace(tzinfo=None),
        }
    ]
    data_dir = write_tables(tmp_path / "tables", orders_cleansed=versions)
    assert (
        main(["run", "build_curated_orders", data_dir, "--table", "curated_now"]) == 0
    )
    assert collect_tuples(spark.table("curated_now"), "order_id") == [(1,)]


def test_models_built_from_service_output_pass_data_tests(
    spark, archive, checkpoint, tmp_path
):
    eu_orders = replace(ORDERS, topic_prefix="eu.")
    common_fields = {"shop_id": 1, "created_at": datetime.now(timezone.utc)}
    archive.deliver(
        make_change_message(
            eu_orders,
            "c",
            1,
            order_id=1,
            status="PENDING",
            paid_amount="9",
            **common_fields,
        ),
        make_change_message(
            eu_orders,
            "c",
            2,
            order_id=2,
            status="PENDING",
            paid_amount="9",
            **common_fields,
        ),
        make_change_message(
            ORDERS,
            "c",
            3,
            order_id=3,
            status="PENDING",
            paid_amount="9",
            **common_fields,
        ),
        make_change_message(
            eu_orders, "u", 4, order_id=1, status="SHIPPED", **common_fields
        ),
        make_change_message(
            eu_orders, "u", 5, order_id=2, total_price="20", **common_fields
        ),
    )
    layer_args = [
        "--silver",
        f"{tmp_path}/silver",
        "--quarantine",
        f"{tmp_path}/quarantine",
    ]
    options = [
        "--topic",
        "eu.orders",
        "--rules",
        "extended",
        "--messages-per-batch",
        "2",
    ]
    assert (
        main(
            [
                "serve",
                "--stored",
                str(archive.folder),
                *layer_args,
                "--checkpoint",
                checkpoint,
                *options,
            ]
        )
        == 0
    )
    assert main(["models", *layer_args, "--output", f"{tmp_path}/models"]) == 0
    assert collect_tuples(
        spark.table("curated_orders"), "order_id", "final_status_score"
    ) == [(1, 2)]


@pytest.mark.parametrize(
    ("command", "options", "written"),
    [
        ("route", ["--tables", "payments"], "out/payments"),
        ("mirror", ["--tables", "payments", "--export", "{}/export"], "out/archive"),
        ("hold", ["--export", "{}/export", "--quarantine", "{}/orphans"], "orphans"),
    ],
)
def test_route_mirror_and_hold_process_stored_messages(
    spark, archive, checkpoint, tmp_path, command, options, written
):
    archive.deliver(
        make_change_message(PAYMENTS, "c", 1, payment_id=1, order_id=5),
        make_change_message(ORDERS, "c", 2, order_id=6),
    )
    write_tables(tmp_path / "export")
    path_args = [
        "--stored",
        str(archive.folder),
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        checkpoint,
    ]
    assert (
        main([command, *path_args, *(option.format(tmp_path) for option in options)])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/{written}").count() == 1


def test_spark_conf_includes_connector_packages_only_when_needed():
    def get_packages(*args):
        parsed_args = cli._build_parser().parse_args(
            ["route", "--checkpoint", "/checkpoint", *args]
        )
        return cli._build_spark_conf(parsed_args).get("spark.jars.packages", "")

    packages = get_packages(
        "--brokers", "broker.invalid:9092", "--output", "s3a://lake/tables"
    )
    assert (
        "org.apache.spark:spark-sql-kafka-0-10_2.13:4." in packages
        and "org.apache.hadoop:hadoop-aws:3." in packages
    )
    assert get_packages("--stored", "/messages", "--output", "/tables") == ""
