"""End-to-end tests for the CSV-to-CSV batch job against manually computed tables."""

import csv

import pytest
from pyspark.sql.functions import col

from orderloom import Mart, Settings, create_views, read_tables, run_batch
from orderloom.columns import PURCHASED_AT
from orderloom.plans.dashboard import dashboard_files
from orderloom.plans.mart import REPORTING_TABLES
from orderloom.sources.exports import ExportFolder
from orderloom.sources.schemas import REQUIRED_EXPORTS
from tests.comparing import assert_same_rows
from tests.conftest import NON_DEFAULT_SESSION_CONFIG, session_options
from tests.marketplaces import build_small_shop_rows, write_csv_exports


@pytest.fixture(scope="module")
def csv_shop(tmp_path_factory):
    return write_csv_exports(tmp_path_factory.mktemp("csv"), build_small_shop_rows())


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Create an output folder containing stale files from an interrupted run."""
    folder = tmp_path_factory.mktemp("output")
    (folder / "fact_orders" / "_temporary").mkdir(parents=True)
    (folder / "fact_orders" / "part-stale.csv").write_text("order_id\nstale\n")
    return folder


@pytest.fixture(scope="module")
def result(spark, csv_shop, output):
    return run_batch(spark, csv_shop, str(output))


@pytest.fixture
def written(result, output):
    def read_lines(table, *columns):
        rows = []
        for path in [
            *output.glob(f"{table}.csv"),
            *sorted(output.glob(f"{table}/*.csv")),
        ]:
            with open(path, newline="", encoding="utf-8") as file:
                rows += csv.DictReader(file)
        assert all(list(row) == list(REPORTING_TABLES[table]) for row in rows)
        return [",".join(row[name] for name in columns or row) for row in rows]

    return read_lines


def test_fact_orders(written):
    columns = (
        "order_id",
        "is_valid_sale",
        "order_revenue",
        "n_items",
        "customer_state",
        "lat",
    )
    assert sorted(written("fact_orders", *columns)) == [
        "o01,True,100.00,2,AA,-23.5",
        "o02,True,50.00,1,BB,-22.0",
        "o03,True,150.00,1,AA,-23.5",
        "o04,True,80.00,0,AA,-23.5",
        "o05,True,7.50,1,BB,-22.0",
        "o06,True,20.00,0,unknown,",
        "o07,True,0.00,0,AA,-23.5",
        "o08,True,100.00,0,BB,-22.0",
        "o09,True,100.25,0,BB,-22.0",
        "o10,True,20.00,0,AA,-23.5",
        "o11,False,500.00,0,AA,-23.5",
        "o12,False,0.00,0,AA,-23.5",
        "o14,True,30.00,0,unknown,",
        "o15,False,0.00,0,AA,-23.5",
    ]


def test_dim_customers_rfm(written):
    base_cols = (
        "frequency",
        "monetary",
        "customer_state",
        "recency_days",
        "tenure_days",
    )
    derived_cols = (
        "avg_order_value",
        "RFM_score",
        "RFM_segment",
        "is_churned",
        "CLV_projected",
    )
    assert sorted(
        written("dim_customers_rfm", "customer_unique_id", *base_cols, *derived_cols)
    ) == [
        "u1,3,300.00,AA,0,578,100.0,555,Champions,False,379.15",
        "u2,1,80.00,AA,180,0,80.0,314,Needs Attention,False,160.0",
        "u3,1,7.50,BB,181,0,7.5,211,Lost / Hibernating,True,0.0",
        "u4,1,20.00,unknown,17,0,20.0,422,New / Promising,False,40.0",
        "u5,1,0.00,AA,599,0,0.0,131,At Risk,True,0.0",
        "u6,2,200.25,BB,589,15,100.12,155,At Risk (High Value),True,0.0",
        "u7,1,20.00,AA,12,0,20.0,543,Loyal Customers,False,40.0",
    ]


def test_cohorts_are_written_in_chronological_order(written):
    assert written("cohort_table") == [
        "2017-01,0,3,3,1.0",
        "2017-01,1,1,3,0.3333",
        "2017-01,20,1,3,0.3333",
        "2018-03,0,2,2,1.0",
        "2018-08,0,2,2,1.0",
    ]


def test_states_are_written_in_descending_sales_order(written):
    assert written("geo_sales") == [
        "AA,350.00,5,4,-23.5,-46.5,70.0,0.25",
        "BB,257.75,4,3,-22.0,-43.0,64.44,1.0",
        "unknown,50.00,2,1,,,25.0,0.0",
    ]


def test_kpi_summary(written):
    assert written("kpi_summary") == [
        "total_sales,657.75",
        "total_orders,11.0",
        "unique_customers,7.0",
        "average_order_value,59.8",
        "churn_rate,0.4286",
        "avg_clv_historical,89.68",
        "avg_clv_projected,88.45",
        "churn_window_days,180.0",
    ]


def test_reports_loaded_dropped_and_output_counts(result):
    assert (result.rows_loaded["shop_orders"], result.rows_dropped) == (15, 1)
    assert "products" not in result.rows_loaded
    expected_counts = zip(REPORTING_TABLES, (14, 7, 5, 3, 8), (15, 18, 5, 8, 2))
    assert_same_rows(result.manifest().collect(), expected_counts)


def test_written_tables_round_trip(spark, result, output):
    for name, df in read_tables(spark, str(output)).items():
        assert_same_rows(df.collect(), result.tables[name].collect())


def test_result_tables_are_queryable_with_sql(spark, result):
    create_views(result.tables)
    churned_sales = spark.sql("""
        SELECT sum(order_revenue) FROM fact_orders JOIN dim_customers_rfm USING (customer_unique_id)
        WHERE is_valid_sale AND is_churned""")
    assert churned_sales.first()[0] == 207.75


def test_rebuilds_mart_from_fact_table_with_different_settings(result):
    fact = result.tables["fact_orders"]
    shipped_mart = Mart.from_fact(fact, Settings(valid_statuses=("shipped",)))
    assert dict(shipped_mart.kpis.collect())["total_sales"] == 150
    mart = Mart.from_fact(fact, Settings(churn_window_days=15, lifespan_years=3))
    active = mart.customers.where("NOT is_churned").select(
        "customer_unique_id", "CLV_projected"
    )
    assert dict(active.collect()) == {"u1": 568.73, "u7": 60.0}


def test_missing_export_fails_before_writing(spark, tmp_path):
    tables = build_small_shop_rows()
    del tables["geolocation"]
    data_dir = write_csv_exports(tmp_path / "in", tables)
    with pytest.raises(FileNotFoundError, match=f"{data_dir}/geolocation.csv"):
        run_batch(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def rewrite_exports(spark, data_dir, output_dir, transform):
    exports = ExportFolder(spark, data_dir)
    for name in REQUIRED_EXPORTS:
        transform(exports[name]).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_missing_parquet_column_fails_before_writing(spark, corner_shop, tmp_path):
    data_dir = rewrite_exports(
        spark, corner_shop, tmp_path, lambda df: df.drop("order_status")
    )
    with pytest.raises(
        ValueError, match="shop_orders.parquet lacks the columns order_status"
    ):
        run_batch(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_typed_parquet_exports_match_csv_results(spark, corner_shop, result, tmp_path):
    casts = {
        PURCHASED_AT: "timestamp",
        "price": "decimal(10,2)",
        "payment_value": "double",
        "order_item_id": "bigint",
        "customer_zip_code_prefix": "int",
        "geolocation_zip_code_prefix": "double",
    }

    def alter_schema(df):
        columns = (
            col(name).try_cast(casts.get(name, dtype))
            for name, dtype in df.dtypes[::-1]
        )
        return df.select(*columns).drop("order_approved_at")

    data_dir = rewrite_exports(spark, corner_shop, tmp_path, alter_schema)
    with session_options(spark, NON_DEFAULT_SESSION_CONFIG):
        settings = Settings(time_formats=("dd/MM/yyyy",))
        run_batch(spark, data_dir, f"{tmp_path}/out", settings, "parquet")
    for name, df in read_tables(spark, f"{tmp_path}/out", "parquet").items():
        assert_same_rows(df.collect(), result.tables[name].collect())
    assert (
        spark.read.parquet(
            f"{tmp_path}/out/fact_orders/order_year_month=2017-01"
        ).count()
        == 4
    )


def test_dashboard_files_use_fixed_names_and_preserve_unrelated_files(
    spark, empty_shop, tmp_path
):
    (tmp_path / "geo_sales.csv").write_text("stale\n" * 100)
    (tmp_path / "notes.txt").write_text("mine")
    dashboard_files(spark, empty_shop, output_dir=str(tmp_path))
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == [
        "cohort_table.csv",
        "geo_sales.csv",
        "kpi_summary.csv",
        "notes.txt",
    ]
    header = ",".join(REPORTING_TABLES["geo_sales"])
    assert (tmp_path / "geo_sales.csv").read_text() == f"{header}\n"
