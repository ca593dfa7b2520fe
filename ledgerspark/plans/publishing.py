"""Models that stay queryable by name after the job that built them has ended.

A build writes its tables as one run and then a single row, the pointer to that
run.  The published names are catalog views that look up the newest pointer, so
all of them move on in the moment in which it appears, and a build that fails
before leaves them on the one before.  With a lasting catalog (a metastore) the
names are there for every later application; without one, :func:`create_views`
brings them back over the stored builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.plans import refresh
from ledgerspark.plans.specs import FEEDS, PARITY
from ledgerspark.sources.tables import TableStore, new_run_id

POINTER = "published_builds"
MARTS = {
    "dim_fiscal_period": ("period_id", "period_start_date", "fiscal_year", "fiscal_year_label", "fiscal_quarter_label",
                          "calendar_month_label"),
    "fct_revenue": ("period_id", "period_start_date", "fiscal_year_label", "fiscal_quarter_label", "calendar_month_label",
                    "fiscal_year", "us_department_name", "net_cost_current_month", "department_count"),
    "fct_outlays": ("period_id", "period_start_date", "fiscal_year_label", "fiscal_quarter_label", "calendar_month_label",
                    "fiscal_year", "account_name", "consol_cost_current_month", "account_name_count"),
}
INTERMEDIATE = {
    "int_revenues_monthly": """
        SELECT trunc(cost_date, 'month') AS period_start_date, fiscal_year, us_department_name,
               sum(net_department_cost) AS net_cost_month, count(*) AS department_count
        FROM {database}.stg_revenues GROUP BY ALL""",
    "int_outlays_by_category": """
        SELECT trunc(operations_date, 'month') AS period_start_date, fiscal_year, account_name, line_item,
               sum(consolidated_ops_cost) AS consol_cost_amount, count(*) AS account_name_count
        FROM {database}.stg_outlays GROUP BY ALL""",
}


def _current(root: str, table: str, columns: str) -> str:
    """The newest published run of a stored table."""
    return (f"SELECT {columns} FROM parquet.`{root}/{table}` "
            f"WHERE run = (SELECT max(run) FROM parquet.`{root}/{POINTER}`)")


def view_texts(root: str, database: str) -> dict[str, str]:
    """The query behind each published name, in an order in which they can be created."""
    staging = {
        spec.staging_name: _current(root, f"silver_{name}", ", ".join(
            [*(f"{source} AS {target}" for target, source in spec.staging), "_ingested_at", "_source"]))
        for name, spec in FEEDS.items()
    }
    marts = {name: _current(root, name, ", ".join(columns)) for name, columns in MARTS.items()}
    return {**staging, **{n: text.format(database=database) for n, text in INTERMEDIATE.items()}, **marts}


def create_views(spark: SparkSession, root: str) -> dict[str, str]:
    """Create or renew the published names in the current database; returns their full names."""
    database = f"`{spark.catalog.currentDatabase()}`"
    texts = view_texts(root.rstrip("/"), database)
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {text}")
    return {name: f"{database}.{name}" for name in texts}


def publish_models(store: TableStore, raw: dict[str, DataFrame], profile: str = PARITY) -> DataFrame:
    """Build all models from the raw feeds, switch the published names to them, and list what they hold."""
    run = new_run_id()
    for name, spec in FEEDS.items():
        refresh.clean_and_store(store, raw[name], spec, profile, run)
    refresh.store_marts(store, run, profile, store.read("silver_revenues", run), store.read("silver_outlays", run))
    spark = store.spark
    store.write(spark.createDataFrame([(profile,)], "profile string").coalesce(1), POINTER, run)
    rows = []
    for name, full_name in create_views(spark, store.root).items():
        model = spark.table(full_name)
        layer = "marts" if name in MARTS else "intermediate" if name in INTERMEDIATE else "staging"
        rows.append((name, layer, "table" if name in MARTS else "view", model.agg(F.count(F.lit(1))).first()[0], model.columns))
    return spark.createDataFrame(
        rows, "model string, layer string, materialized string, row_count bigint, column_names array<string>")
