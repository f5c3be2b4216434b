"""SQL views match their DataFrame equivalents and reflect changes to the underlying table."""

from pathlib import Path

import pytest

from spendloom.plans import catalog
from spendloom.plans.shared_catalog import SharedCatalog
from spendloom.plans.view_statements import STATEMENTS_FILE
from spendloom.schema import COST_SCHEMA
from spendloom.sources.inputs import read_costs
from tests.builders import charge, make_costs_df, day, write_parquet
from tests.comparison import assert_rows
from tests.shuffles import count_shuffled_rows


@pytest.mark.parametrize("cost", [900.0, 1e19])
def test_registered_views_reflect_appended_rows(spark, awkward_dir, tmp_path, cost):
    write_parquet(
        tmp_path / "first.parquet",
        read_costs(spark, awkward_dir).collect(),
        COST_SCHEMA,
    )
    catalog.register_views(spark.read.parquet(str(tmp_path)))
    write_parquet(
        tmp_path / "second.parquet",
        [charge(cost), charge(cost, 400, "new", quarter="Q9")],
        COST_SCHEMA,
    )
    spark.sql("REFRESH TABLE cost_data")
    for name, view_df in catalog.build_all_views(
        spark.read.parquet(str(tmp_path))
    ).items():
        assert spark.table(name).dtypes == view_df.dtypes
        assert_rows(
            spark.table(name),
            view_df.collect(),
            ordered=not catalog.VIEWS[name].covers_all_spend,
        )
    assert_rows(
        spark.sql("SELECT avg_cost FROM VW_WEEKEND_VS_WEEKDAY WHERE team = 'new'"),
        [(cost,)],
    )


def test_another_session_can_read_shared_views_and_recreate_them_from_saved_ddl(
    spark, tmp_path
):
    shared_catalog = SharedCatalog(spark, "finance", str(tmp_path))
    reader_session = spark.newSession()
    top_days_sql = "SELECT * FROM finance.VW_TOP_EXPENSIVE_DAYS"
    shared_catalog.publish(make_costs_df(spark, [charge(5.0)]))
    assert_rows(reader_session.sql(top_days_sql), [(day(0), 5.0, 1)])

    shared_catalog.replace_rows(make_costs_df(spark, [charge(7.0, 1)] * 2))
    reader_session.sql("REFRESH TABLE finance.cost_data")
    assert_rows(reader_session.sql(top_days_sql), [(day(1), 14.0, 2)])

    reader_session.sql("DROP VIEW finance.VW_TOP_EXPENSIVE_DAYS")
    for statement in Path(tmp_path, STATEMENTS_FILE).read_text().split(";")[:-1]:
        reader_session.sql(statement)
    assert_rows(reader_session.sql(top_days_sql), [(day(1), 14.0, 2)])


def test_publishing_under_another_schema_rewrites_saved_ddl(spark, tmp_path):
    for schema in ("draft", "final", "final"):
        SharedCatalog(spark, schema, str(tmp_path)).publish(
            make_costs_df(spark, [charge(5.0)])
        )
    (superseded,) = tmp_path.glob("_superseded/*.sql")
    assert "`draft`" in superseded.read_text()
    assert Path(
        tmp_path, STATEMENTS_FILE
    ).read_text() == superseded.read_text().replace("`draft`", "`final`")


def test_anomaly_view_does_not_shuffle_non_anomalous_charges(
    spark, as_if_huge, tmp_path
):
    baselines = {"atlas": 10.0, "refunds": -500.0}
    rows = [
        charge(baseline + i % 2, team=team)
        for team, baseline in baselines.items()
        for i in range(1000)
    ]
    rows += [
        charge(baseline + 50, team=team) for team, baseline in baselines.items()
    ] + [charge(team="flat")] * 1000
    SharedCatalog(spark, "alerts", str(tmp_path)).publish(
        make_costs_df(spark, rows).coalesce(2)
    )
    anomalies_df = spark.table("alerts.VW_COST_ANOMALIES").select("team", "cost")
    assert_rows(anomalies_df, [("atlas", 60.0), ("refunds", -450.0)])
    assert count_shuffled_rows(anomalies_df) < 50
