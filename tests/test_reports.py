"""Test the parameters and physical plan optimizations of the standard reports."""

import datetime
import re

import pytest

from tests.support import make_events_df, get_executed_plan, rows, settings
from viewmart.analytics import reports
from viewmart.analytics.star_reports import build_standard_reports
from viewmart.enrichment.decoding import decode_views
from viewmart.enrichment.views import filter_valid_views
from viewmart.plans import enrichment
from viewmart.plans import reports as jobs
from viewmart.sources import tables
from viewmart.warehouse.relational import ExportedWarehouse

DAY = datetime.date(2024, 3, 5)


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_report_day_defaults_to_today(spark):
    today = reports.resolve_day(spark, reports.TODAY)
    days = [today + datetime.timedelta(offset) for offset in (-1, 0, 1)]
    events = [{"local_time": f"{day} 10:00:00", "product_id": "p"} for day in days]
    actual = rows(
        reports.top_products(
            reports.counted(filter_valid_views(make_events_df(spark, events)))
        )
    )
    assert len(actual) == 1 and today <= actual[0][0] <= reports.resolve_day(
        spark, reports.TODAY
    )


@pytest.mark.parametrize(
    "report",
    [
        jobs.report_top_products,
        jobs.report_top_countries,
        jobs.report_top_referrers,
        jobs.report_product_hourly,
        jobs.report_browser_os_hourly,
    ],
)
def test_daily_report_matches_filtered_full_report(spark, shop_dir, report):
    full_report = report(spark, shop_dir)
    expected = rows(full_report.where(full_report.event_date == DAY))
    assert expected and rows(report(spark, shop_dir, day=str(DAY))) == expected


def test_hourly_report_is_zero_filled_for_unviewed_product(spark, shop_dir):
    assert rows(jobs.report_product_hourly(spark, shop_dir, "none", DAY)) == [
        (DAY, hour, 0) for hour in range(24)
    ]


def test_top_products_prunes_columns_and_limits_before_shuffle(spark, shop_dir):
    plan = get_executed_plan(jobs.report_top_products(spark, shop_dir))
    assert "ReadSchema: struct<local_time:string,product_id:string>" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("RLIKE") == 1


def test_payload_is_parsed_once(spark, shop_dir):
    views = decode_views(tables.messages(spark, shop_dir), ["product_id", "store_id"])
    assert (
        get_executed_plan(views.where("product_id = '1' AND store_id > 0")).count(
            "from_json"
        )
        == 1
    )


def test_user_agent_enrichment_does_not_shuffle(spark, shop_dir):
    assert "Exchange" not in get_executed_plan(
        enrichment.enrich_user_agent(spark, shop_dir)
    )


def test_daily_report_prunes_enriched_view_partitions(spark, shop_dir):
    views = reports.counted(enrichment.enrich_views(spark, shop_dir))
    plan = get_executed_plan(reports.top_referrers(views, DAY))
    assert re.search(rf"PartitionFilters: \[[^]]*event_date#\d+ = {DAY}", plan)


def test_daily_report_pushes_down_date_id_filter_to_fact_scan(spark, shop_dir):
    report = build_standard_reports(ExportedWarehouse(spark, shop_dir), DAY, "70001")[
        "top_products"
    ]
    assert re.search(r"PushedFilters: \[[^]]*In\(date_id", get_executed_plan(report))
