"""Traffic, product, session and audience analytics over the archived events."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.analytics import audience, navigation, products, traffic, visits
from viewmart.enrichment.views import filter_valid_views
from viewmart.sources import tables
from viewmart.storage.scratch import new_workspace_path


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, devices and products by day, domain and store, with all subtotals."""
    return traffic.rollup(_read_valid_views(spark, data_dir))


def country_views_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate daily views to countries so that they sum to the actual total."""
    return traffic.allocate_views_by_country(
        _read_valid_views(spark, data_dir), tables.countries(spark, data_dir)
    )


def referrer_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's daily views by channel: direct, same-site, sister-site and external."""
    return traffic.count_views_by_channel(_read_valid_views(spark, data_dir))


def url_parameter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and devices per query parameter of the page URL."""
    return traffic.count_views_by_query_param(tables.events(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a store's views far exceed its baseline."""
    return traffic.detect_traffic_spikes(_read_valid_views(spark, data_dir))


def approx_heavy_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the full referrer URLs that account for a significant share of traffic."""
    return traffic.find_frequent_referrers(tables.events(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ten most viewed products, with their popularity lift there."""
    countries = tables.countries(spark, data_dir)
    return products.top_by_country(tables.events(spark, data_dir), countries)


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by growth against the previous week."""
    return products.trending(_read_valid_views(spark, data_dir))


def product_view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by views, with cumulative shares."""
    return products.concentration(tables.events(spark, data_dir))


def option_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view share of each option value per product."""
    return products.option_shares(tables.events(spark, data_dir))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-viewed products by audience overlap."""
    return products.co_viewed(tables.events(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's views with a 30-minute inactivity timeout."""
    return visits.sessions(_read_valid_views(spark, data_dir))


def entry_referrer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bounces, session length and cart adds by entry referrer."""
    return visits.summarize_sessions_by_entry_host(_read_valid_views(spark, data_dir))


def view_cart_checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily conversion funnel from product page to cart to checkout."""
    return visits.compute_conversion_funnel(_read_valid_views(spark, data_dir))


def last_referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each checkout to the last external referrer in a one-week lookback window."""
    return visits.attribute_last_touch(_read_valid_views(spark, data_dir))


def rapid_fire_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect devices with ten or more views within a minute."""
    return visits.detect_burst_devices(_read_valid_views(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of page dwell time for each store."""
    return visits.compute_dwell_quantiles(_read_valid_views(spark, data_dir))


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and trailing-week active devices, new and returning."""
    return audience.count_active_devices(_read_valid_views(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for weekly device cohorts."""
    return audience.retention(_read_valid_views(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices that viewed each product."""
    return audience.estimate_product_reach(tables.events(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per store and day, then estimate daily and weekly reach from the sketches."""
    sketches = audience.build_daily_sketches(_read_valid_views(spark, data_dir))
    return audience.estimate_rolling_reach(
        tables.write_parquet(sketches, new_workspace_path(spark, "reach"))
    )


def visitor_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each device to a visitor identity using shared email addresses."""
    return audience.resolve_visitor_identities(tables.events(spark, data_dir))


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares of product-to-product transitions."""
    return navigation.compute_transition_shares(_read_valid_views(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the transition graph."""
    return navigation.compute_product_page_rank(_read_valid_views(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that visitors browse together."""
    return navigation.detect_product_communities(_read_valid_views(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum observed click depth from any landing page."""
    return navigation.compute_click_depth(tables.events(spark, data_dir))


def _read_valid_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_views(tables.events(spark, data_dir))
