"""Web traffic reports: visitor location, traffic sources, navigation, search and scraper detection."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import compute_once, extend, project, aggregate_by, union
from tillhouse.functions.numbers import floor_div, integer
from tillhouse.functions.text import literal, lower_ascii
from tillhouse.functions.times import HOUR, MINUTE, truncate_to_hour, truncate_to_week
from tillhouse.functions.urls import extract_query_parameter, extract_url_host
from tillhouse.operators.keyed import join_skewed, top_n_per_key
from tillhouse.operators.ordered import with_lag_lead
from tillhouse.plans.lookups import with_client_location
from tillhouse.plans.sessions import (
    BURST_BUCKET,
    TIME_BUCKET,
    build_session_fragments,
    with_session,
)
from tillhouse.plans.shop_data import ShopData
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.access_log import SHOP_HOST


def traffic_hourly_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, visitors, IP addresses, bytes and errors by hour and client province.

    Hits are pre-aggregated per client before the IP geolocation lookup, so a crawler contributes only one row
    per hour to the join.
    """
    shop = ShopData(spark, data_dir)
    client_stats = aggregate_by(
        shop.hits(),
        f"{truncate_to_hour('second')} AS hour_start",
        "address",
        "visitor",
        hits="count(*)",
        body_bytes=f"sum(CAST(coalesce({integer('bytes')}, 0) AS decimal(20)))",
        client_errors="count_if(status BETWEEN 400 AND 499)",
        server_errors="count_if(status BETWEEN 500 AND 599)",
    )
    return aggregate_by(
        with_client_location(client_stats, shop.places(), "address"),
        "hour_start",
        "client.province AS province",
        hits="sum(hits)",
        visitors="count(DISTINCT visitor)",
        addresses="count(DISTINCT address)",
        body_bytes="try_cast(sum(body_bytes) AS bigint)",
        client_errors="sum(client_errors)",
        server_errors="sum(server_errors)",
    )


def traffic_source_quality(
    spark: SparkSession, data_dir: str, shop_host: str = SHOP_HOST
) -> DataFrame:
    """Aggregate sessions, bounces and product views by the referring host and campaign of a session's first hit.

    The source is ``direct`` when there is no referer and ``internal`` when it is the shop itself. A bounce is a
    session that never requests a second distinct path.
    """
    fragments = build_session_fragments(
        ShopData(spark, data_dir).hits(),
        entry="min(struct(second, msg_id, referer, query))",
        low_path="min(path)",
        high_path="max(path)",
        goods_views="count(goodsId)",
    )
    sessions = aggregate_by(
        with_session(fragments),
        "visitor",
        "session",
        entry="min(entry)",
        bounced="min(low_path) <=> max(high_path)",
        goods_views="sum(goods_views)",
    )
    attributed_sessions = compute_once(
        sessions,
        host=f"lower({extract_url_host('entry.referer')})",
        tag=f"lower({extract_query_parameter('entry.query', 'campaign')})",
    )
    return aggregate_by(
        attributed_sessions,
        f"IF(host = {literal(shop_host)}, 'internal', coalesce(host, 'direct')) AS source",
        "coalesce(tag, '') AS campaign",
        sessions="count(*)",
        visitors="count(DISTINCT visitor)",
        bounces="count_if(bounced)",
        bounce_rate="count_if(bounced) / count(*)",
        avg_goods_views="avg(goods_views)",
    )


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between site sections within sessions, including ``entry`` and ``exit``.

    Transitions within a 30-minute bucket come from consecutive hits; the rest come from session fragment boundaries.
    """
    section = "IF(startswith(path, '/'), substring_index(path, '/', 2), NULL)"
    hits = materialize(
        project(
            ShopData(spark, data_dir).hits(),
            "visitor",
            "second",
            "msg_id",
            section=section,
        )
    )
    page_views = extend(hits.filter("section IS NOT NULL"), slot=TIME_BUCKET)
    lagged = with_lag_lead(
        page_views,
        ["visitor", "slot"],
        "second, msg_id",
        "struct(section)",
        BURST_BUCKET,
    )
    within_bucket = project(
        lagged.filter("previous IS NOT NULL"),
        from_section="previous.section",
        to_section="section",
    )

    page = "IF(section IS NULL, NULL, struct(second, msg_id, section))"
    fragments = with_session(
        build_session_fragments(
            hits, opening=f"min({page}).section", closing=f"max({page}).section"
        )
    )
    session_window = "OVER (PARTITION BY visitor, session ORDER BY started)"
    boundaries = extend(
        fragments.filter("opening IS NOT NULL"),
        origin=f"lag(closing, 1, 'entry') {session_window}",
        leaving=f"IF(lead(started) {session_window} IS NULL, 'exit', NULL)",
    )
    at_boundary = project(
        boundaries,
        "stack(2, origin, opening, closing, leaving) AS (from_section, to_section)",
    )

    transitions = union(within_bucket, at_boundary.filter("to_section IS NOT NULL"))
    counts = materialize(
        aggregate_by(transitions, "from_section", "to_section", moves="count(*)")
    )
    with_totals = join_skewed(
        counts,
        aggregate_by(counts, "from_section", all_moves="sum(moves)"),
        ["from_section"],
    )
    return project(with_totals, *counts.columns, share="moves / all_moves")


def top_search_terms(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` search terms per week by distinct visitors.

    Terms come from the search page's ``kw`` parameter, with ASCII letters lowercased and spaces trimmed and collapsed.
    """
    searches = (
        ShopData(spark, data_dir).hits(like="% /search?%").filter("path = '/search'")
    )
    term = f"trim(regexp_replace({lower_ascii(extract_query_parameter('query', 'kw'))}, ' +', ' '))"
    term_counts = aggregate_by(
        compute_once(searches, term=term).filter("term != ''"),
        f"{truncate_to_week('second')} AS week_start",
        "term",
        visitors="count(DISTINCT visitor)",
        searches="count(*)",
    )
    ranked = top_n_per_key(
        term_counts,
        ["week_start"],
        "visitors DESC, searches DESC, term",
        top_n,
        "term_rank",
    )
    return ranked.select("week_start", "term_rank", "term", "visitors", "searches")


def scraper_bursts(spark: SparkSession, data_dir: str, min_hits: int = 30) -> DataFrame:
    """Find IP addresses that sent at least ``min_hits`` requests in any 60-second sliding window.

    These are candidates for rate limiting. The sliding window detects bursts that span a minute boundary.
    Crawlers with a low request rate are not flagged.
    """
    requests = materialize(
        project(ShopData(spark, data_dir).hits(), "second", "path", ip="address")
    )
    # The window is partitioned by IP and hour, so replicate the preceding minute into each partition as lookback.
    event_hour = floor_div("second", HOUR)
    overlap_hour = floor_div(f"second + {MINUTE - 1}", HOUR)
    hits_per_second = aggregate_by(requests, "ip", "second", hits="count(*)")
    hits_per_second = extend(
        hits_per_second, hour=f"explode(sequence({event_hour}, {overlap_hour}))"
    )
    rolling_hits = f"sum(hits) OVER (PARTITION BY ip, hour ORDER BY second RANGE {MINUTE - 1} PRECEDING)"
    bursts = aggregate_by(
        extend(hits_per_second, load=rolling_hits).filter(
            f"hour = {event_hour} AND load >= {min_hits}"
        ),
        "ip",
        peak_hits="max(load)",
        peak_at="timestamp_seconds(max_by(second, struct(load, -second)))",
        first_burst_at="timestamp_seconds(min(second))",
    )
    flagged_ip_requests = join_skewed(requests, bursts, ["ip"])
    return aggregate_by(
        flagged_ip_requests,
        *bursts.columns,
        hits="count(*)",
        paths="count(DISTINCT path)",
    )
