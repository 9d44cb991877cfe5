"""Data quality reports for the input feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import compute_once, extend, project, shape, aggregate_by, union
from tillhouse.functions.numbers import DECIMAL_PATTERN, integer
from tillhouse.functions.text import regex_full_match
from tillhouse.functions.times import MINUTE, epoch_to_date
from tillhouse.operators.keyed import join_skewed
from tillhouse.operators.ordered import with_lag_lead, with_running_aggregates
from tillhouse.plans.shop_data import ShopData
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.changes import record_predicate, keyed_changes, with_validity


def change_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, redelivered and invalid records per day, table and event type.

    Names are not normalized, so a misspelt table or event type gets its own row. Only known source tables
    are validated; for other tables the invalid count (``unsound``) is null.
    """
    group_cols = ("commit_day", "src_table", "event_type")
    validated = with_validity(ShopData(spark, data_dir).log(), SOURCE_TABLES)
    log = extend(validated, commit_day=epoch_to_date("unix_seconds(commit_time)"))
    return aggregate_by(
        aggregate_by(log, *group_cols, "seq", "sound", copies="count(*)"),
        *group_cols,
        records="sum(copies)",
        redelivered="sum(copies - 1)",
        unsound=f"IF({record_predicate(SOURCE_TABLES)}, count_if(NOT sound), NULL)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )


def change_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signs of lost or duplicated changes: inserts of existing rows, and updates or deletes of missing rows.

    An anomalous change is still applied, so only the first of several updates without an insert is reported.
    Redeliveries are deduplicated and not reported.
    """
    shop = ShopData(spark, data_dir)
    keys = ["src_table", "row_key"]
    changes = (
        keyed_changes(shop.log(), SOURCE_TABLES)
        .select(*keys, "seq", "event_type")
        .distinct()
    )
    snapshots = project(
        shop.snapshots(),
        "seq",
        src_table="dim_name",
        row_key="dim_key",
        event_type="'insert'",
    )
    lagged = with_lag_lead(
        union(changes, snapshots),
        keys,
        "seq",
        "struct(seq, event_type)",
        shop.log_stretch(),
    )
    anomalies = lagged.filter(
        "(event_type = 'insert') = coalesce(previous.event_type != 'delete', false)"
    )
    anomaly_expr = (
        "concat(event_type, IF(event_type = 'insert', '_existing', '_missing'))"
    )
    return project(
        anomalies,
        "seq",
        *keys,
        anomaly=anomaly_expr,
        previous_seq="nullif(previous.seq, 0)",
    )


def change_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in inserts and updates to detect added columns, dropped columns and type changes.

    For each table and field, counts the records with and without the field, classifies the values into five
    types, and reports the first and last log position at which the field appears.
    """
    log = ShopData(spark, data_dir).log().filter("event_type IN ('insert', 'update')")
    records = log.select("seq", "src_table", "cols").dropDuplicates(["seq"])
    # Append a null sentinel entry to each record to count the table's records in the same pass.
    entries_expr = "inline(array_append(coalesce(map_entries(cols), array()), NULL)) AS (field, text)"
    type_expr = f"""CASE WHEN text IS NULL THEN 0 WHEN text = '' THEN 1 WHEN {integer("text")} IS NOT NULL THEN 2
                    WHEN contains(text, '.') AND {regex_full_match("text", DECIMAL_PATTERN)} THEN 3 ELSE 4 END"""
    value_types = ("nulls", "empties", "integers", "decimals", "others")
    profile = aggregate_by(
        compute_once(
            project(records, "seq", "src_table", entries_expr), kind=type_expr
        ),
        "src_table",
        "field",
        present="count(*)",
        **{
            name: f"count_if(kind = {type_code})"
            for type_code, name in enumerate(value_types)
        },
        first_seq="min(seq)",
        last_seq="max(seq)",
        max_length="max(length(text))",
    )
    profile = materialize(profile)
    record_counts = project(
        profile.filter("field IS NULL"), "src_table", records="present"
    )
    field_stats = join_skewed(
        profile.filter("field IS NOT NULL"), record_counts, ["src_table"]
    )
    return shape(
        field_stats,
        [*profile.columns[:3], "absent", *profile.columns[3:]],
        absent="records - present",
    )


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late and out-of-order events per topic and arrival date.

    Use this to choose a consumer's watermark delay. An event is out of order if another event with a later
    event time arrived strictly before it.
    """
    shop = ShopData(spark, data_dir)
    events = union(
        project(
            shop.hits(), "received_at", topic="'access_log'", millis="second * 1000"
        ),
        project(
            shop.cart_adds(), "received_at", topic="'cart_events'", millis="addTime"
        ),
        project(
            shop.reviews(), "received_at", topic="'comment_events'", millis="timestamp"
        ),
    )
    event_counts = aggregate_by(
        events, "topic", "received_at", "millis", events="count(*)"
    )
    # Ties in arrival time are sorted by event time, so they are never out of order relative to each other.
    bucket_expr = f"unix_seconds(received_at) div {5 * MINUTE}"
    running_max = with_running_aggregates(
        event_counts,
        ["topic"],
        "received_at, millis",
        bucket_expr,
        newest=("max", "millis"),
    )
    return aggregate_by(
        extend(running_max, delay="unix_millis(received_at) - millis"),
        "topic",
        f"{epoch_to_date('unix_seconds(received_at)')} AS received_day",
        events="sum(events)",
        over_minute="sum(IF(delay > 60000, events, 0))",
        over_hour="sum(IF(delay > 3600000, events, 0))",
        max_delay_ms="max(delay)",
        out_of_order="sum(IF(millis < newest, events, 0))",
    )
