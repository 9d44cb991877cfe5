"""Bot traffic detection and review fraud ring detection.

No labels are available, so both scores combine signals using fixed weights. Every signal is
returned alongside the score so that whoever acts on it can see the evidence.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import compute_once, extend, project, aggregate_by, union
from tillhouse.functions.numbers import floor_div
from tillhouse.functions.text import literal
from tillhouse.functions.times import HOUR, MINUTE
from tillhouse.operators.graphs import linked_groups
from tillhouse.operators.keyed import join_skewed
from tillhouse.plans.lookups import with_client_location
from tillhouse.plans.shop_data import ShopData
from tillhouse.reports.customers import device_groups
from tillhouse.reports.reviews import with_purchase_verification
from tillhouse.sinks.scratch import materialize, materialize_measured

# User-agent substrings that identify crawlers and HTTP libraries.
_BOT_AGENT_PATTERN = r"(?i)bot\b|crawl|spider|scrape|curl/|wget/|python-|headless"

# Log-odds of being a bot: the prior, and each signal's contribution at its maximum value.
_BOT_PRIOR = -3.0
_BOT_SIGNAL_WEIGHTS = {
    "robot_agent_share": 6.0,
    "least(greatest(peak_per_minute - 8, 0) / 16, 1)": 5.0,
    "least(greatest(busiest_day_hours - 8, 0) / 8, 1)": 3.0,
    "no_referer_share * hits / (hits + 10)": 2.5,
    "error_share * hits / (hits + 10)": 2.0,
    "unlocated_share": 0.5,
    "int(signed_in)": -1.0,
    "least(20 * cart_adds / hits, 1)": -2.0,
}

# Probability that each type of link between two accounts indicates collusion rather than chance.
_LINK_WEIGHTS = {"device": 0.5, "purchase": 0.6, "timing": 0.3, "wording": 0.5}
_PUNCTUATION = r"[^\p{L}\p{N}]+"
# Accounts can match by chance, e.g. on a best seller, a stock phrase or a public device. These set the minimum
# expected number of additional accounts per signal and the p-value below which a match is significant.
_MIN_EXPECTED_COUNT = 0.01
_MAX_P_VALUE = 0.05


def bot_traffic_score(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return a bot score from 0 to 1 for each visitor, along with the underlying signals.

    Signals include bot user agents, bursts, all-day activity, missing referers, 4xx errors and no cart adds.
    """
    shop = ShopData(spark, data_dir)
    hit_conditions = {
        "robot_agent": f"agent RLIKE {literal(_BOT_AGENT_PATTERN)}",
        "no_referer": "referer IN ('', '-')",
        "error": "status BETWEEN 400 AND 499",
        "unlocated": "client.province = ''",
    }
    minute_stats = aggregate_by(
        with_client_location(shop.hits(), shop.places(), "address"),
        "visitor",
        f"{floor_div('second', MINUTE)} AS minute",
        signed_in="any(userId IS NOT NULL)",
        hits="count(*)",
        **{
            name: f"count_if({condition})" for name, condition in hit_conditions.items()
        },
    )
    daily_aggs = {
        "signed_in": "any(signed_in)",
        **{name: f"sum({name})" for name in ("hits", *hit_conditions)},
    }
    active_hours = "bit_count(bit_or(shiftleft(1, int(pmod(minute div 60, 24)))))"
    daily_stats = aggregate_by(
        minute_stats,
        "visitor",
        "minute div 1440 AS day",
        **daily_aggs,
        peak="max(hits)",
        hours=active_hours,
    )
    cart_adds = project(
        shop.cart_adds(),
        visitor="IF(userId != '', concat('u', userId), ip)",
        cart_add="1",
    )
    visitors = aggregate_by(
        union(daily_stats, cart_adds),
        "visitor",
        signed_in="any(signed_in)",
        hits="sum(hits)",
        cart_adds="count(cart_add)",
        peak_per_minute="max(peak)",
        busiest_day_hours="max(hours)",
        **{f"{name}_share": f"sum({name}) / sum(hits)" for name in hit_conditions},
    ).filter("hits > 0")
    log_odds = " + ".join(
        f"{weight}D * {signal}" for signal, weight in _BOT_SIGNAL_WEIGHTS.items()
    )
    scored = extend(visitors, score=f"1 / (1 + exp(-({_BOT_PRIOR}D + {log_odds})))")
    return extend(scored, is_bot=f"score >= {threshold}")


def review_fraud_rings(
    spark: SparkSession, data_dir: str, min_accounts: int = 2
) -> DataFrame:
    """Return one row per account in a review fraud ring, with the ring's evidence and score.

    Two accounts are linked if they rate the same product in the same direction and share a device group,
    cited purchase, review text or posting hour (unverified reviews only), and the match is unlikely to be
    chance. A ring is a connected component of these links. Its score increases with its evidence types,
    its size and its share of unverified reviews.
    """
    signals = materialize(
        _drop_timing_only_accounts(
            materialize(
                _filter_significant_signals(_extract_signals(ShopData(spark, data_dir)))
            )
        )
    )
    components = linked_groups(project(signals, "mark", node="userId"))
    members = extend(
        join_skewed(signals, components.toDF("userId", "root"), ["userId"], "left"),
        ring_id="nvl(root, userId)",
    )
    rings = aggregate_by(
        members,
        "ring_id",
        ring_accounts="count(DISTINCT userId)",
        ring_goods="count(DISTINCT goodsId)",
        intent="IF(min(intent) = max(intent), min(intent), 'mixed')",
        evidence="array_join(sort_array(collect_set(mark.kind)), ',')",
        unbacked_share="avg(int(unbacked))",
    ).filter(f"ring_accounts >= {min_accounts}")
    coincidence_prob = " * ".join(
        f"IF(contains(evidence, '{kind}'), {1 - weight}D, 1)"
        for kind, weight in _LINK_WEIGHTS.items()
    )
    scored = extend(
        rings,
        score=f"(1 - pow({coincidence_prob}, log2(ring_accounts))) * (1 + unbacked_share) / 2",
    )
    return join_skewed(
        members.select("ring_id", "userId").distinct(), scored, ["ring_id"]
    )


def _extract_signals(shop: ShopData) -> DataFrame:
    """Return one row per account and signal key (``mark``): product, rating direction, signal type and value."""
    polar_reviews = shop.reviews().filter(
        "starScore IN (1, 2, 4, 5) AND userId != '' AND goodsId != ''"
    )
    normalized = compute_once(
        polar_reviews,
        words=f"lower(regexp_replace(comments, {literal(_PUNCTUATION)}, ''))",
    )
    normalized = extend(normalized, wording="md5(nullif(words, ''))")
    reviews = join_skewed(
        with_purchase_verification(normalized, shop),
        device_groups(shop.cart_adds()),
        ["userId"],
        "left",
    )
    unpivot_expr = f"""stack(4, 'device', group_id,
                          'purchase', string(IF(orderId IS NULL, NULL, ogId)),
                          'wording', wording,
                          'timing', IF(doubt IS NULL, NULL, string(timestamp div {HOUR * 1000}))) AS (kind, trace)"""
    return aggregate_by(
        project(
            reviews, "*", unpivot_expr, intent="IF(starScore > 3, 'inflate', 'attack')"
        ),
        "userId",
        "goodsId",
        "intent",
        "struct(goodsId, intent, kind, trace) AS mark",
        unbacked="any(doubt IS NOT NULL)",
        # Probability that an unrelated account writes the same text, assuming one bit of entropy per byte.
        obviousness="max(IF(kind = 'wording', pow(0.5, octet_length(words)), 0))",
    )


def _filter_significant_signals(signals: DataFrame) -> DataFrame:
    """Keep signals whose key (``mark``) is shared by more accounts than expected by chance.

    The expected number of accounts beyond the first is estimated from the product's other signals of the
    same type, or from the signal value's frequency among all other accounts. The excess is tested against a
    geometric distribution, which allows for peak hours and common phrases. Surprisal is summed over signals
    shared by exactly the same accounts, and the resulting p-value is corrected for multiple comparisons.
    """
    signals, metrics = materialize_measured(
        signals, accounts="greatest(count(DISTINCT userId), 1)"
    )
    non_null_signals = extend(
        signals.filter("mark.trace IS NOT NULL"), kind="mark.kind", trace="mark.trace"
    )
    group_fingerprint = "struct(goodsId, intent, count(*) AS size, bit_xor(xxhash64(userId)) AS members)"
    keys = ("goodsId", "intent", "kind", "trace", "mark")
    signal_stats = materialize(
        aggregate_by(
            non_null_signals,
            *keys,
            accounts="count(*)",
            party=group_fingerprint,
            obviousness="max(obviousness)",
        )
    )
    shared_signals = signal_stats.filter("accounts > 1")
    for baseline in (
        aggregate_by(signals, "goodsId", raters="count(DISTINCT userId)"),
        aggregate_by(
            signal_stats,
            "goodsId",
            "kind",
            peers="count(*)",
            all_extra="sum(accounts - 1)",
        ),
        aggregate_by(
            non_null_signals, "kind", "trace", everywhere="count(DISTINCT userId)"
        ),
    ):
        shared_signals = join_skewed(
            shared_signals,
            baseline,
            [name for name in keys if name in baseline.columns],
        )
    product_expected = "(all_extra - accounts + 1) / greatest(peers - 1, 1)"
    global_expected = f"(raters - 1) * greatest((everywhere - accounts) / {metrics['accounts']}, obviousness)"
    expected = (
        f"greatest({_MIN_EXPECTED_COUNT}D, {product_expected}, {global_expected})"
    )
    surprisal = f"sum((accounts - 1) * log1p(1 / {expected})) OVER (PARTITION BY party)"
    p_values = extend(
        shared_signals,
        chance=f"max(peers) OVER (PARTITION BY party) * exp(-{surprisal})",
    )
    return join_skewed(
        signals,
        p_values.filter(f"kind = 'purchase' OR chance < {_MAX_P_VALUE}").select("mark"),
        ["mark"],
    )


def _drop_timing_only_accounts(signals: DataFrame) -> DataFrame:
    """Drop accounts matched only by posting hour when most accounts in that hour are linked by other evidence."""
    account_flags = aggregate_by(
        signals, "userId", "goodsId", linked="any(mark.kind != 'timing')"
    )
    signals = join_skewed(signals, account_flags, ["userId", "goodsId"])
    signal_flags = aggregate_by(signals, "mark", explained="avg(int(linked)) > 0.5")
    return join_skewed(signals, signal_flags, ["mark"]).filter(
        "linked OR NOT explained"
    )
