"""Tests for monetary amounts of arbitrary magnitude and precision."""

import random
from decimal import Decimal, localcontext

import pytest

from tests.shop import Shop
from tests.support import evaluate_expression, run_in_parallel, rows
from tillhouse import catalog
from tillhouse.frames import compute_once, aggregate_by
from tillhouse.functions.money import money, double_to_money, apply_sign, total
from tillhouse.functions.numbers import format_double

HUGE_AMOUNT = "1" + "0" * 33


def test_sums_equal_exact_result_rounded_to_nearest_double(spark):
    rng = random.Random(1)

    def generate_digits(max_length):
        return "".join(rng.choices("0123456789", k=rng.randint(1, max_length)))

    lines = [
        (
            group,
            f"{rng.choice(['', '+', '-'])}{generate_digits(12)}.{generate_digits(18)}",
            rng.randint(-(10**9), 10**9),
            sign,
        )
        for group in range(50)
        for sign in (1, 1, -1)
    ]
    lines += [(50, "0.999999999999999999", 2**63 - 1, 1)] * 20 + [
        (51, HUGE_AMOUNT * 12, 0, 1),
        (52, "-0.5", 1, -1),
    ]
    amounts_df = spark.createDataFrame(
        lines, "grouped int, price string, units bigint, sign int"
    )
    amounts_df = compute_once(amounts_df, amount=money("price", "units"))
    with localcontext(prec=100):
        exact_sums = [
            sum(
                Decimal(price) * units * sign
                for group, price, units, sign in lines
                if group == n
            )
            for n in range(53)
        ]
    sums_df = aggregate_by(
        amounts_df, "grouped", sum=total(apply_sign("amount", "sign"))
    )
    assert rows(sums_df) == list(enumerate(map(float, exact_sums)))


def test_extreme_amounts_do_not_underflow_or_overflow(spark):
    prices = ["0." + "0" * 29 + "4", "-" + HUGE_AMOUNT * 2, "0.1"]
    amounts_df = spark.createDataFrame([(price,) for price in prices], "price string")
    amounts_df = compute_once(
        amounts_df,
        text=money("price", "3"),
        double=double_to_money("double(price)", "3"),
    )
    for price, *sums in rows(
        aggregate_by(amounts_df, "price", text=total("text"), double=total("double"))
    ):
        assert sums == pytest.approx([float(Decimal(price) * 3)] * 2, rel=1e-15, abs=0)


def test_format_double_uses_shortest_representation(spark):
    texts = ["2.0E23", "1.25E7", "5.0E-4", "12.5", "0.0", "-1.2345678901234567E30"]
    assert evaluate_expression(spark, format_double("double(text)"), texts) == texts


def test_reports_preserve_precision(spark, tmp_path):
    shop = Shop.with_catalogue()
    shop.tables["src_goods"].append((8, "Pan", 6, 3, 1))
    shop.order(
        "insert", 1, userId=1, isPay=1, goodsMoney="0.40", realTotalMoney="1.2345678"
    )
    shop.line("insert", 1, goodsNum=1_000_000, goodsPrice="0.0000004")
    shop.order(
        "insert",
        2,
        userId=2,
        isPay=1,
        orderStatus=2,
        commissionFee=4,
        realTotalMoney="1.2345679",
        orderSrc=1,
    )
    shop.line("insert", 2, orderId=2, goodsPrice="0.0000001")
    shop.line("insert", 3, orderId=2, goodsId=8, goodsPrice="0.0000003")
    shop.line("insert", 4, orderId=3, goodsId=9, goodsPrice=HUGE_AMOUNT)
    shop.goods("update", 7, shopPrice="20.0000001")
    input_dir = shop.write(tmp_path)
    expected = {
        "order_line_reconciliation": (["orderId", "line_money"], [(3, 1e33)]),
        "stream_goods_net_sales": (
            ["goodsId", "amount"],
            [(7, 0.4000001), (8, 3e-7), (9, 1e33)],
        ),
        "price_change_effect": (["old_price", "new_price"], [(20.0, 20.0000001)]),
        "approx_order_value_quantiles": (["p50"], [(1.2345678,), (1.2345679,)]),
        "customer_rfm": (["monetary", "m_score"], [(1.2345678, 1), (1.2345679, 3)]),
        "shop_commission_settlement": (
            ["shopId", "amount", "round(commission, 9)"],
            [(0, 3e-7, 3.0), (5, 1e-7, 1.0)],
        ),
    }
    futures = run_in_parallel(
        lambda name: catalog.queries()[name](spark, input_dir), expected
    )
    for name, (columns, expected_rows) in expected.items():
        assert rows(futures[name].result().selectExpr(*columns)) == expected_rows, name
