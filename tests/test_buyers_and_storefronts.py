"""The repeat-buyer scores and the storefront scorecard, against plain recounts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from marketlake.plans import insights, reports, sales


def lines_of(spark, root):
    return sales.all_lines(spark, root, ("Shopee", "TikTok"), columns=[*sales.ORDER_COLUMNS, "Buyer", "Order_Amount"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorecard_sums_the_three_reports(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    days = defaultdict(list)
    for r in reports.shopee_daily_metrics_job(spark, root).collect():
        days[r.Shop_ID, "Shopee", r.Date].append((r.Visitors, r.Num_of_buyers, r.Orders, r.Sales))
    for r in reports.lazada_daily_metrics_job(spark, root).collect():
        days[r.Shop_ID, r.Storefront, r.Date].append((r.Visitors, r.Buyers, r.Orders, r.Revenue))
    for r in reports.tiktok_daily_metrics_job(spark, root).collect():
        days[r.Shop_ID, "TikTok", r.Date].append((r.Visitors, r.Buyers, r.Orders, r.GMV))

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    expected = {k: [total(v) for v in zip(*rows, strict=True)] for k, rows in days.items() if k[2]}
    shop_day = defaultdict(float)
    for (shop, _, day), row in expected.items():
        shop_day[shop, day] += row[3] or 0
    found = insights.marketplace_scorecard_job(spark, root).collect()
    assert {(r.Shop_ID, r.Channel, r.Date) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        visitors, buyers, orders, sold = expected[r.Shop_ID, r.Channel, r.Date]
        ratios = [None if not part[1] or part[0] is None else part[0] / part[1] for part in
                  ((orders, visitors), (sold, orders), (sold, shop_day[r.Shop_ID, r.Date]))]
        assert [r.Visitors, r.Buyers, r.Orders] == [visitors, buyers, orders]
        assert [r.Sales, r.Conversion_Rate, r.Sales_Per_Order, r.Sales_Share] == [x if x is None else pytest.approx(x) for x in (sold, *ratios)]
