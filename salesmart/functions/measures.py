"""The business measures as aggregate Columns, usable under any ``groupBy``.

Each name is the measure's business name. Sums are exact decimals, counts of orders and
customers are exact distinct counts recomputed at the grain they are grouped by, and the
ratios follow :func:`salesmart.functions.money.div` (0 for an empty or zero denominator).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from salesmart.functions.money import div, money_sum, pct


def total_gross_sales() -> Column:
    return money_sum("gross_sales")


def total_net_sales() -> Column:
    return money_sum("net_sales")


def total_units_sold() -> Column:
    return F.sum("quantity").cast("long")


def total_orders() -> Column:
    """Distinct orders; not additive across groups, so always recounted."""
    return F.count_distinct("order_id")


def total_discounts() -> Column:
    return money_sum("discount_amt")


def total_cogs() -> Column:
    return money_sum("cogs")


def gross_profit() -> Column:
    return money_sum("profit")


def profit_margin_pct() -> Column:
    return pct(F.sum("profit"), F.sum("net_sales"))


def discount_rate_pct() -> Column:
    """Weighted by value: total discounts over total gross."""
    return pct(F.sum("discount_amt"), F.sum("gross_sales"))


def avg_order_value() -> Column:
    """Net sales per distinct order."""
    return div(F.sum("net_sales"), F.count_distinct("order_id"))


def avg_units_per_order() -> Column:
    return div(F.sum("quantity"), F.count_distinct("order_id"))


def unique_customers(col: str = "customer_id") -> Column:
    return F.count_distinct(col)


def revenue_per_customer(col: str = "customer_id") -> Column:
    return div(F.sum("net_sales"), F.count_distinct(col))


BASE_MEASURES = {
    "total_gross_sales": total_gross_sales,
    "total_net_sales": total_net_sales,
    "total_units_sold": total_units_sold,
    "total_orders": total_orders,
    "total_discounts": total_discounts,
    "total_cogs": total_cogs,
    "gross_profit": gross_profit,
    "profit_margin_pct": profit_margin_pct,
    "discount_rate_pct": discount_rate_pct,
    "avg_order_value": avg_order_value,
    "avg_units_per_order": avg_units_per_order,
    "unique_customers": unique_customers,
    "revenue_per_customer": revenue_per_customer,
}
