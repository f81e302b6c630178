"""DuckDB SQL equivalents of ``tillbook.plans.reports``."""

from tillbook.plans.inputs_sql import (
    WEEKLY_TOTALS,
    build_factor_lifts_query,
    forecasts,
    build_holiday_lifts_query,
    round_half_up,
)


def build_store_lift_query(lifts_query: str) -> str:
    """Build a query for each store's rounded lift, sorted by store."""
    return f"SELECT store, {round_half_up('lift', 6)} AS percent_change FROM {lifts_query} ORDER BY store"


SPREAD = f"""{round_half_up("max(lift)", 6)} AS max_change, {round_half_up("min(lift)", 6)} AS min_change,
       {round_half_up("avg(lift)", 6)} AS average_change"""

STORE_AVG_SALES = f"""
SELECT store, {round_half_up("avg(total)")} AS avg_sales FROM {WEEKLY_TOTALS}
GROUP BY store ORDER BY store NULLS FIRST"""


def build_best_worst_query(report: str, metric: str) -> str:
    """Build a query cross joining the highest and lowest stores by ``metric``, including ties."""
    return f"""
WITH report AS ({report})
SELECT best.store AS max_store, best.{metric} AS max_performance,
       worst.store AS min_store, worst.{metric} AS min_performance
FROM report best JOIN report worst
  ON best.{metric} = (SELECT max({metric}) FROM report)
 AND worst.{metric} = (SELECT min({metric}) FROM report)"""


BEST_WORST_STORE = build_best_worst_query(STORE_AVG_SALES, "avg_sales")

FUEL_LIFT_BY_STORE = build_store_lift_query(build_factor_lifts_query("fuel_price"))
FUEL_LIFT_SUMMARY = f"SELECT {SPREAD} FROM {build_factor_lifts_query('fuel_price')}"
TEMPERATURE_LIFT_BY_STORE = build_store_lift_query(
    build_factor_lifts_query("temperature")
)
TEMPERATURE_LIFT_SUMMARY = (
    f"SELECT {SPREAD} FROM {build_factor_lifts_query('temperature')}"
)
UNEMPLOYMENT_LIFT_BY_STORE = build_store_lift_query(
    build_factor_lifts_query("unemployment")
)
UNEMPLOYMENT_LIFT_SUMMARY = (
    f"SELECT {SPREAD} FROM {build_factor_lifts_query('unemployment')}"
)
HOLIDAY_LIFT_BY_STORE = build_store_lift_query(build_holiday_lifts_query())
HOLIDAY_LIFT_SUMMARY = f"SELECT {SPREAD} FROM {build_holiday_lifts_query()}"

NEXT_WEEK_FORECAST = forecasts()

STORE_SCORECARD = f"""
SELECT store, avg_sales, f.percent_change AS fuel_change, t.percent_change AS temperature_change,
       u.percent_change AS unemployment_change, h.percent_change AS holiday_change, next_week_sales
FROM ({STORE_AVG_SALES})
LEFT JOIN ({FUEL_LIFT_BY_STORE}) f USING (store)
LEFT JOIN ({TEMPERATURE_LIFT_BY_STORE}) t USING (store)
LEFT JOIN ({UNEMPLOYMENT_LIFT_BY_STORE}) u USING (store)
LEFT JOIN ({HOLIDAY_LIFT_BY_STORE}) h USING (store)
LEFT JOIN ({NEXT_WEEK_FORECAST}) USING (store)
WHERE store IS NOT NULL"""
