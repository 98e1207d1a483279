"""DuckDB SQL equivalents of the queries in :mod:`foliomill.plans.prices`."""

from foliomill.plans.shared_sql import MEMBERS, month_start_sql


def _build_bars_sql(positive_columns: list[str], tiebreaker_columns: list[str]) -> str:
    valid_predicate = " AND ".join(
        f"isfinite({column}) AND {column} > 0" for column in positive_columns
    )
    order_by = ", ".join(
        f"{column} DESC" for column in ["data_processamento", *tiebreaker_columns]
    )
    return f"""
    SELECT * FROM (SELECT *, if(isfinite(voltot) AND voltot > 0, voltot, 0) AS volume FROM raw_quotes)
    WHERE cod IS NOT NULL AND {valid_predicate}
    QUALIFY row_number() OVER (PARTITION BY cod, data_particao ORDER BY {order_by}) = 1"""


_PRICE_COLUMNS = ["prcfchmt", "prcabert", "prcmax", "prcmin"]
_HISTORY_WINDOW = "history AS (PARTITION BY cod ORDER BY data_particao)"
_MONTH = f"{month_start_sql('data_particao')} AS month_start"
_CLOSES = f"SELECT cod, data_particao, prcfchmt AS close_price FROM ({_build_bars_sql(['prcfchmt'], ['prcfchmt'])})"
_TRADED_BARS = _build_bars_sql(["prcfchmt", "voltot"], ["prcfchmt", "voltot"])

_OVERNIGHT_GROWTH = f"""
    WITH closes AS ({_CLOSES}),
         calendar AS (SELECT data_particao, lead(data_particao) OVER (ORDER BY data_particao) AS next_day
                      FROM (SELECT DISTINCT data_particao FROM raw_quotes))
    SELECT today.cod, today.data_particao, tomorrow.close_price / today.close_price AS ratio
    FROM closes today JOIN calendar USING (data_particao)
         JOIN closes tomorrow ON tomorrow.cod = today.cod AND tomorrow.data_particao = next_day"""

_PRICED_MEMBERS = f"""
    SELECT * FROM ({MEMBERS}) JOIN ({_OVERNIGHT_GROWTH}) USING (cod, data_particao) WHERE weight > 0"""

DAILY_RETURNS = f"""
    SELECT *, lag(data_particao) OVER history AS previous_date,
           close_price / lag(close_price) OVER history - 1 AS daily_return
    FROM ({_CLOSES}) WINDOW {_HISTORY_WINDOW}"""

MONTHLY_BARS = f"""
    SELECT cod, {_MONTH}, arg_min(prcabert, data_particao) AS open_price, max(prcmax) AS high_price,
           min(prcmin) AS low_price, arg_max(prcfchmt, data_particao) AS close_price, count(*) AS trading_days,
           sum(volume) AS total_volume, sum(prcfchmt * volume) / nullif(sum(volume), 0) AS weighted_price
    FROM ({_build_bars_sql(_PRICE_COLUMNS, [*_PRICE_COLUMNS, "volume"])}) GROUP BY ALL"""

TRAILING_VOLATILITY = f"""
    SELECT cod, data_particao, stddev_samp(log_return) OVER (history ROWS 19 PRECEDING) * sqrt(252) AS volatility,
           avg(close_price) OVER (history ROWS 19 PRECEDING) AS mean_close
    FROM (SELECT *, ln(daily_return + 1) AS log_return FROM ({DAILY_RETURNS}))
    WINDOW {_HISTORY_WINDOW} QUALIFY row_number() OVER history > 20"""

WORST_DRAWDOWNS = f"""
    WITH days AS (SELECT *, max(close_price) OVER history AS peak,
                         1 - close_price / max(close_price) OVER history AS drawdown
                  FROM ({_CLOSES}) WINDOW {_HISTORY_WINDOW}),
         worst AS (SELECT cod, max(drawdown) AS max_drawdown FROM days GROUP BY cod),
         troughs AS (SELECT cod, min(data_particao) AS trough_date, arg_min(peak, data_particao) AS top
                     FROM days JOIN worst USING (cod)
                     WHERE max_drawdown > 0 AND max_drawdown - drawdown <= 1e-12 GROUP BY cod)
    SELECT cod, max_drawdown, min(data_particao) FILTER (close_price = top) AS peak_date, trough_date,
           min(data_particao) FILTER (data_particao > trough_date AND close_price >= top) AS recovery_date
    FROM days JOIN worst USING (cod) LEFT JOIN troughs USING (cod) GROUP BY ALL"""

MONTHLY_LIQUIDITY = f"""
    SELECT *, row_number() OVER ranking AS liquidity_rank,
           sum(traded_value) OVER ranking / nullif(sum(traded_value) OVER (PARTITION BY month_start), 0)
               AS cumulative_share
    FROM (SELECT {_MONTH}, cod, count(*) AS trading_days,
                 CAST(round(sum(CAST(prcfchmt AS DECIMAL(20, 8)) * CAST(voltot AS DECIMAL(18, 4)))) AS DOUBLE)
                     AS traded_value
          FROM ({_TRADED_BARS}) GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY month_start ORDER BY traded_value DESC, cod)"""

MARKET_BETAS = f"""
    SELECT cod, count(*) AS return_count,
           CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
           CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
    FROM (SELECT cod, ln(ratio) AS own, avg(ln(ratio)) OVER (PARTITION BY data_particao) AS market
          FROM ({_OVERNIGHT_GROWTH}))
    GROUP BY cod HAVING count(*) >= 20"""

MARKET_VALUES = f"""
    WITH valued AS (SELECT m.index_code, m.data_particao, m.cod, quantity, close_price,
                           c.data_particao AS close_date, quantity * close_price AS market_value
                    FROM ({MEMBERS}) m
                    ASOF LEFT JOIN ({_CLOSES}) c ON m.cod = c.cod AND m.data_particao >= c.data_particao)
    SELECT *, CASE WHEN sum(market_value) OVER portfolio > 0
                   THEN 100 * market_value / sum(market_value) OVER portfolio END AS implied_weight
    FROM valued WINDOW portfolio AS (PARTITION BY index_code, data_particao)"""

CHAINED_LEVELS = f"""
    SELECT *, 1000 * product(growth) OVER (PARTITION BY index_code ORDER BY data_particao) AS index_level
    FROM (SELECT index_code, data_particao, count(cod) AS priced_members,
                 coalesce(sum(weight * ratio) / sum(weight), 1) AS growth
          FROM (SELECT DISTINCT index_code, data_particao FROM raw_portfolio)
               LEFT JOIN ({_PRICED_MEMBERS}) USING (index_code, data_particao)
          GROUP BY ALL)"""

SECTOR_CONTRIBUTIONS = f"""
    SELECT index_code, {_MONTH}, coalesce(segment, 'N/A') AS sector, count(*) AS member_days,
           sum(share * (ratio - 1)) AS contribution
    FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY index_code, data_particao) AS share
          FROM ({_PRICED_MEMBERS}))
    GROUP BY ALL"""

QUOTE_COVERAGE = f"""
    SELECT index_code, data_particao, count(*) FILTER (age = 0) AS fresh_members,
           count(*) FILTER (age > 0) AS stale_members, count(*) FILTER (age IS NULL) AS unpriced_members,
           coalesce(sum(weight) FILTER (age = 0), 0) AS fresh_weight,
           coalesce(sum(weight) FILTER (age > 0), 0) AS stale_weight,
           coalesce(sum(weight) FILTER (age IS NULL), 0) AS unpriced_weight,
           CAST(max(age) AS INT) AS oldest_close_days
    FROM (SELECT m.*, m.data_particao - c.data_particao AS age
          FROM ({MEMBERS}) m ASOF LEFT JOIN ({_CLOSES}) c ON m.cod = c.cod AND m.data_particao >= c.data_particao)
    GROUP BY ALL"""

_UNITS = r"regexp_replace(qtd_part, '(\d[eE])\+?(-?\d)|[^0-9,-]', '\1\2', 'g')"

FUND_VALUES = f"""
    WITH latest AS (SELECT * FROM raw_positions WHERE fundo IS NOT NULL
                    QUALIFY data_processamento = max(data_processamento) OVER (PARTITION BY fundo, data_particao)),
         held AS (SELECT fundo, data_particao, papel,
                         max(TRY_CAST(replace({_UNITS}, ',', '.') AS DOUBLE)) AS units
                  FROM latest GROUP BY ALL)
    SELECT fundo, h.data_particao, count(papel) AS position_count, count(units * close_price) AS valued_positions,
           sum(units * close_price) AS market_value
    FROM held h ASOF LEFT JOIN ({_CLOSES}) c ON papel = cod AND h.data_particao >= c.data_particao
    GROUP BY ALL"""
