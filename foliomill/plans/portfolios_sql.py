"""DuckDB SQL equivalents of the queries in :mod:`foliomill.plans.portfolios`."""

from foliomill.plans.shared_sql import (
    DAILY_REFINED,
    MEMBERS,
    LATEST_ROWS_PER_INDEX,
    month_start_sql,
    weight_class_sql,
)

_NUMBERED_MEMBERS = f"""
    SELECT *, dense_rank() OVER (PARTITION BY index_code ORDER BY data_particao) AS n FROM ({MEMBERS})"""

_PAIRED_MEMBERS = f"""
    WITH numbered AS ({_NUMBERED_MEMBERS}),
         pairs AS (SELECT *, lag(data_particao) OVER (PARTITION BY index_code ORDER BY n) AS previous_date
                   FROM (SELECT DISTINCT index_code, n, data_particao FROM numbered) QUALIFY n > 1),
         earlier AS (SELECT index_code, n + 1 AS n, cod, weight AS old_weight, true AS was_in FROM numbered),
         later AS (SELECT index_code, n, cod, weight AS new_weight, true AS is_in FROM numbered)
    SELECT * FROM (SELECT * FROM earlier FULL JOIN later USING (index_code, n, cod))
                  JOIN pairs USING (index_code, n)"""

_WEIGHT_SHARES = f"""
    SELECT *, weight / sum(weight) OVER portfolio AS share, count(*) OVER portfolio AS size,
           row_number() OVER (portfolio ORDER BY weight DESC, cod) AS place
    FROM ({MEMBERS}) WHERE weight > 0
    WINDOW portfolio AS (PARTITION BY index_code, data_particao)"""

TOP_ASSETS_BY_WEIGHT = f"""
    SELECT partition_date,
           CAST(row_number() OVER (PARTITION BY partition_date ORDER BY weight_total DESC, cod) AS INT)
               AS weight_rank,
           cod, weight_total, raw_rows
    FROM (SELECT partition_date, cod, round(sum(peso_total_carteira), 6) AS weight_total,
                 CAST(sum(quantidade_registros) AS BIGINT) AS raw_rows
          FROM ({DAILY_REFINED}) WHERE cod IS NOT NULL GROUP BY ALL)
    WHERE weight_total IS NOT NULL QUALIFY weight_rank <= 10"""

CLASS_CUBE = f"""
    SELECT month_start, coalesce(w, 'ALL') AS classificacao_peso, coalesce(q, 'ALL') AS categoria_quantidade,
           count(*) AS refined_rows, count(DISTINCT cod) AS code_count,
           CAST(sum(quantidade_registros) AS BIGINT) AS raw_rows, sum(peso_total_carteira) AS weight_total,
           count(*) / max(month_rows) AS row_share
    FROM (SELECT *, classificacao_peso AS w, categoria_quantidade AS q, {month_start_sql("partition_date")} AS month_start,
                 count(*) OVER (PARTITION BY {month_start_sql("partition_date")}) AS month_rows
          FROM ({DAILY_REFINED}))
    GROUP BY month_start, CUBE (w, q)"""

SHARE_CLASS_WEIGHTS = f"""
    SELECT partition_date,
           coalesce(sum(peso_total_carteira) FILTER (word = 'ON'), 0) AS on_weight,
           coalesce(sum(peso_total_carteira) FILTER (word = 'PN'), 0) AS pn_weight,
           coalesce(sum(peso_total_carteira) FILTER (word = 'UNT'), 0) AS unt_weight,
           coalesce(sum(peso_total_carteira) FILTER (word NOT IN ('ON', 'PN', 'UNT')), 0) AS other_weight
    FROM (SELECT *, upper(regexp_extract(coalesce(tipo_acao, ''), '[^ ]+')) AS word FROM ({DAILY_REFINED}))
    GROUP BY ALL"""

CLASS_TRANSITIONS = f"""
    SELECT *, moves / sum(moves) OVER (PARTITION BY month_start, from_class) AS move_share
    FROM (SELECT {month_start_sql("data_particao")} AS month_start, {weight_class_sql("old_weight")} AS from_class,
                 {weight_class_sql("new_weight")} AS to_class, count(*) AS moves
          FROM ({_PAIRED_MEMBERS}) WHERE was_in AND is_in GROUP BY ALL)"""

WEIGHT_HISTORY = f"""
    SELECT index_code, data_particao, cod, weight,
           CAST(data_particao - lag(data_particao) OVER history AS INT) AS days_since_previous,
           weight - lag(weight) OVER history AS weight_change,
           avg(weight) OVER (history RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30d
    FROM ({MEMBERS}) WINDOW history AS (PARTITION BY index_code, cod ORDER BY data_particao)"""

MONTHLY_TURNOVER = f"""
    SELECT index_code, {month_start_sql("data_particao")} AS month_start, count(*) AS pair_count,
           sum(turnover) AS turnover_total, max(turnover) AS turnover_max
    FROM (SELECT index_code, data_particao,
                 sum(abs(coalesce(new_weight, 0) - coalesce(old_weight, 0))) / 2 AS turnover
          FROM ({_PAIRED_MEMBERS}) GROUP BY ALL)
    GROUP BY ALL"""

ENTRIES_AND_EXITS = f"""
    SELECT index_code, data_particao, cod, CASE WHEN is_in THEN 'entered' ELSE 'exited' END AS change_kind,
           previous_date, CASE WHEN is_in THEN new_weight ELSE old_weight END AS weight
    FROM ({_PAIRED_MEMBERS}) WHERE was_in IS NULL OR is_in IS NULL"""

MEMBERSHIP_PERIODS = f"""
    SELECT index_code, cod, min(data_particao) AS first_day, max(data_particao) AS last_day,
           count(*) AS portfolio_count, avg(weight) AS mean_weight, max(n) = max(last_n) AS is_open
    FROM (SELECT *, n - row_number() OVER (PARTITION BY index_code, cod ORDER BY n) AS island,
                 max(n) OVER (PARTITION BY index_code) AS last_n
          FROM ({_NUMBERED_MEMBERS}))
    GROUP BY index_code, cod, island"""

SECTOR_BREAKDOWN = f"""
    WITH sectors AS (SELECT cod, data_particao, segment AS commonest FROM raw_portfolio
                     WHERE trim(segment, ' ') <> '' GROUP BY cod, data_particao, segment
                     QUALIFY row_number() OVER (PARTITION BY cod, data_particao
                                                ORDER BY count(*) DESC, segment) = 1)
    SELECT index_code, data_particao, coalesce(commonest, 'N/A') AS sector, count(*) AS member_count,
           sum(weight) AS sector_weight
    FROM ({MEMBERS}) LEFT JOIN sectors USING (cod, data_particao) GROUP BY ALL"""

CONCENTRATION = f"""
    SELECT index_code, data_particao, count(*) AS member_count, min(cod) FILTER (place = 1) AS top_cod,
           max(share) AS top_share, sum(share) FILTER (place <= 5) AS top5_share,
           sum(share * share) AS herfindahl, 1 / sum(share * share) AS effective_members
    FROM ({_WEIGHT_SHARES}) GROUP BY ALL"""

# Redistribute excess weight iteratively. Each step caps another member, and at most five can reach the cap.
_CAPPING_STEPS = ", ".join(
    f"""step_{step + 1} AS (
        SELECT * REPLACE (CASE WHEN w >= cap THEN cap
                               ELSE w + w * sum(greatest(w - cap, 0)) OVER portfolio
                                            / sum(if(w < cap, w, 0)) OVER portfolio END AS w)
        FROM step_{step} WINDOW portfolio AS (PARTITION BY index_code, data_particao))"""
    for step in range(6)
)

CAPPED_WEIGHTS = f"""
    WITH step_0 AS (SELECT *, 100 * share AS w, greatest(20, 100 / size) AS cap FROM ({_WEIGHT_SHARES})), {_CAPPING_STEPS}
    SELECT index_code, data_particao, cod, 100 * share AS base_weight, w AS capped_weight FROM step_6"""

ISSUERS = """
    WITH RECURSIVE
        pairs AS (SELECT DISTINCT cod, CASE WHEN trim(asset, ' ') <> '' THEN asset END AS name
                  FROM raw_portfolio WHERE trim(cod, ' ') <> ''),
        links AS (SELECT DISTINCT a.cod AS here, b.cod AS there FROM pairs a JOIN pairs b USING (name)),
        reach AS (SELECT cod, cod AS reached FROM pairs
                  UNION SELECT cod, there FROM reach JOIN links ON reached = here),
        issuers AS (SELECT cod, min(reached) AS issuer_cod FROM reach GROUP BY cod),
        sizes AS (SELECT issuer_cod, count(DISTINCT cod) AS code_count, count(DISTINCT name) AS name_count
                  FROM issuers JOIN pairs USING (cod) GROUP BY issuer_cod)
    SELECT cod, issuer_cod, code_count, name_count FROM issuers JOIN sizes USING (issuer_cod)"""

SIMILAR_INDEX_PAIRS = f"""
    WITH held AS (SELECT *, count(*) OVER (PARTITION BY index_code) AS size
                  FROM (SELECT DISTINCT index_code, cod FROM ({LATEST_ROWS_PER_INDEX}) WHERE cod IS NOT NULL))
    SELECT a.index_code AS index_a, b.index_code AS index_b, a.size AS members_a, b.size AS members_b,
           count(*) AS shared_members, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM held a JOIN held b ON a.cod = b.cod AND a.index_code < b.index_code
    GROUP BY 1, 2, 3, 4 HAVING 2 * count(*) >= a.size + b.size - count(*)"""

SECURITY_VERSIONS = """
    WITH days AS (SELECT cod, data_particao, asset, type FROM raw_portfolio
                  WHERE cod IS NOT NULL AND asset IS NOT NULL AND type IS NOT NULL
                  GROUP BY cod, data_particao, asset, type
                  QUALIFY row_number() OVER (PARTITION BY cod, data_particao
                                             ORDER BY count(*) DESC, asset, type) = 1),
         islands AS (SELECT *, row_number() OVER (PARTITION BY cod ORDER BY data_particao)
                               - row_number() OVER (PARTITION BY cod, asset, type ORDER BY data_particao) AS island
                     FROM days),
         series AS (SELECT cod, asset, type, min(data_particao) AS valid_from, count(*) AS days_seen
                    FROM islands GROUP BY cod, asset, type, island)
    SELECT cod, valid_from, lead(valid_from) OVER history AS valid_to, asset, type,
           CAST(row_number() OVER history AS INT) AS version_number, days_seen
    FROM series WINDOW history AS (PARTITION BY cod ORDER BY valid_from)"""
