"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a plain SQL query over the input tables registered as
views under their own names. They restate the jobs' semantics in the most
direct relational form (windows, recursive reachability) and serve as
independent checks of the Spark plans in the test suite.
"""

_VALID_ADD = ("action = 'ADD' AND coalesce(volume, 0) > 0 AND coalesce(isfinite(price) AND price > 0, false) "
              "AND side IN ('BID', 'ASK')")

# The resting book and per-symbol counters after adds and cancels, without matching.
RESTING_BOOK_CTE = f"""
WITH rel AS (
  SELECT symbol, order_id, seq, action, side, price, volume, account
  FROM order_actions
  WHERE order_id IS NOT NULL AND (({_VALID_ADD}) OR action = 'CANCEL')
), flagged AS (
  SELECT *, lag(action) OVER (PARTITION BY symbol, order_id ORDER BY seq) AS prev FROM rel
), per_id AS (
  SELECT symbol, order_id, arg_max(action, seq) AS last_action,
         max(CASE WHEN action = 'ADD' AND (prev IS NULL OR prev = 'CANCEL') THEN seq END) AS rest_seq
  FROM flagged GROUP BY symbol, order_id
), anon AS (
  SELECT symbol, order_id, side, round(price * 100000000.0) / 100000000.0 AS price, volume, seq, account
  FROM order_actions WHERE order_id IS NULL AND {_VALID_ADD}
), book AS (
  SELECT f.symbol, f.order_id, f.side, round(f.price * 100000000.0) / 100000000.0 AS price, f.volume, f.seq, f.account
  FROM flagged f JOIN per_id p ON f.symbol = p.symbol AND f.order_id = p.order_id
  WHERE p.last_action = 'ADD' AND f.seq = p.rest_seq
  UNION ALL SELECT * FROM anon
), symbols AS (SELECT DISTINCT symbol FROM order_actions
), counters AS (
  SELECT s.symbol,
         (coalesce(c.n_added, 0) + coalesce(n.k, 0))::BIGINT AS n_added,
         coalesce(c.n_removed, 0)::BIGINT AS n_removed
  FROM symbols s
  LEFT JOIN (SELECT symbol,
                    count(*) FILTER (WHERE action = 'ADD' AND (prev IS NULL OR prev = 'CANCEL')) AS n_added,
                    count(*) FILTER (WHERE action = 'CANCEL' AND prev = 'ADD') AS n_removed
             FROM flagged GROUP BY symbol) c ON c.symbol = s.symbol
  LEFT JOIN (SELECT symbol, count(*) AS k FROM anon GROUP BY symbol) n ON n.symbol = s.symbol
), ladder AS (
  SELECT symbol, side, price, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS orders,
         dense_rank() OVER (PARTITION BY symbol, side
                            ORDER BY CASE WHEN side = 'BID' THEN -price ELSE price END)::INTEGER AS level
  FROM book GROUP BY symbol, side, price
), stats AS (
  SELECT s.symbol,
         max(price) FILTER (WHERE side = 'BID') AS best_bid,
         min(price) FILTER (WHERE side = 'ASK') AS best_ask,
         coalesce(max(volume) FILTER (WHERE side = 'BID'), 0)::BIGINT AS bid_max,
         coalesce(max(volume) FILTER (WHERE side = 'ASK'), 0)::BIGINT AS ask_max,
         coalesce(sum(volume) FILTER (WHERE side = 'BID' AND level <= 5), 0)::BIGINT AS b5,
         coalesce(sum(volume) FILTER (WHERE side = 'ASK' AND level <= 5), 0)::BIGINT AS a5
  FROM symbols s LEFT JOIN ladder l ON l.symbol = s.symbol GROUP BY s.symbol
)
"""

RESTING_BOOK_SQL = RESTING_BOOK_CTE + "SELECT symbol, order_id, side, price, volume, seq, account FROM book"

DEPTH_LADDER_SQL = RESTING_BOOK_CTE + "SELECT symbol, side, price, volume, orders, level FROM ladder"

ORDER_QUEUE_SQL = RESTING_BOOK_CTE + """
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY CASE WHEN side = 'BID' THEN 0 ELSE 1 END,
                          CASE WHEN side = 'BID' THEN -price ELSE price END, seq, order_id)::BIGINT AS queue_pos,
       order_id, side, price, volume
FROM book
"""

TOP_OF_BOOK_SQL = RESTING_BOOK_CTE + """
SELECT symbol, best_bid, best_ask, best_ask - best_bid AS spread,
       best_bid IS NULL AND best_ask IS NULL AS is_empty,
       (best_bid IS NULL) <> (best_ask IS NULL) AS is_one_sided,
       coalesce(best_bid >= best_ask, false) AS is_crossed
FROM stats
"""

VOLUME_AT_PRICE_SQL = RESTING_BOOK_CTE + """
SELECT p.action_id, p.symbol, p.side, p.price, coalesce(l.volume, 0)::BIGINT AS volume
FROM (SELECT action_id, symbol, side, round(price * 100000000.0) / 100000000.0 AS price
      FROM order_actions WHERE action = 'ADD' AND side IS NOT NULL AND price IS NOT NULL) p
LEFT JOIN ladder l ON l.symbol = p.symbol AND l.side = p.side AND l.price = p.price
"""

BOOK_FEATURES_SQL = RESTING_BOOK_CTE + """
SELECT s.symbol,
       CASE WHEN best_bid IS NOT NULL AND best_ask IS NOT NULL THEN best_ask - best_bid ELSE 10000.0 END AS spread,
       bid_max::DOUBLE AS bid_vol, ask_max::DOUBLE AS ask_vol,
       CASE WHEN bid_max + ask_max = 0 THEN 0.0 ELSE abs(bid_max - ask_max)::DOUBLE / (bid_max + ask_max) END AS imbalance,
       CASE WHEN n_added = 0 THEN 0.0 ELSE n_removed::DOUBLE / n_added END AS cancel_rate
FROM stats s JOIN counters c ON c.symbol = s.symbol
"""

DEPTH_IMBALANCE_SQL = RESTING_BOOK_CTE + """
SELECT symbol, b5, a5, CASE WHEN b5 + a5 = 0 THEN 0.0 ELSE abs(b5 - a5)::DOUBLE / (b5 + a5) END AS imbalance
FROM stats
"""

BOOK_RISK_SQL = RESTING_BOOK_CTE + """
SELECT s.symbol,
       CASE WHEN best_bid IS NULL AND best_ask IS NULL THEN 'EMPTY'
            WHEN best_bid IS NULL OR best_ask IS NULL THEN 'ONE_SIDED'
            WHEN best_bid >= best_ask THEN 'CROSSED' ELSE 'NORMAL' END AS state,
       CASE WHEN best_bid IS NULL AND best_ask IS NULL THEN 0.0
            WHEN best_bid IS NULL OR best_ask IS NULL THEN 5000.0
            WHEN best_bid >= best_ask THEN 10000.0
            ELSE 10.0 * (best_ask - best_bid)
                 + 50.0 * (CASE WHEN b5 + a5 = 0 THEN 0.0 ELSE abs(b5 - a5)::DOUBLE / (b5 + a5) END)
                 + 30.0 * (CASE WHEN n_added = 0 THEN 0.0 ELSE n_removed::DOUBLE / n_added END) END AS risk_score
FROM stats s JOIN counters c ON c.symbol = s.symbol
"""

QUIET_BOOKS_SQL = RESTING_BOOK_CTE + """
SELECT symbol, best_ask - best_bid AS spread,
       best_bid IS NULL OR best_ask IS NULL OR best_ask - best_bid >= 2.0 AS quiet
FROM stats
"""

SUSPECT_ORDERS_SQL = RESTING_BOOK_CTE + """
SELECT symbol, order_id AS suspect_id, price, volume FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.symbol ORDER BY volume DESC, price DESC, seq, order_id) AS rn
  FROM book b JOIN stats s ON s.symbol = b.symbol
  WHERE b.side = 'BID' AND b.price >= 0.99 * s.best_bid)
WHERE rn = 1
"""

ORDER_VALIDATION_SQL = """
WITH fa AS (
  SELECT symbol, order_id, min(seq) AS first_add FROM order_actions
  WHERE action = 'ADD' AND order_id IS NOT NULL GROUP BY symbol, order_id
), tagged AS (
  SELECT a.action_id, a.symbol, a.seq, a.action, a.order_id,
    CASE
      WHEN a.action NOT IN ('ADD', 'CANCEL', 'MARKET') THEN 'BAD_ACTION'
      WHEN a.action = 'ADD' THEN CASE
        WHEN a.volume IS NULL OR a.volume <= 0 THEN 'ZERO_VOLUME'
        WHEN a.price IS NULL OR NOT isfinite(a.price) OR a.price <= 0 THEN 'BAD_PRICE'
        WHEN a.side IS NULL OR a.side NOT IN ('BID', 'ASK') THEN 'BAD_SIDE'
        WHEN fa.first_add < a.seq THEN 'REPEATED_ID' ELSE 'OK' END
      WHEN a.action = 'CANCEL' THEN CASE
        WHEN a.order_id IS NULL OR fa.first_add IS NULL OR fa.first_add >= a.seq THEN 'UNKNOWN_ID' ELSE 'OK' END
      ELSE CASE
        WHEN a.volume IS NULL OR a.volume <= 0 THEN 'ZERO_VOLUME'
        WHEN a.side IS NULL OR a.side NOT IN ('BID', 'ASK') THEN 'BAD_SIDE' ELSE 'OK' END
    END AS status
  FROM order_actions a LEFT JOIN fa ON fa.symbol = a.symbol AND fa.order_id = a.order_id
)
SELECT action_id, symbol, seq, action, order_id, status, status <> 'OK' AS is_reject FROM tagged
"""

# Valid trades, edges, mutual reachability and rings of the trade graph.
RINGS_CTE = """
WITH RECURSIVE t AS (
  SELECT DISTINCT ON (trade_id) trade_id, symbol, buyer, seller, volume
  FROM executions WHERE buyer IS NOT NULL AND seller IS NOT NULL
), edges AS (
  SELECT symbol, buyer, seller, sum(volume)::BIGINT AS volume, count(DISTINCT trade_id)::BIGINT AS trades
  FROM t GROUP BY symbol, buyer, seller
), arcs AS (SELECT DISTINCT symbol, buyer AS src, seller AS dst FROM edges WHERE buyer <> seller
), reach(symbol, src, dst) AS (
  SELECT symbol, src, dst FROM arcs
  UNION
  SELECT r.symbol, r.src, a.dst FROM reach r JOIN arcs a ON a.symbol = r.symbol AND a.src = r.dst
), v AS (SELECT symbol, buyer AS account FROM edges UNION SELECT symbol, seller FROM edges
), mutual AS (
  SELECT r1.symbol, r1.src AS account, min(r1.dst) AS m FROM reach r1
  JOIN reach r2 ON r2.symbol = r1.symbol AND r2.src = r1.dst AND r2.dst = r1.src
  GROUP BY r1.symbol, r1.src
), comp AS (
  SELECT v.symbol, v.account, CASE WHEN m IS NOT NULL AND m < v.account THEN m ELSE v.account END AS component
  FROM v LEFT JOIN mutual u ON u.symbol = v.symbol AND u.account = v.account
), comp_sized AS (
  SELECT c.*, count(*) OVER (PARTITION BY symbol, component)::BIGINT AS size FROM comp c
), members AS (
  SELECT c.symbol, c.component AS ring_id, c.account FROM comp_sized c
  WHERE c.size >= 2 OR EXISTS (SELECT 1 FROM edges e WHERE e.symbol = c.symbol AND e.buyer = c.account
                                                         AND e.seller = c.account)
), inside AS (
  SELECT t.*, mb.ring_id FROM t
  JOIN members mb ON mb.symbol = t.symbol AND mb.account = t.buyer
  JOIN members ms ON ms.symbol = t.symbol AND ms.account = t.seller AND ms.ring_id = mb.ring_id
), ring_vol AS (
  SELECT r.symbol, r.ring_id, coalesce(sum(i.volume), 0)::BIGINT AS volume,
         count(DISTINCT i.trade_id)::BIGINT AS trades
  FROM (SELECT DISTINCT symbol, ring_id FROM members) r
  LEFT JOIN inside i ON i.symbol = r.symbol AND i.ring_id = r.ring_id
  GROUP BY r.symbol, r.ring_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, ring_id)::INTEGER AS rank FROM ring_vol
), touch AS (
  SELECT m.symbol, m.ring_id, m.account,
         coalesce(sum(i.volume) FILTER (WHERE i.buyer <> i.seller), 0) AS pair_volume,
         coalesce(sum(i.volume) FILTER (WHERE i.buyer = i.seller), 0) AS self_volume
  FROM members m LEFT JOIN inside i ON i.symbol = m.symbol AND i.ring_id = m.ring_id
                                   AND (i.buyer = m.account OR i.seller = m.account)
  GROUP BY m.symbol, m.ring_id, m.account
), shapley AS (
  SELECT symbol, ring_id, account, pair_volume / 2.0 + self_volume AS shapley_value FROM touch
)
"""

TRADE_EDGES_SQL = RINGS_CTE + "SELECT symbol, buyer, seller, volume, trades FROM edges"

STRONG_COMPONENTS_SQL = RINGS_CTE + "SELECT symbol, account, component, size FROM comp_sized"

WASH_RINGS_SQL = RINGS_CTE + """
SELECT symbol, ring_id, list_sort(list(account)) AS members, count(*)::BIGINT AS size
FROM members GROUP BY symbol, ring_id
"""

RING_VOLUME_RANK_SQL = RINGS_CTE + "SELECT symbol, ring_id, volume, trades, rank FROM ranked"

SHAPLEY_EXACT_SQL = RINGS_CTE + "SELECT symbol, ring_id, account, shapley_value FROM shapley"

COALITION_VOLUME_SQL = RINGS_CTE + """
SELECT symbol, ring_id, NULL::VARCHAR AS left_out, volume FROM ranked
UNION ALL
SELECT t.symbol, t.ring_id, t.account AS left_out, (r.volume - t.pair_volume - t.self_volume)::BIGINT AS volume
FROM touch t JOIN ranked r ON r.symbol = t.symbol AND r.ring_id = t.ring_id
"""

RINGLEADERS_SQL = RINGS_CTE + """
SELECT s.symbol, s.ring_id, s.account AS ringleader, s.shapley_value AS value, r.volume AS ring_volume,
       CASE WHEN r.volume <> 0 THEN s.shapley_value / r.volume END AS share, r.rank AS ring_rank
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ring_id ORDER BY shapley_value DESC, account) AS rn
      FROM shapley) s
JOIN ranked r ON r.symbol = s.symbol AND r.ring_id = s.ring_id
WHERE s.rn = 1
"""

SELECTED_SYMBOLS_SQL = """
SELECT symbol, row_number() OVER (ORDER BY symbol)::INTEGER AS rank FROM (
  SELECT DISTINCT lower(symbol) AS symbol FROM instruments
  WHERE status = 'TRADING' AND (lower(symbol) LIKE '%usdt' OR lower(symbol) LIKE '%usdc'
     OR lower(symbol) LIKE '%fdusd' OR lower(symbol) LIKE '%btc' OR lower(symbol) LIKE '%eth'
     OR lower(symbol) LIKE '%bnb'))
"""

LATEST_STATUS_SQL = """
SELECT component, status, ts, details, report_id, reports_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY component ORDER BY ts DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY component)::BIGINT AS reports_seen
  FROM status_reports)
WHERE rn = 1
"""

DETECTION_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY stored_at, entry_id)::INTEGER AS pos, entry_id, stored_at,
       CASE WHEN json_valid(member) THEN json_extract_string(member, '$.type') END AS type,
       CASE WHEN json_valid(member) THEN json_extract_string(member, '$.symbol') END AS symbol,
       member
FROM (SELECT * FROM detection_archive WHERE stored_at >= 0 ORDER BY stored_at, entry_id LIMIT 100)
"""

RETAINED_MESSAGES_SQL = """
SELECT msg_id, symbol, seq, recv_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY msg_id DESC) AS rn FROM feed_messages)
WHERE rn <= 10000
"""

FEATURE_ROWS_SQL = """
WITH p AS (
  SELECT row_id, file_name,
         TRY_CAST(trim(spread) AS DOUBLE) AS spread, TRY_CAST(trim(bid_vol) AS DOUBLE) AS bid_vol,
         TRY_CAST(trim(ask_vol) AS DOUBLE) AS ask_vol, TRY_CAST(trim(imbalance) AS DOUBLE) AS imbalance,
         TRY_CAST(trim(cancel_rate) AS DOUBLE) AS cancel_rate,
         CASE WHEN trim(label) IN ('0', '1') THEN trim(label)::INTEGER END AS label
  FROM training_rows)
SELECT * FROM p
WHERE isfinite(spread) AND isfinite(bid_vol) AND isfinite(ask_vol) AND isfinite(imbalance)
  AND isfinite(cancel_rate) AND label IS NOT NULL
"""

LABEL_SUMMARY_SQL = "WITH rows AS (" + FEATURE_ROWS_SQL + """), g AS (
  SELECT file_name, count(*)::BIGINT AS total, count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
         count(*) FILTER (WHERE label = 1)::BIGINT AS positives FROM rows GROUP BY file_name
  UNION ALL
  SELECT 'ALL', count(*), count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1) FROM rows)
SELECT file_name, total, negatives, positives,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * positives / total, 4) END AS positive_pct
FROM g
"""

CLASS_WEIGHTS_SQL = "WITH rows AS (" + FEATURE_ROWS_SQL + """), tr AS (
  SELECT * FROM rows WHERE file_name = 'features_train.csv'
), c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM tr)
SELECT row_id, label,
       CASE WHEN n0 = 0 OR n1 = 0 THEN 1.0
            ELSE total::DOUBLE / (2.0 * CASE WHEN label = 1 THEN n1 ELSE n0 END) END AS class_weight
FROM tr, c
"""
