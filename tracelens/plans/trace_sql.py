"""Reference SQL for the trace jobs, written for DuckDB over the stored tables.

Each constant is one query over views named after the stored tables
(``trace_lines``, ``sim_runs``).  Tests run them next to the Spark jobs and
compare the results; they state the same rules independently, in SQL.

DuckDB's regular expressions have no look-behind, so the comma-aware split
marks the one blank that directly follows a comma (which never separates
fields) before splitting on whitespace, then restores it.
"""

from __future__ import annotations

# Decoded trace lines: one row per non-blank line, with error set where the
# line does not decode.
DECODED_TRACE_LINES = r"""
lines AS (
    SELECT path, line_no,
           trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
    FROM trace_lines
),
fields AS (
    SELECT path, line_no,
           regexp_split_to_array(regexp_replace(t, ',\s', ',' || chr(1), 'g'), '\s+') AS f
    FROM lines WHERE t <> ''
),
parts AS (
    SELECT path, line_no, len(f) AS n, f[1] AS time_text, f[2] AS port,
           replace(f[3], chr(1), ' ') AS value_text
    FROM fields
),
decoded AS (
    SELECT
        nullif(regexp_extract(path, '/sims/([^/]+)/', 1), '') AS run_id,
        path, line_no,
        nullif(regexp_extract(path, '\.([^./]+)$', 1), '') AS file_kind,
        CASE WHEN regexp_full_match(time_text,
            '([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)(:([0-9]+(\.[0-9]+)?))?')
        THEN CAST(round(
            CAST(split_part(time_text, ':', 1) AS DECIMAL(24, 6)) * 3600000000
            + CAST(split_part(time_text, ':', 2) AS DECIMAL(24, 6)) * 60000000
            + CAST(split_part(time_text, ':', 3) AS DECIMAL(24, 6)) * 1000000
            + CAST(split_part(time_text, ':', 4) AS DECIMAL(24, 6)) * 1000
            + CAST(coalesce(nullif(split_part(time_text, ':', 5), ''), '0') AS DECIMAL(24, 6)) * 1000
        ) AS BIGINT) END AS time_us,
        port,
        CASE
            WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN [CAST(value_text AS DOUBLE)]
            WHEN regexp_full_match(value_text,
                '\[\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(\s*,\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)*\s*\]')
                THEN CAST(
                    string_split_regex(regexp_replace(value_text, '^\[\s*|\s*\]$', '', 'g'), '\s*,\s*')
                    AS DOUBLE[])
        END AS value,
        CASE
            WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN false
            WHEN value_text LIKE '[%' THEN true
        END AS tuple_hint,
        n
    FROM parts
),
events AS (
    SELECT run_id, path, line_no, file_kind, time_us, port, value,
           CASE WHEN value IS NOT NULL THEN tuple_hint END AS is_tuple,
           CASE WHEN n <> 3 OR time_us IS NULL OR value IS NULL THEN 'error' END AS error
    FROM decoded
)
"""

TRACE_INGEST = f"""
WITH {DECODED_TRACE_LINES}
SELECT run_id, path, line_no, file_kind, time_us, port, value, is_tuple, error FROM events
"""

# Valid lines of the .out files of call-centre runs, with each run's period.
_CENTRE_EVENTS = f"""
{DECODED_TRACE_LINES},
centre_runs AS (
    SELECT run_id, CAST(round(coalesce(report_period_s, 30.0) * 1000000) AS BIGINT) AS p
    FROM sim_runs WHERE kind = 'callcentre'
),
centre AS (
    SELECT e.run_id, e.line_no, e.time_us, e.port, e.value, r.p,
           CAST(floor(e.time_us / r.p) AS BIGINT) AS k
    FROM events e JOIN centre_runs r USING (run_id)
    WHERE e.error IS NULL AND e.file_kind = 'out'
)
"""

CENTRE_LATENCY_REPORT = f"""
WITH {_CENTRE_EVENTS},
stages AS (
    SELECT run_id, p, k, time_us, TRY_CAST(trunc(value[1]) AS BIGINT) AS id,
           CASE port WHEN 'entrante' THEN 'arrived' WHEN 'atendida' THEN 'served' ELSE 'finished' END AS stage
    FROM centre WHERE port IN ('entrante', 'atendida', 'finalizada')
),
kept AS (
    SELECT run_id, p, k, id, stage, max(time_us) AS t
    FROM stages WHERE stage <> 'arrived' GROUP BY run_id, p, k, id, stage
),
paired AS (
    SELECT m.run_id, m.k, m.stage, m.t - max(a.time_us) AS lat
    FROM kept m JOIN stages a
      ON a.run_id = m.run_id AND a.id = m.id AND a.stage = 'arrived' AND a.time_us < (m.k + 1) * m.p
    GROUP BY m.run_id, m.k, m.id, m.stage, m.t
),
per_period AS (
    SELECT run_id, k,
           count(*) FILTER (WHERE stage = 'served') AS n_s,
           sum(lat) FILTER (WHERE stage = 'served') AS sum_s,
           max(lat) FILTER (WHERE stage = 'served') AS max_s,
           count(*) FILTER (WHERE stage = 'finished') AS n_f,
           sum(lat) FILTER (WHERE stage = 'finished') AS sum_f,
           max(lat) FILTER (WHERE stage = 'finished') AS max_f
    FROM paired GROUP BY run_id, k
),
cuts AS (
    SELECT run_id, p, unnest(generate_series(0, CAST(floor(max(time_us) / p) AS BIGINT))) AS k
    FROM stages GROUP BY run_id, p
)
SELECT c.run_id, (c.k + 1) * c.p AS cut_us,
       coalesce(n_s, 0) AS n_served,
       CASE WHEN coalesce(n_s, 0) > 0 THEN CAST(sum_s AS DOUBLE) / n_s / 1e6 ELSE 0.0 END AS avg_wait_s,
       greatest(coalesce(max_s, 0), 0) / 1e6 AS max_wait_s,
       coalesce(n_f, 0) AS n_finished,
       CASE WHEN coalesce(n_f, 0) > 0 THEN CAST(sum_f AS DOUBLE) / n_f / 1e6 ELSE 0.0 END AS avg_total_s,
       greatest(coalesce(max_f, 0), 0) / 1e6 AS max_total_s
FROM cuts c LEFT JOIN per_period USING (run_id, k)
"""

CENTRE_THROUGHPUT_REPORT = f"""
WITH {_CENTRE_EVENTS},
distinct_events AS (
    SELECT DISTINCT run_id, p, k, time_us, port, value FROM centre
),
counted AS (
    SELECT run_id, k,
           count(*) FILTER (WHERE port = 'entrante') AS n_arrived,
           count(*) FILTER (WHERE port = 'finalizada') AS n_solved
    FROM distinct_events GROUP BY run_id, k
),
cuts AS (
    SELECT run_id, p, unnest(generate_series(0, CAST(floor(max(time_us) / p) AS BIGINT))) AS k
    FROM centre GROUP BY run_id, p
),
filled AS (
    SELECT c.run_id, c.p, c.k, coalesce(n_arrived, 0) AS n_arrived, coalesce(n_solved, 0) AS n_solved
    FROM cuts c LEFT JOIN counted USING (run_id, k)
)
SELECT run_id, (k + 1) * p AS cut_us, n_arrived, n_solved,
       n_solved / (p / 1e6) AS solved_per_s,
       sum(n_solved) OVER (PARTITION BY run_id ORDER BY k) / (((k + 1) * p) / 1e6) AS cum_solved_per_s
FROM filled
"""

PORT_ACTIVITY = f"""
WITH {DECODED_TRACE_LINES}
SELECT run_id, port, count(*) AS n_events, count(DISTINCT (time_us, value)) AS n_distinct,
       count(*) FILTER (WHERE is_tuple) AS n_tuples, max(len(value)) AS max_len,
       min(time_us) AS first_us, max(time_us) AS last_us
FROM events WHERE error IS NULL
GROUP BY run_id, port
"""

STOP_EVENTS = f"""
WITH {DECODED_TRACE_LINES},
commands AS (
    SELECT run_id, time_us, value[1] AS v,
           row_number() OVER (PARTITION BY run_id ORDER BY time_us, line_no) AS rn,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM events WHERE error IS NULL AND file_kind = 'ev' AND port = 'in_parar'
)
SELECT run_id, n AS n_commands, time_us AS first_us, v AS first_value FROM commands WHERE rn = 1
"""

INTER_ARRIVAL = f"""
WITH {DECODED_TRACE_LINES},
arrivals AS (
    SELECT DISTINCT run_id, time_us, value FROM events
    WHERE error IS NULL AND file_kind = 'out' AND port = 'entrante'
),
ordered AS (
    SELECT run_id, time_us,
           lag(time_us) OVER (PARTITION BY run_id ORDER BY time_us, value[1], value) AS prev_time_us
    FROM arrivals
)
SELECT run_id, time_us, prev_time_us, (time_us - prev_time_us) / 1e6 AS gap_s
FROM ordered WHERE prev_time_us IS NOT NULL
"""

# Valid lines of network link traces, and each sent id matched to its first receipt.
_LINK_MATCHES = f"""
{DECODED_TRACE_LINES},
link AS (
    SELECT run_id, TRY_CAST(trunc(value[1]) AS BIGINT) AS msg_id, port, time_us, value
    FROM events WHERE error IS NULL AND regexp_matches(path, '/link\\.out$')
),
sent AS (
    SELECT run_id, msg_id, min(time_us) AS sent_us FROM link WHERE port = 'sent' GROUP BY run_id, msg_id
),
received AS (
    SELECT DISTINCT run_id, msg_id, time_us FROM link WHERE port = 'received'
),
matches AS (
    SELECT s.run_id, s.msg_id, s.sent_us, min(r.time_us) AS received_us,
           min(r.time_us) IS NOT NULL AS delivered, (min(r.time_us) - s.sent_us) / 1e6 AS delay_s
    FROM sent s LEFT JOIN received r
      ON r.run_id = s.run_id AND r.msg_id = s.msg_id AND r.time_us >= s.sent_us
    GROUP BY s.run_id, s.msg_id, s.sent_us
)
"""

TRANSIT_MATCH = f"""
WITH {_LINK_MATCHES}
SELECT run_id, msg_id, sent_us, received_us, delivered, delay_s FROM matches
"""

LINK_LOSS_DELAY = f"""
WITH {_LINK_MATCHES},
stats AS (
    SELECT run_id, count(*) AS n_sent, count(*) FILTER (WHERE delivered) AS n_delivered,
           avg(delay_s) AS avg_delay_s, min(delay_s) AS min_delay_s, max(delay_s) AS max_delay_s
    FROM matches GROUP BY run_id
),
receipts AS (
    SELECT run_id, count(*) AS n_received
    FROM (SELECT DISTINCT run_id, time_us, value FROM link WHERE port = 'received')
    GROUP BY run_id
)
SELECT r.run_id,
       coalesce(n_sent, 0) AS n_sent,
       coalesce(n_delivered, 0) AS n_delivered,
       coalesce(n_sent, 0) - coalesce(n_delivered, 0) AS n_lost,
       CASE WHEN coalesce(n_sent, 0) > 0 THEN (n_sent - coalesce(n_delivered, 0)) / n_sent END AS loss_rate,
       avg_delay_s, min_delay_s, max_delay_s,
       r.link_delay_s AS configured_delay_s,
       coalesce(n_received, 0) - coalesce(n_delivered, 0) AS extra_receipts
FROM sim_runs r LEFT JOIN stats USING (run_id) LEFT JOIN receipts USING (run_id)
WHERE r.kind = 'network'
"""

ARRIVAL_RATE_SUMMARY = f"""
WITH {DECODED_TRACE_LINES},
arrivals AS (
    SELECT DISTINCT run_id, time_us, value FROM events
    WHERE error IS NULL AND file_kind = 'out' AND port = 'entrante'
),
stats AS (
    SELECT run_id, count(*) AS n, min(time_us) AS first_us, max(time_us) AS last_us
    FROM arrivals GROUP BY run_id
),
summary AS (
    SELECT r.run_id, coalesce(s.n, 0) AS n_arrivals, s.first_us, s.last_us,
           CASE WHEN coalesce(s.n, 0) >= 2 THEN (s.last_us - s.first_us) / 1e6 / (s.n - 1) END AS mean_gap_s,
           r.mean_gap_s AS configured_gap_s
    FROM sim_runs r LEFT JOIN stats s USING (run_id)
    WHERE r.kind = 'callcentre'
)
SELECT run_id, n_arrivals, first_us, last_us, mean_gap_s,
       CASE WHEN mean_gap_s IS NOT NULL AND mean_gap_s <> 0 THEN 60 / mean_gap_s END AS arrivals_per_min,
       configured_gap_s
FROM summary
"""

ORPHAN_MILESTONES = f"""
WITH {DECODED_TRACE_LINES},
centre AS (
    SELECT run_id, line_no, time_us, port, TRY_CAST(trunc(value[1]) AS BIGINT) AS entity_id
    FROM events WHERE error IS NULL AND file_kind = 'out'
      AND run_id IN (SELECT run_id FROM sim_runs WHERE kind = 'callcentre')
),
first_arrival AS (
    SELECT run_id, entity_id, min(time_us) AS t FROM centre WHERE port = 'entrante' GROUP BY run_id, entity_id
)
SELECT m.run_id, m.line_no, m.time_us, m.entity_id,
       CASE m.port WHEN 'atendida' THEN 'served' ELSE 'finished' END AS stage
FROM centre m LEFT JOIN first_arrival a ON a.run_id = m.run_id AND a.entity_id = m.entity_id
WHERE m.port IN ('atendida', 'finalizada') AND (a.t IS NULL OR a.t > m.time_us)
"""

ROUTE_BY_FLAG = f"""
WITH {DECODED_TRACE_LINES}
SELECT run_id, line_no, time_us, TRY_CAST(trunc(value[1]) AS BIGINT) AS entity_id,
       CASE WHEN len(value) >= 2 THEN value[2] END AS flag,
       CASE WHEN len(value) < 2 THEN NULL WHEN value[2] = 0 THEN 'non_customer' ELSE 'customer' END AS route
FROM events
WHERE error IS NULL AND file_kind = 'out' AND port = 'entrante' AND value[1] >= 0
  AND run_id IN (SELECT run_id FROM sim_runs WHERE kind = 'callcentre')
"""

DROPPED_CALLS = f"""
WITH {DECODED_TRACE_LINES},
centre AS (
    SELECT run_id, line_no, time_us, port, TRY_CAST(trunc(value[1]) AS BIGINT) AS entity_id
    FROM events WHERE error IS NULL AND file_kind = 'out'
      AND run_id IN (SELECT run_id FROM sim_runs WHERE kind = 'callcentre')
),
per_id AS (
    SELECT run_id, entity_id,
           min(time_us) FILTER (WHERE port = 'entrante') AS arrival_us,
           count(*) FILTER (WHERE port = 'atendida') AS n_served,
           max(CASE port WHEN 'entrante' THEN 1 WHEN 'entrada' THEN 2 WHEN 'salida' THEN 3
                         WHEN 'clientes' THEN 4 WHEN 'noClientes' THEN 4 END) AS stage,
           arg_max(port, {{'t': time_us, 'l': line_no}}) FILTER (WHERE port IN ('clientes', 'noClientes')) AS routed_port
    FROM centre GROUP BY run_id, entity_id
)
SELECT run_id, entity_id, arrival_us,
       CASE stage WHEN 1 THEN 'arrived' WHEN 2 THEN 'enqueued' WHEN 3 THEN 'dequeued' WHEN 4 THEN 'routed' END AS last_stage,
       routed_port
FROM per_id WHERE arrival_us IS NOT NULL AND n_served = 0
"""

AGENT_REQUEST_COUNTS = f"""
WITH {DECODED_TRACE_LINES},
requests AS (
    SELECT DISTINCT run_id, time_us, value FROM events
    WHERE error IS NULL AND file_kind = 'out' AND port = 'pedido'
      AND run_id IN (SELECT run_id FROM sim_runs WHERE kind = 'callcentre')
),
per_agent AS (
    SELECT run_id, TRY_CAST(trunc(value[1]) AS INTEGER) AS agent, count(*) AS n_requests,
           min(time_us) AS first_us, max(time_us) AS last_us
    FROM requests GROUP BY run_id, TRY_CAST(trunc(value[1]) AS INTEGER)
)
SELECT p.run_id, p.agent, p.n_requests, p.first_us, p.last_us, r.agents AS configured_agents,
       CASE WHEN r.agents IS NOT NULL THEN p.agent > r.agents END AS beyond_config
FROM per_agent p LEFT JOIN sim_runs r USING (run_id)
"""
