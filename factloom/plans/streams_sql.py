"""DuckDB SQL that computes the final results of the queries in ``streams``."""

from factloom.plans import dumps_sql, evaluation_sql, training_data_sql
from factloom.plans.shared_sql import PARSE_CTES

STREAM_INGEST_STATEMENTS = f"""
WITH {PARSE_CTES}
SELECT file_name, date_trunc('hour', fetched_at) AS hour, count(*) FILTER (status = 'statement') AS statements,
    count(*) FILTER (status = 'statement' AND s_kind = 'uri' AND o_kind = 'uri') AS links,
    count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'skipped') AS skipped
FROM parsed GROUP BY ALL"""

STREAM_FILTER_CORPUS = dumps_sql.FILTER_CORPUS

STREAM_ENCODE_DUMP_WITHOUT_IDS = (
    f"SELECT * EXCLUDE (dataset, h, r, t) FROM ({dumps_sql.ENCODE_DUMP})"
)

STREAM_UPSERT_LINKS = f"""
WITH {PARSE_CTES}
SELECT lang, s, p, o, count(*) AS copies, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM flush WHERE o_kind = 'uri' GROUP BY ALL"""

STREAM_RELATION_STATISTICS = f"""
SELECT relation_id, freq, heads, tails, p_tail FROM ({training_data_sql.RELATION_STATISTICS}) WHERE freq > 0"""

STREAM_HOURLY_HIT_RATE = f"""
WITH {evaluation_sql.NAMED_RANK_CTES}
SELECT date_trunc('hour', sent_at) AS hour, count(position) AS tests, count(*) - tests AS skipped,
    count(*) FILTER (position = 1) AS hits, 100 * hits / nullif(tests, 0) AS hit_rate
FROM test_lines LEFT JOIN (FROM ranks WHERE "unknown" = 0) USING (line_id)
WHERE sent_at IS NOT NULL GROUP BY hour"""
