"""DuckDB reference SQL for the queries in ``dumps``."""

from factloom.plans.dumps import IDENTITY_PREDICATES, RAW_PROPERTY_NAMESPACE
from factloom.plans.shared_sql import PARSE_CTES

PARSE_STATEMENTS = f"""
WITH {PARSE_CTES}
SELECT line_id, lang, dataset, s, s_kind, p, o, o_kind, o_lang, o_datatype FROM statements"""

QUARANTINE_MALFORMED_LINES_WITHOUT_REASON = f"""
WITH {PARSE_CTES}
SELECT line_id, file_name, line FROM parsed WHERE status = 'malformed'"""

_DICTIONARY_CTES = """
entity_ids AS (
    SELECT lang, name, row_number() OVER (PARTITION BY lang ORDER BY name) - 1 AS id,
        count(*) OVER (PARTITION BY lang) AS size
    FROM (SELECT lang, s AS name FROM flush UNION SELECT lang, o FROM flush WHERE o_kind = 'uri')),
relation_ids AS (
    SELECT lang, name, row_number() OVER (PARTITION BY lang ORDER BY name) - 1 AS id,
        count(*) OVER (PARTITION BY lang) AS size
    FROM (SELECT DISTINCT lang, p AS name FROM flush))"""

ENCODE_DUMP = f"""
WITH {PARSE_CTES}, {_DICTIONARY_CTES}
SELECT line_id, flush.lang, dataset, s, p, o, head.id AS h, relation.id AS r, tail.id AS t,
    head.size AS entities, relation.size AS relations
FROM flush
JOIN entity_ids head ON head.lang = flush.lang AND head.name = s
JOIN relation_ids relation ON relation.lang = flush.lang AND relation.name = p
JOIN entity_ids tail ON tail.lang = flush.lang AND tail.name = o
WHERE o_kind = 'uri'"""

DUMP_TO_TRAINING_FILES = f"""
WITH {PARSE_CTES}, {_DICTIONARY_CTES},
uses AS (
    SELECT lang, p AS relation, count(*) FILTER (o_kind = 'uri') AS links,
        count(DISTINCT s) FILTER (o_kind = 'uri') AS heads, count(DISTINCT o) FILTER (o_kind = 'uri') AS tails
    FROM flush GROUP BY ALL)
SELECT uses.*, size AS entity_total, count(*) OVER (PARTITION BY lang) AS relation_total,
    (sum(links) OVER (PARTITION BY lang))::BIGINT AS triple_total
FROM uses JOIN (SELECT DISTINCT lang, size FROM entity_ids) USING (lang)"""

FILTER_CORPUS = f"SELECT line_id, lang, line FROM dump_lines WHERE NOT contains(line, '{RAW_PROPERTY_NAMESPACE}')"

INDEX_FILTERED_CORPUS = f"""
WITH {PARSE_CTES},
links AS (SELECT * FROM statements WHERE s_kind = 'uri' AND o_kind = 'uri' AND NOT contains(line, '{RAW_PROPERTY_NAMESPACE}'))
SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY name) - 1 AS id
FROM (SELECT 'entity' AS kind, s AS name FROM links UNION SELECT 'entity', o FROM links
      UNION SELECT 'relation', p FROM links)"""

UNIFY_LANGUAGE_EDITIONS = f"""
WITH RECURSIVE {PARSE_CTES},
links AS (SELECT * FROM statements WHERE s_kind = 'uri' AND o_kind = 'uri' AND NOT contains(line, '{RAW_PROPERTY_NAMESPACE}')),
ties AS (SELECT DISTINCT unnest([s, o]) AS a, unnest([o, s]) AS b FROM links WHERE p IN {IDENTITY_PREDICATES}),
reached(uri, low) AS (SELECT a, a FROM ties UNION SELECT b, low FROM reached JOIN ties ON a = uri AND low < b),
names AS (SELECT uri, min(low) AS name FROM reached GROUP BY uri)
SELECT coalesce(x.name, s) AS s, p, coalesce(y.name, o) AS o, count(*) AS statements, count(DISTINCT lang) AS langs
FROM links LEFT JOIN names x ON x.uri = s LEFT JOIN names y ON y.uri = o
WHERE p NOT IN {IDENTITY_PREDICATES} GROUP BY ALL"""

NAMESPACE_FILTER_AUDIT = f"""
WITH {PARSE_CTES}
SELECT lang, dataset,
    CASE WHEN status <> 'statement' THEN 'not_statement'
         WHEN contains(p, '{RAW_PROPERTY_NAMESPACE}') THEN 'predicate'
         WHEN contains(s, '{RAW_PROPERTY_NAMESPACE}') THEN 'subject'
         WHEN contains(o, '{RAW_PROPERTY_NAMESPACE}') THEN if(o_kind = 'uri', 'object', 'literal')
         ELSE 'other' END AS place,
    count(*) AS lines
FROM parsed WHERE contains(line, '{RAW_PROPERTY_NAMESPACE}') GROUP BY ALL"""
