"""DuckDB SQL equivalents of the queries in ``store``."""

from factloom.plans.dumps import RAW_PROPERTY_NAMESPACE
from factloom.plans.shared_sql import PARSE_CTES

_TRIPLE_COLUMNS = "s, s_kind, p, o, o_kind, o_lang, o_datatype"

ENTITY_LINKS = "SELECT lang, dataset, s, p, o FROM stored_triples WHERE s_kind = 'uri' AND o_kind = 'uri'"

LITERAL_ATTRIBUTES = """
SELECT lang, dataset, s, p, o, o_lang, o_datatype FROM stored_triples WHERE s_kind = 'uri' AND o_kind = 'literal'"""

BLANK_NODE_TRIPLES = f"SELECT DISTINCT lang, {_TRIPLE_COLUMNS} FROM stored_triples WHERE 'blank' IN (s_kind, o_kind)"

TERM_KIND_PROFILE = """
SELECT lang, dataset, s_kind, o_kind, count(*) AS triples, count(DISTINCT s) AS subjects,
    count(DISTINCT p) AS predicates, count(DISTINCT [o, o_lang, o_datatype]) AS objects
FROM stored_triples GROUP BY ALL"""

SELECT_BY_TERM_RULES = """
SELECT lang, s[strpos(s, '/resource/') + length('/resource/'):] AS resource, p, o AS text
FROM stored_triples
WHERE s_kind = 'uri' AND contains(s, '/resource/') AND o_kind = 'literal' AND string_split(o_lang, '-')[1] = lang"""

FILTER_BY_PREDICATE_NAMESPACE = f"""
SELECT lang, dataset, {_TRIPLE_COLUMNS} FROM stored_triples WHERE NOT starts_with(p, '{RAW_PROPERTY_NAMESPACE}')"""

UNION_DATASETS = f"""
SELECT lang, {_TRIPLE_COLUMNS}, count(*) AS copies, list_sort(list(DISTINCT dataset)) AS datasets
FROM stored_triples GROUP BY ALL"""

ENTITY_DICTIONARY = """
SELECT lang, name, row_number() OVER (PARTITION BY lang ORDER BY name) - 1 AS id
FROM (SELECT lang, s AS name FROM stored_triples WHERE s_kind = 'uri'
      UNION SELECT lang, o FROM stored_triples WHERE o_kind = 'uri')"""

RELATION_DICTIONARY = """
SELECT lang, p AS name, row_number() OVER (PARTITION BY lang ORDER BY p) - 1 AS id, count(*) AS triples,
    count(*) FILTER (s_kind = 'uri' AND o_kind = 'uri') AS links
FROM stored_triples GROUP BY lang, p"""

ENCODE_STORED_TRIPLES = f"""
WITH links AS ({ENTITY_LINKS}), entity_ids AS ({ENTITY_DICTIONARY}), relation_ids AS ({RELATION_DICTIONARY})
SELECT links.lang, dataset, head.id AS h, relation.id AS r, tail.id AS t
FROM links
JOIN entity_ids head ON head.lang = links.lang AND head.name = s
JOIN relation_ids relation ON relation.lang = links.lang AND relation.name = p
JOIN entity_ids tail ON tail.lang = links.lang AND tail.name = o"""

_COMPARABLE_FACTS_TEMPLATE = """
SELECT lang, dataset, s, p, o, o_kind, o_lang, o_datatype
FROM {} WHERE s_kind = 'uri' AND o_kind IN ('uri', 'literal')"""

RELEASE_DIFF = f"""
WITH {PARSE_CTES},
earlier AS ({_COMPARABLE_FACTS_TEMPLATE.format("stored_triples")}),
later AS ({_COMPARABLE_FACTS_TEMPLATE.format("statements")})
SELECT 'added' AS change, * FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)"""

MERGE_RELEASE = f"""
WITH {PARSE_CTES},
earlier AS (SELECT DISTINCT lang, dataset, {_TRIPLE_COLUMNS} FROM stored_triples),
later AS (SELECT DISTINCT lang, dataset, {_TRIPLE_COLUMNS} FROM statements)
SELECT *, 'both' AS origin FROM (FROM later INTERSECT FROM earlier)
UNION ALL SELECT *, 'new' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'kept' FROM earlier ANTI JOIN later USING (lang, dataset, s, s_kind, p)"""

_NAMES_TEMPLATE = """
SELECT lang, 'entity' AS kind, s AS name FROM {0} WHERE s_kind = 'uri'
UNION SELECT lang, 'entity', o FROM {0} WHERE o_kind = 'uri' UNION SELECT lang, 'relation', p FROM {0}"""

EXTEND_DICTIONARIES = f"""
WITH {PARSE_CTES}, earlier AS ({_NAMES_TEMPLATE.format("stored_triples")}), later AS ({_NAMES_TEMPLATE.format("flush")})
SELECT lang, kind, name, row_number() OVER (PARTITION BY lang, kind ORDER BY status = 'added', name) - 1 AS id, status
FROM (SELECT *, 'kept' AS status FROM (FROM earlier INTERSECT FROM later)
      UNION ALL SELECT *, 'retired' FROM (FROM earlier EXCEPT FROM later)
      UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier))"""
