"""DuckDB SQL stating the results of the labeled-line jobs.

Views are named like the input tables. The word-part rule uses RE2, which
has no look-around, so a possessive 's is removed with its neighbours
captured and put back.
"""

from lexiclass.plans.nb_reports_sql import LINE_CTES, term_ctes

_PARSED = "WITH" + LINE_CTES


def _terms(source: str = "text") -> str:
    return "WITH" + LINE_CTES + \
        ",\nall_lines AS (SELECT doc_id, file, value, text FROM parsed)," + \
        term_ctes(source).replace("FROM usable", "FROM all_lines")


PARSE_LABELED_LINES = _PARSED + r"""
SELECT doc_id, file, label, text FROM usable"""

PARSE_UNLABELED_LINES = _PARSED + r"""
SELECT doc_id, file, text FROM parsed"""

TRAIN_TEST_SPLIT = r"""
SELECT line_id AS doc_id, file,
       CASE WHEN ('0x' || substr(md5('42:' || line_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM labeled_lines"""

ASSIGN_FOLDS = _PARSED + r"""
SELECT doc_id, (('0x' || substr(md5('fold:42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 3)::INTEGER AS fold
FROM usable WHERE file = 'out' AND split = 'train'"""

BINARIZE_LABEL = _PARSED + r"""
SELECT doc_id, label, CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END AS target
FROM usable WHERE file = 'out'"""

DEDUPE_LABELED_LINES = r"""
SELECT min(line_id) AS doc_id, file, value, count(*)::BIGINT AS copies
FROM labeled_lines GROUP BY file, value"""

CONFLICTING_LABELS = _PARSED + r"""
SELECT min(doc_id) AS first_doc_id, count(*)::BIGINT AS n_lines, list_sort(list(DISTINCT label)) AS labels
FROM usable WHERE text <> '' GROUP BY text HAVING count(DISTINCT label) >= 2"""

SPLIT_LEAKAGE = _PARSED + r""",
inputs AS (SELECT * FROM usable WHERE file = 'input')
SELECT t.doc_id, count(*)::BIGINT AS n_train, bool_or(r.label = t.label) AS same_label
FROM inputs t JOIN inputs r ON r.text = t.text AND r.split = 'train'
WHERE t.split = 'test' GROUP BY t.doc_id"""

CHECK_LABEL_INDEX = _PARSED + r""",
idx AS (
  SELECT label::DOUBLE AS label, count(*)::BIGINT AS index_rows,
         count(DISTINCT category)::BIGINT AS n_names,
         CASE WHEN count(DISTINCT category) = 1 THEN min(category) END AS category
  FROM label_index GROUP BY 1
),
used AS (SELECT label, count(*)::BIGINT AS n_lines FROM usable GROUP BY label)
SELECT coalesce(i.label, u.label) AS label, coalesce(i.index_rows, 0) AS index_rows,
       coalesce(i.n_names, 0) AS n_names, i.category, coalesce(u.n_lines, 0) AS n_lines
FROM idx i FULL OUTER JOIN used u ON i.label = u.label"""

SPLIT_WORD_PARTS = _terms() + r"""
SELECT doc_id, parts FROM doc_parts"""

ANALYZE_NGRAMS = _terms() + r"""
SELECT doc_id, terms FROM doc_terms"""

ANALYZE_NGRAMS_LEAKED = _terms("value") + r"""
SELECT doc_id, terms FROM doc_terms"""

HASHING_TF = _terms() + r"""
SELECT doc_id, bucket::INTEGER AS bucket, tf::BIGINT AS tf FROM doc_buckets"""

SHINGLES = _terms() + r"""
SELECT doc_id, (i - 1)::INTEGER AS pos, parts[i] AS term
FROM (SELECT doc_id, parts, unnest(range(1, len(parts) + 1)) AS i FROM doc_parts)
UNION ALL
SELECT doc_id, (i - 1)::INTEGER, parts[i] || ' ' || parts[i + 1]
FROM (SELECT doc_id, parts, unnest(range(1, len(parts))) AS i FROM doc_parts)"""

DEDUP_POSITIONAL_TERMS = "SELECT DISTINCT * FROM (" + SHINGLES + ")"

BUCKET_COLLISIONS = _terms() + r""",
occurrences AS (
  SELECT term, (((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 10000) + 10000) % 10000 AS bucket
  FROM (SELECT term, list_reduce(flatten([
           CASE WHEN ord(c) < 65536 THEN [ord(c)::BIGINT]
                ELSE [(55296 + ((ord(c) - 65536) >> 10))::BIGINT, (56320 + ((ord(c) - 65536) & 1023))::BIGINT] END
           for c in str_split(term, '')]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) AS uh
        FROM (SELECT unnest(terms) AS term FROM doc_terms))
)
SELECT bucket::INTEGER AS bucket, count(DISTINCT term)::BIGINT AS n_terms, count(*)::BIGINT AS n_occurrences
FROM occurrences GROUP BY bucket HAVING count(DISTINCT term) >= 2"""

TOP_TERMS_PER_CLASS = "WITH" + LINE_CTES + "," + term_ctes("text") + r""",
counted AS (
  SELECT u.label, t.term, count(*)::BIGINT AS n
  FROM usable u JOIN (SELECT doc_id, unnest(terms) AS term FROM doc_terms) t USING (doc_id)
  GROUP BY ALL
)
SELECT label, rank::INTEGER AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rank FROM counted)
WHERE rank <= 10"""

CLASS_BALANCE = _PARSED + r"""
SELECT file, label, count(*)::BIGINT AS n_lines,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY file) AS share
FROM usable GROUP BY file, label"""
