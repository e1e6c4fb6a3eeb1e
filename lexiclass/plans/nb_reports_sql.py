"""DuckDB SQL stating the results of the Naive Bayes reports.

Each constant is one query over views named like the input tables. The
SQL is relational throughout (documents x classes, windows per document),
an independent formulation used by the tests to check the array-based
Spark plans. Score = log_prior + len * ln(1 / (n_terms + V)) + the sum of
tf * ln(1 + n) over the document's buckets.
"""

LINE_CTES = r"""
parsed AS (
  SELECT line_id AS doc_id, file, value,
         trim(split_part(value, '|||', 1), ' ' || chr(9) || chr(13) || chr(10)) AS raw_label,
         CASE WHEN position('|||' IN value) > 0
              THEN substr(value, position('|||' IN value) + 3) ELSE '' END AS text
  FROM labeled_lines
),
usable AS (
  SELECT doc_id, file, value, text,
         CASE WHEN TRY_CAST(raw_label AS DOUBLE) = 0 THEN 0.0
              ELSE TRY_CAST(raw_label AS DOUBLE) END AS label,
         CASE WHEN ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
              THEN 'train' ELSE 'test' END AS split
  FROM parsed
  WHERE regexp_full_match(raw_label, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(raw_label AS DOUBLE))
)"""

def java_lower(expr: str) -> str:
    """Lowercasing with the full Unicode rules: a capital sigma that ends a
    word becomes the final sigma, and a dotted capital I becomes i plus a
    combining dot (DuckDB's lower() does neither)."""
    return ("lower(regexp_replace(replace(" + expr + ", 'İ', 'i̇'), "
            "'([\\p{L}])Σ([^\\p{L}]|$)', '\\1ς\\2', 'g'))")


def term_ctes(source: str, from_cte: str = "usable") -> str:
    """Parts, terms, bucket counts and term count per doc_id of ``from_cte``."""
    return r"""
doc_parts AS (
  SELECT doc_id, regexp_extract_all(
           regexp_replace(""" + java_lower(source) + r""", '([\p{L}\p{M}])''s([^\p{L}\p{M}\p{Nd}]|$)', '\1\2', 'g'),
           '[\p{L}\p{M}]+|\p{Nd}+') AS parts
  FROM """ + from_cte + r"""
),
doc_terms AS (
  SELECT doc_id, CASE WHEN len(parts) = 0 THEN []::VARCHAR[] ELSE flatten(
           [CASE WHEN i < len(parts) THEN [parts[i], parts[i] || ' ' || parts[i + 1]] ELSE [parts[i]] END
            for i in range(1, len(parts) + 1)]) END AS terms
  FROM doc_parts
),
term_hashes AS (
  SELECT doc_id, list_reduce(flatten([
           CASE WHEN ord(c) < 65536 THEN [ord(c)::BIGINT]
                ELSE [(55296 + ((ord(c) - 65536) >> 10))::BIGINT, (56320 + ((ord(c) - 65536) & 1023))::BIGINT] END
           for c in str_split(term, '')]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) AS uh
  FROM (SELECT doc_id, unnest(terms) AS term FROM doc_terms)
),
doc_buckets AS (
  SELECT doc_id, (((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 10000) + 10000) % 10000 AS bucket,
         count(*) AS tf
  FROM term_hashes GROUP BY ALL
),
doc_len AS (SELECT doc_id, len(terms)::BIGINT AS n FROM doc_terms)"""

TRAIN_SPLIT = "train AS (SELECT doc_id, label FROM usable WHERE file = 'input' AND split = 'train'),"

SCORED_SPLIT = r"""scored_docs AS (
  SELECT doc_id, label, CASE WHEN file = 'validation' THEN 'validation' ELSE 'test' END AS dataset
  FROM usable WHERE file = 'validation' OR (file = 'input' AND split = 'test')
),"""


def model_ctes(train: str = TRAIN_SPLIT, scored: str = SCORED_SPLIT) -> str:
    """Fit on ``train`` (doc_id, label) and score ``scored`` (doc_id, label,
    dataset): priors, counts, scores, shares, top 3, survivors, outcomes."""
    return "\n" + train + r"""
classes AS (
  SELECT t.label AS class, count(*) AS n_docs, sum(l.n)::BIGINT AS n_terms
  FROM train t JOIN doc_len l USING (doc_id) GROUP BY t.label
),
priors AS (
  SELECT class, n_docs, n_terms,
         ln((n_docs + 1.0) / (sum(n_docs) OVER () + count(*) OVER ())) AS log_prior
  FROM classes
),
counts AS (
  SELECT t.label AS class, b.bucket, sum(b.tf)::BIGINT AS n
  FROM train t JOIN doc_buckets b USING (doc_id) GROUP BY ALL
),
""" + scored + r"""
dot AS (
  SELECT d.doc_id, c.class, sum(b.tf * ln(1 + c.n)) AS s
  FROM scored_docs d JOIN doc_buckets b USING (doc_id) JOIN counts c ON c.bucket = b.bucket
  GROUP BY ALL
),
scores AS (
  SELECT d.doc_id, d.dataset, d.label, p.class,
         p.log_prior + l.n * ln(1.0 / (p.n_terms + 10000)) + coalesce(t.s, 0) AS score
  FROM scored_docs d CROSS JOIN priors p
  JOIN doc_len l ON l.doc_id = d.doc_id
  LEFT JOIN dot t ON t.doc_id = d.doc_id AND t.class = p.class
),
shared AS (
  SELECT *, score / (sum(score) OVER (PARTITION BY doc_id) / 100) AS share FROM scores
),
top3 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, class) AS r FROM shared)
  WHERE r <= 3
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, class) AS rank
  FROM top3 WHERE share > 0.32
),
walked AS (
  SELECT *, min(CASE WHEN class = label THEN rank END) OVER (PARTITION BY doc_id) AS hit FROM kept
),
outcomes AS (
  SELECT doc_id, dataset, rank, CASE WHEN class = label THEN 'TP' ELSE 'FP' END AS outcome, share AS confidence
  FROM walked WHERE hit IS NULL OR rank <= hit
)"""


MODEL_CTES = model_ctes()



def _with(*tails: str) -> str:
    return "WITH" + LINE_CTES + "," + term_ctes("text") + "," + MODEL_CTES + "".join(tails)


PREDICTIONS_CTE = r""",
predictions AS (
  SELECT doc_id, dataset, label, class AS prediction, share
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, class) AS r FROM shared)
  WHERE r = 1
)"""

NB_EVALUATE = _with(r"""
SELECT dataset, outcome, round(confidence, 2)::DECIMAL(9,2) AS confidence, count(*)::BIGINT AS n
FROM outcomes GROUP BY ALL""")

NB_PRIORS = _with(r"""
SELECT class, n_docs::BIGINT AS n_docs, coalesce(n_terms, 0)::BIGINT AS n_terms, log_prior FROM priors""")

NB_FIT = _with(r"""
SELECT c.class, c.bucket::INTEGER AS bucket, c.n,
       ln((c.n + 1.0) / (p.n_terms + 10000)) AS log_likelihood
FROM counts c JOIN priors p USING (class)""")

NB_SCORE = _with(r"""
SELECT doc_id, dataset, class, score FROM scores""")

SCORE_SHARE = _with(r"""
SELECT doc_id, class, share FROM shared""")

NB_PREDICT = _with(PREDICTIONS_CTE, r"""
SELECT doc_id, dataset, label, prediction, share FROM predictions""")

TOP_K_CLASSES = _with(r"""
SELECT doc_id, r::INTEGER AS rank, class, score, share FROM top3""")

FILTER_BY_CONFIDENCE = _with(r"""
SELECT doc_id, rank::INTEGER AS rank, class, share AS confidence FROM kept""")

RANKED_OUTCOMES = _with(r"""
SELECT doc_id, dataset, rank::INTEGER AS rank, outcome, confidence FROM outcomes""")

RANKED_OUTCOMES_WITH_MISSES = _with(r"""
SELECT doc_id, dataset, rank::INTEGER AS rank, outcome, confidence FROM outcomes
UNION ALL
SELECT doc_id, dataset, NULL::INTEGER, 'FN', NULL::DOUBLE
FROM scored_docs WHERE doc_id NOT IN (SELECT doc_id FROM kept)""")

NB_CONFUSION_MATRIX = _with(PREDICTIONS_CTE, r"""
SELECT dataset, label, prediction, count(*)::BIGINT AS n FROM predictions GROUP BY ALL""")

TOP_K_ACCURACY = _with(PREDICTIONS_CTE, r"""
SELECT p.dataset, count(*)::BIGINT AS n_docs,
       sum(CASE WHEN p.prediction = p.label THEN 1 ELSE 0 END)::BIGINT AS n_top1,
       sum(CASE WHEN EXISTS (SELECT 1 FROM top3 t WHERE t.doc_id = p.doc_id AND t.class = p.label)
                THEN 1 ELSE 0 END)::BIGINT AS n_top3,
       sum(CASE WHEN p.prediction = p.label THEN 1 ELSE 0 END) / count(*) AS accuracy_top1,
       sum(CASE WHEN EXISTS (SELECT 1 FROM top3 t WHERE t.doc_id = p.doc_id AND t.class = p.label)
                THEN 1 ELSE 0 END) / count(*) AS accuracy_top3
FROM predictions p GROUP BY p.dataset""")

NB_CLASS_METRICS = _with(PREDICTIONS_CTE, r""",
roles AS (
  SELECT dataset, label AS class FROM predictions
  UNION SELECT dataset, prediction FROM predictions
),
counted AS (
  SELECT r.dataset, r.class,
         count(*) FILTER (WHERE p.label = r.class AND p.prediction = r.class)::BIGINT AS tp,
         count(*) FILTER (WHERE p.prediction = r.class AND p.label <> r.class)::BIGINT AS fp,
         count(*) FILTER (WHERE p.label = r.class AND p.prediction <> r.class)::BIGINT AS fn
  FROM roles r JOIN predictions p ON p.dataset = r.dataset GROUP BY r.dataset, r.class
),
rated AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM counted
)
SELECT dataset, class, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM rated""")

ROC_AUC = _with(r""",
per_score AS (
  SELECT class, score,
         sum(CASE WHEN label = class THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN label = class THEN 0 ELSE 1 END) AS q
  FROM scores WHERE dataset = 'test' GROUP BY class, score
),
ranked AS (
  SELECT *, sum(q) OVER (PARTITION BY class ORDER BY score
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
  FROM per_score
),
totals AS (
  SELECT class, sum(p)::BIGINT AS n_pos, sum(q)::BIGINT AS n_neg,
         sum(p * (coalesce(below, 0) + 0.5 * q)) AS wins
  FROM ranked GROUP BY class
)
SELECT class, n_pos, n_neg, wins / (n_pos * n_neg) AS auc FROM totals WHERE n_pos > 0 AND n_neg > 0""")

NB_PREDICT_NAMED = _with(PREDICTIONS_CTE, r""",
names AS (
  SELECT label::DOUBLE AS label, CASE WHEN count(DISTINCT category) = 1 THEN min(category) END AS category
  FROM label_index GROUP BY 1
)
SELECT p.doc_id, p.dataset, l.category AS label_category, n.category AS predicted_category,
       p.prediction = p.label AS correct
FROM predictions p LEFT JOIN names l ON l.label = p.label LEFT JOIN names n ON n.label = p.prediction""")


def _shared_documents(class_col: str) -> str:
    """Naive Bayes on the documents table with ``class_col`` as the class:
    train split by doc_id, test documents scored (dataset 'test')."""
    return "WITH" + r"""
docs AS (
  SELECT doc_id, coalesce(text, '') AS text, """ + class_col + r""" AS label,
         CASE WHEN ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
              THEN 'train' ELSE 'test' END AS split
  FROM documents
),""" + term_ctes("text", "docs") + "," + model_ctes(
        "train AS (SELECT doc_id, label FROM docs WHERE split = 'train' AND label IS NOT NULL),",
        "scored_docs AS (SELECT doc_id, label, 'test' AS dataset FROM docs WHERE split = 'test'),")


LANGUAGE_ID_NB = _shared_documents("lang") + PREDICTIONS_CTE + r"""
SELECT doc_id, label AS lang, prediction, share FROM predictions"""

SOURCE_OUTCOME_HISTOGRAM = _shared_documents("source") + r"""
SELECT outcome, round(confidence, 2)::DECIMAL(9,2) AS confidence, count(*)::BIGINT AS n
FROM outcomes GROUP BY ALL"""


COMPAT_CTES = r""",
compat_base AS (
  SELECT *, max(class) OVER (PARTITION BY doc_id) AS last_class FROM shared
),
head AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id, score ORDER BY class) AS dup
  FROM compat_base WHERE class < last_class
),
head_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, class) AS r
                 FROM head WHERE dup = 1)
  WHERE r <= 2
),
compat_cands AS (
  SELECT doc_id, dataset, label, class, score, share FROM head_kept
  UNION ALL
  SELECT b.doc_id, b.dataset, b.label, b.class, b.score, b.share FROM compat_base b
  WHERE b.class = b.last_class
    AND NOT EXISTS (SELECT 1 FROM head_kept k WHERE k.doc_id = b.doc_id AND k.score = b.score)
),
compat_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, class) AS rank FROM compat_cands
),
compat_walk AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY share DESC, class) AS walk
  FROM compat_cands WHERE share > 0.32
),
compat_outcomes AS (
  SELECT doc_id, dataset, walk AS rank, CASE WHEN class = label THEN 'TP' ELSE 'FP' END AS outcome,
         share AS confidence
  FROM (SELECT *, min(CASE WHEN class = label THEN walk END) OVER (PARTITION BY doc_id) AS hit
        FROM compat_walk)
  WHERE hit IS NULL OR walk <= hit
)"""

TOP_K_CLASSES_COMPAT = _with(COMPAT_CTES, r"""
SELECT doc_id, rank::INTEGER AS rank, class, score, share FROM compat_ranked""")

NB_EVALUATE_COMPAT = "WITH" + LINE_CTES + "," + term_ctes("value") + "," + MODEL_CTES + COMPAT_CTES + r"""
SELECT dataset, outcome, round(confidence, 2)::DECIMAL(9,2) AS confidence, count(*)::BIGINT AS n
FROM compat_outcomes GROUP BY ALL"""
