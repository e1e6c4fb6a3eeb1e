"""DuckDB SQL stating the results of the post jobs, computed in batch over
the whole post table (a stream read to its end gives the same rows)."""

MERGE_POST_LABELS = r"""
SELECT post_id, category, labeled_at, labeler FROM (
  SELECT post_id, lower(trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS category, labeled_at, labeler,
         row_number() OVER (PARTITION BY post_id
                            ORDER BY labeled_at DESC, (category IS NULL),
                                     lower(trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) COLLATE "C", labeler COLLATE "C") AS r
  FROM post_labels)
WHERE r = 1 AND category IS NOT NULL"""

STREAM_DEDUPE_POSTS = r"""
SELECT post_id, arg_min(posted_at, received_at) AS posted_at, arg_min(subject, received_at) AS subject,
       min(received_at) AS first_received_at, count(*)::BIGINT AS deliveries,
       (epoch_us(min(received_at)) - epoch_us(arg_min(posted_at, received_at))) / 1e6 AS delay_seconds
FROM post_stream GROUP BY post_id"""

from lexiclass.plans.nb_reports_sql import LINE_CTES, model_ctes, term_ctes

_POSTS = "WITH" + LINE_CTES + r""",
posts AS (
  SELECT post_id, arg_min(posted_at, received_at) AS posted_at,
         arg_min(coalesce(body, ''), received_at) AS body
  FROM post_stream GROUP BY post_id
),
term_input AS (
  SELECT 'L' || doc_id::VARCHAR AS doc_id, text FROM usable WHERE file = 'out'
  UNION ALL SELECT 'P' || post_id::VARCHAR, body FROM posts
),""" + term_ctes("text", "term_input") + "," + model_ctes(
    "train AS (SELECT 'L' || doc_id::VARCHAR AS doc_id, label FROM usable WHERE file = 'out'),",
    "scored_docs AS (SELECT 'P' || post_id::VARCHAR AS doc_id, NULL::DOUBLE AS label, "
    "'post' AS dataset FROM posts),") + r""",
names AS (
  SELECT label::DOUBLE AS label, CASE WHEN count(DISTINCT category) = 1 THEN min(category) END AS category
  FROM label_index GROUP BY 1
),
predicted AS (
  SELECT substr(s.doc_id, 2)::BIGINT AS post_id, s.class AS predicted_label, s.share
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, class) AS r FROM shared) s
  WHERE s.r = 1
),
classified AS (
  SELECT p.post_id, o.posted_at, p.predicted_label, p.share, n.category
  FROM predicted p JOIN posts o USING (post_id) LEFT JOIN names n ON n.label = p.predicted_label
)"""

CLASSIFY_POST_STREAM = _POSTS + r"""
SELECT post_id, posted_at, predicted_label, share, category FROM classified"""

SUGGEST_POST_CLASSES = _POSTS + r"""
SELECT substr(k.doc_id, 2)::BIGINT AS post_id, k.rank::INTEGER AS rank, k.class AS label,
       n.category, k.share
FROM kept k LEFT JOIN names n ON n.label = k.class"""

STREAM_CLASS_VOLUME_HOURLY = _POSTS + r"""
SELECT date_trunc('hour', posted_at) AS hour, category, count(*)::BIGINT AS n_posts
FROM classified GROUP BY ALL"""

STREAM_ACCURACY = _POSTS + r""",
current_labels AS (""" + MERGE_POST_LABELS + r"""),
index_names AS (SELECT DISTINCT lower(trim(category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS category FROM label_index)
SELECT l.category, count(*)::BIGINT AS n_labeled,
       count(*) FILTER (WHERE lower(trim(c.category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = l.category)::BIGINT AS n_correct,
       count(*) FILTER (WHERE lower(trim(c.category, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = l.category) / count(*) AS accuracy
FROM current_labels l JOIN index_names USING (category) JOIN classified c USING (post_id)
GROUP BY l.category"""

LABELER_OVERRIDES = r"""
WITH labels AS (SELECT DISTINCT * FROM post_labels),
last_by AS (SELECT post_id, labeler, max(labeled_at) AS last_at FROM labels GROUP BY ALL),
marked AS (
  SELECT l.labeler, EXISTS (SELECT 1 FROM last_by b WHERE b.post_id = l.post_id
                            AND b.labeler <> l.labeler AND b.last_at > l.labeled_at) AS overridden
  FROM labels l
)
SELECT labeler, count(*)::BIGINT AS n_labels, count(*) FILTER (WHERE overridden)::BIGINT AS n_overridden,
       count(*) FILTER (WHERE overridden) / count(*) AS override_rate
FROM marked GROUP BY labeler"""

STREAM_LATE_ARRIVALS = r"""
SELECT posted_at::DATE AS day, count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE delay_seconds > 3600)::BIGINT AS n_late,
       max(delay_seconds) AS max_delay_seconds
FROM (""" + STREAM_DEDUPE_POSTS + r""") GROUP BY 1"""
