"""DuckDB SQL stating the results of the corpus jobs.

ISO-8859-1 decoding maps every byte to the character with that number; in
DuckDB it is spelled out byte by byte from the hex form of the content.
"""

_PATHS = r"""
WITH latest AS (
  SELECT path, arg_max(listed_at, listed_at) AS listed_at, arg_max(length, listed_at) AS length,
         arg_max(content, listed_at) AS content
  FROM corpus_files GROUP BY path
),
classified AS (
  SELECT path, listed_at, length, content,
         CASE WHEN len(string_split(substr(path, 14), '/')) >= 2
              THEN string_split(substr(path, 14), '/')[1] END AS category,
         CASE WHEN NOT starts_with(path, '/data/groups/') THEN 'outside'
              WHEN len(string_split(substr(path, 14), '/')) = 1 THEN 'loose'
              WHEN len(string_split(substr(path, 14), '/')) > 2 THEN 'nested'
              WHEN starts_with(string_split(substr(path, 14), '/')[2], '.')
                OR starts_with(string_split(substr(path, 14), '/')[2], '_') THEN 'hidden'
              WHEN content IS NULL THEN 'unreadable'
              WHEN octet_length(content) = 0 THEN 'empty'
              ELSE 'kept' END AS status
  FROM latest
)"""

CORPUS_INVENTORY = _PATHS + r""",
versions AS (
  SELECT c.category, c.status, count(DISTINCT f.listed_at)::BIGINT AS n_versions
  FROM classified c JOIN corpus_files f USING (path) GROUP BY ALL
)
SELECT c.category, c.status, count(*)::BIGINT AS n_paths, coalesce(sum(c.length), 0)::BIGINT AS n_bytes,
       any_value(v.n_versions) AS n_versions
FROM classified c JOIN versions v ON v.category IS NOT DISTINCT FROM c.category AND v.status = c.status
GROUP BY c.category, c.status"""

BUILD_LABEL_INDEX = _PATHS + r"""
SELECT row_number() OVER (ORDER BY category COLLATE "C")::BIGINT AS label, category
FROM (SELECT DISTINCT category FROM classified WHERE status = 'kept')"""

ENCODE_LABELS = _PATHS + r""",
idx AS (
  SELECT row_number() OVER (ORDER BY category COLLATE "C")::BIGINT AS label, category
  FROM (SELECT DISTINCT category FROM classified WHERE status = 'kept')
)
SELECT c.path, c.category, i.label FROM classified c JOIN idx i USING (category) WHERE c.status = 'kept'"""


_KEPT = _PATHS + r""",
kept AS (
  SELECT path, category,
         array_to_string([chr(('0x' || substr(hex(content), 2 * i + 1, 2))::INTEGER)
                          for i in range(octet_length(content))], '') AS text
  FROM classified WHERE status = 'kept'
),
idx AS (
  SELECT row_number() OVER (ORDER BY category COLLATE "C")::BIGINT AS label, category
  FROM (SELECT DISTINCT category FROM kept)
)"""

READ_CORPUS_DIR = _KEPT + r"""
SELECT path, category, text FROM kept"""

STRIP_LINE_BREAKS = _KEPT + r"""
SELECT path, regexp_replace(text, '[\r\n]+', ' ', 'g') AS text FROM kept"""

PREPARE_CORPUS = _KEPT + r"""
SELECT k.path, k.category, i.label,
       i.label::VARCHAR || '|||' || regexp_replace(k.text, '[\r\n]+', ' ', 'g') AS line
FROM kept k JOIN idx i USING (category)"""

WRITE_LABELED_LINES = "SELECT line FROM (" + PREPARE_CORPUS + ")"

WRITE_LABEL_INDEX = BUILD_LABEL_INDEX
