"""DuckDB SQL that restates the feed readings, shared by the reference SQL of the jobs.

The views `gkg_lines`, `feed_files`, `news_sources` and `load_log` are the feed tables. Each
constant is a list of common table expressions, meant to open a `WITH` clause.
"""

# Valid stamps: exactly 14 digits forming a real date-time.
STAMP_OK = "regexp_full_match({s}, '[0-9]{{14}}') AND try_strptime({s}, '%Y%m%d%H%M%S') IS NOT NULL"

# Plain reading of all-feed-file lines (`*.gkg.csv`): tab split, at least 24 fields, exact stamp.
ARTICLE_RECORDS_CTE = """
plain AS (
  SELECT file_path, line_no, line, string_split(line, chr(9)) AS f
  FROM gkg_lines WHERE ends_with(file_path, '.gkg.csv')
), recs AS (
  SELECT file_path, line_no, line, f,
         strptime(f[2], '%Y%m%d%H%M%S') AS ts,
         timezone('UTC', strptime(f[2], '%Y%m%d%H%M%S')) AS event_time,
         CAST(strptime(f[2], '%Y%m%d%H%M%S') AS DATE) AS date
  FROM plain
  WHERE len(f) >= 24 AND """ + STAMP_OK.format(s="f[2]") + """
), rec_topics AS (
  SELECT file_path, line_no, date, ts, event_time, f, u.topic
  FROM recs, unnest(list_distinct(list_filter(
         list_transform(string_split(f[24], ';'), lambda e: split_part(e, ',', 1)),
         lambda n: n <> ''))) AS u(topic)
), article_counts AS (
  SELECT date, topic, count(*) AS count FROM rec_topics GROUP BY date, topic
)"""

# CSV reading of English quarter-hour lines (`*500.gkg.csv`): a field opening with '"' runs to the
# next '"' followed by a tab or the line end, else to the line end, swallowing later fields.
MENTION_RECORDS_CTE = """
raw AS (
  SELECT file_path, line_no, line, string_split(line, chr(9)) AS f
  FROM gkg_lines WHERE ends_with(file_path, '500.gkg.csv') AND line <> ''
), q AS (
  SELECT *, list_position(list_transform(f, lambda x: starts_with(x, '"')), true) AS qpos FROM raw
), cut AS (
  SELECT *,
    CASE WHEN qpos IS NULL THEN NULL
         ELSE length(array_to_string(f[1:qpos - 1], chr(9))) + CASE WHEN qpos > 1 THEN 1 ELSE 0 END
    END AS qstart
  FROM q
), spans AS (
  SELECT *, substr(line, qstart + 2) AS after_quote FROM cut
), closed AS (
  SELECT *,
    CASE WHEN qpos IS NULL THEN NULL
         WHEN strpos(after_quote, '"' || chr(9)) > 0 THEN strpos(after_quote, '"' || chr(9))
         WHEN ends_with(after_quote, '"') THEN length(after_quote)
         ELSE 0 END AS qclose
  FROM spans
), fields AS (
  SELECT file_path, line_no,
    CASE WHEN qpos IS NULL THEN f
         WHEN qclose = 0 THEN list_concat(f[1:qpos - 1], [after_quote])
         WHEN qclose >= length(after_quote) THEN list_concat(f[1:qpos - 1], [substr(after_quote, 1, qclose - 1)])
         ELSE list_concat(f[1:qpos - 1], [substr(after_quote, 1, qclose - 1)],
                          string_split(substr(after_quote, qclose + 2), chr(9)))
    END AS g
  FROM closed
), typed AS (
  SELECT file_path, line_no,
    nullif(g[1], '') AS record_id,
    CASE WHEN """ + STAMP_OK.format(s="g[2]") + """
         THEN CAST(strptime(g[2], '%Y%m%d%H%M%S') AS DATE) END AS day,
    CASE WHEN regexp_full_match(g[3], '[+-]?[0-9]+') THEN try_cast(g[3] AS INTEGER) END AS collection_id,
    nullif(g[24], '') AS all_names
  FROM fields
), mentions AS (
  SELECT day AS date, split_part(e, ',', 1) AS topic
  FROM typed, unnest(string_split(all_names, ';')) AS u(e)
  WHERE day IS NOT NULL AND all_names IS NOT NULL
), mention_counts AS (
  SELECT date, topic, count(*) AS count FROM mentions GROUP BY date, topic
)"""
