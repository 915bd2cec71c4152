"""The log parsing rules written as plain SQL (DuckDB dialect).

Each report module states its result as a SQL query built from these common
table expressions, over tables registered under their own names. The SQL is
a second, independent statement of what each report computes; the test suite
checks the Spark plans against it.
"""

# Strip every character up to U+0020 from both ends of a string.
JTRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def jtrim(x: str) -> str:
    return JTRIM.format(x=x)


def jsplit(x: str, sep: str) -> str:
    """Split dropping trailing empty fields ('' -> [''], separators only -> [])."""
    return (
        f"CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, {sep}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({x}, {sep}), {sep}) END"
    )


# Cookie log: fields, cookies of lines with a field, and visits.
COOKIE_CTES = f"""
cl_parsed AS (
  SELECT line_id, file, line, {jsplit('line', 'chr(9)')} AS f FROM cookie_lines
),
cl_keys AS (
  SELECT {jtrim('f[1]')} AS cookie FROM cl_parsed WHERE len(f) >= 1
),
cl_days AS (
  SELECT {jtrim('f[1]')} AS cookie, {jtrim('f[2]')} AS day FROM cl_parsed WHERE len(f) >= 2
),
cl_visits AS (
  SELECT cookie, try_strptime(day, '%Y-%m-%d')::DATE AS day FROM cl_days
  WHERE cookie <> '' AND regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
)"""

# Connection log: lines with a cookie, a valid time and an address.
CONNECTION_CTES = f"""
cn_parsed AS (SELECT string_split(line, chr(9)) AS f FROM connection_lines),
cn_fields AS (SELECT {jtrim('f[1]')} AS cookie, {jtrim('f[2]')} AS t, {jtrim('f[3]')} AS ip FROM cn_parsed WHERE len(f) >= 3),
connections AS (
  SELECT cookie, try_strptime(t, '%Y%m%d%H%M%S') AS ts, ip FROM cn_fields
  WHERE cookie <> '' AND ip NOT IN ('', '-') AND regexp_full_match(t, '[0-9]{{14}}')
    AND try_strptime(t, '%Y%m%d%H%M%S') IS NOT NULL
)"""

# Impression log: parsed lines, wide lines (>= 26 fields) and distinct impressions.
IMPRESSION_CTES = f"""
il_trimmed AS (
  SELECT line_id, file, received, line, {jtrim('line')} AS tline FROM impression_lines
),
il_parsed AS (
  SELECT *, {jsplit('tline', "','")} AS f FROM il_trimmed
),
il_wide AS (
  SELECT *, f[1] AS cookie, f[13] AS event_time, f[23] AS media_id, f[26] AS place_id,
         CASE WHEN regexp_full_match(f[13], '[0-9]{{14}}') THEN try_strptime(f[13], '%Y%m%d%H%M%S') END AS ts
  FROM il_parsed WHERE len(f) >= 26
),
il_imps AS (
  SELECT f[1] AS cookie, f[2] AS ip, f[14] AS event_type, f[15] AS campaign, f[19] AS win_price,
         f[23] AS media_id, f[26] AS place_id, ts, ts::DATE AS day, date_trunc('hour', ts) AS hour
  FROM (SELECT DISTINCT tline, f, ts FROM il_wide WHERE ts IS NOT NULL)
)"""

# Integer pairs: first two tokens and their validity.
PAIR_CTES = r"""
pl_tok AS (
  SELECT line_id, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM pair_lines
),
pl_parsed AS (
  SELECT line_id, t[1] AS t0, t[2] AS t1,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN try_cast(t[1] AS INTEGER) END AS k,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN try_cast(t[2] AS INTEGER) END AS v
  FROM pl_tok
),
pl_status AS (
  SELECT *, CASE WHEN (t0 IS NOT NULL AND k IS NULL) OR (t1 IS NOT NULL AND v IS NULL) THEN 'malformed'
                 WHEN t1 IS NULL THEN 'incomplete' ELSE 'ok' END AS status
  FROM pl_parsed
),
pl_pairs AS (SELECT k, v FROM pl_status WHERE status = 'ok')"""

# Free text: non-empty words of each line.
WORD_CTES = f"""
tl_words AS (
  SELECT line_id, file, line,
         list_filter(string_split({jtrim('line')}, ' '), lambda x: x <> '') AS w
  FROM text_lines
),
tl_tokens AS (SELECT line_id, file, unnest(w) AS word FROM tl_words)"""

# Keyed table profiles: current cell of each (row_key, family, qualifier).
CELL_CTES = """
cv_current AS (
  SELECT row_key, family, qualifier, ts, value FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)
