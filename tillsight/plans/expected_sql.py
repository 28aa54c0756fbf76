"""DuckDB SQL stating the expected result of the exact jobs in ``jobs``.

Each constant is one query over the input tables registered as views under
their own names (``states``, ``loyalty``, ``trx_lines``, ``branches``,
``first_names``), for the standard yearly run: as of 2025-01-01 00:00:00 over
lines from 2024-01-01 00:00:00 to 2024-12-31 00:00:00.  Tests run the Spark job
and the SQL on the same tables and compare.  Jobs whose result is not fixed
exactly (K-Means, approximate sketches, input-order choices) have no entry.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
START = "TIMESTAMP '2024-01-01 00:00:00'"
END = "TIMESTAMP '2024-12-31 00:00:00'"


def _days(earlier: str, later: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000) AS BIGINT)"


def _stamp(col: str) -> str:
    """Creation/change text to a timestamp: four layouts, anything else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S.%g') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d') END"
    )


def _dob(col: str) -> str:
    part = lambda i: f"split_part({col}, '/', {i})"
    slash_month_first = f"try_strptime({part(3)} || '-' || lpad({part(1)}, 2, '0') || '-' || lpad({part(2)}, 2, '0'), '%Y-%m-%d')"
    slash_day_first = f"try_strptime({part(3)} || '-' || lpad({part(2)}, 2, '0') || '-' || lpad({part(1)}, 2, '0'), '%Y-%m-%d')"
    return (
        f"CAST(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN "
        f"CASE WHEN CAST({part(1)} AS INTEGER) > 12 THEN {slash_day_first} ELSE {slash_month_first} END "
        f"END AS DATE)"
    )


def _age(dob: str) -> str:
    d = _dob(dob)
    return (f"CAST(2025 - year({d}) - CASE WHEN 101 < month({d}) * 100 + day({d}) THEN 1 ELSE 0 END AS INTEGER)")


_CASED = "\\p{Lu}\\p{Ll}\\p{Lt}"


def _title(col: str) -> str:
    """Title case per maximal run of cased letters (a word-final sigma lower-cases to 'ς')."""
    piece = (f"CASE WHEN regexp_full_match(x, '[{_CASED}]+') "
             f"THEN upper(x[1]) || regexp_replace(lower(x[2:]), 'σ$', 'ς') ELSE x END")
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({col}, '([{_CASED}]+|[^{_CASED}]+)'), lambda x: {piece}), '') END")


_WS = "\\s\\p{Z}\\x{0B}\\x{85}"


def _first_token(col: str) -> str:
    return f"NULLIF(lower(regexp_extract({col}, '[^{_WS}]+')), '')"


def _branch_text(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"
    return f"CASE WHEN {trimmed} = '' THEN NULL ELSE regexp_replace({trimmed}, '\\.0$', '') END"


def _line_value(prefix: str = "") -> str:
    p = prefix
    return (f"CASE WHEN {p}sale_value IS NULL OR isnan({p}sale_value) OR {p}qty IS NULL THEN NULL "
            f"WHEN {p}trx_type = 'Refund' THEN -({p}sale_value * {p}qty) ELSE {p}sale_value * {p}qty END")


def _money_sum(col: str) -> str:
    return f"COALESCE(CAST(sum(CAST({col} AS DECIMAL(18,6))) AS DOUBLE), 0.0)"


CLEAN_CTE = f"""clean AS (
  SELECT DISTINCT loyalty_account AS customer_id, date, trx_type, sale_value, qty, transaction_id, branch,
         {_line_value()} AS line_value
  FROM trx_lines
  WHERE date >= {START} AND date <= {END} AND trx_type IN ('Sale', 'Refund'))"""

_GENDER = f"""CASE WHEN tok IN ('ms', 'mrs', 'miss') THEN 'female' WHEN tok IN ('mr') THEN 'male'
         WHEN fn.gender IN ('female', 'mostly_female') THEN 'female'
         WHEN fn.gender IN ('male', 'mostly_male') THEN 'male' ELSE 'unknown' END"""

MASTER_LATEST_CTE = f"""master_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY customer_id ORDER BY ({_stamp('updatedAt')}) IS NULL,
           {_stamp('updatedAt')} DESC, name NULLS FIRST, dob NULLS FIRST, brand NULLS FIRST,
           createdAt NULLS FIRST, updatedAt NULLS FIRST, email NULLS FIRST, phone NULLS FIRST) AS rn
    FROM states s WHERE NOT coalesce(starts_with(name, 'Test User'), false)) WHERE rn = 1)"""

PROFILES_CTE = f"""{MASTER_LATEST_CTE},
master_profiles AS (
  SELECT m.customer_id, 'master' AS source, {_title('m.name')} AS name, m.email, m.phone,
         {_branch_text('m.brand')} AS branch_no, {_GENDER} AS predicted_gender, {_age('m.dob')} AS age,
         {_stamp('m.createdAt')} AS created_at
  FROM (SELECT *, {_first_token('name')} AS tok FROM master_latest) m
  LEFT JOIN first_names fn ON fn.first_name = m.tok),
loyalty_profiles AS (
  SELECT account_no AS customer_id, 'loyalty' AS source, NULL::VARCHAR AS name, NULL::VARCHAR AS email,
         NULL::VARCHAR AS phone, NULL::VARCHAR AS branch_no, NULL::VARCHAR AS predicted_gender,
         NULL::INTEGER AS age, min({_stamp('createdAt')}) AS created_at
  FROM loyalty WHERE account_no NOT IN (SELECT customer_id FROM master_latest)
  GROUP BY account_no),
profiles AS (
  SELECT *, {_days('created_at', AS_OF)} AS loyalty_days
  FROM (SELECT * FROM master_profiles UNION ALL SELECT * FROM loyalty_profiles))"""

LINE_METRICS_CTE = f"""line_metrics AS (
  SELECT customer_id, max(date) AS last_date, min(date) AS first_date, count(*) AS lines,
         {_days('max(date)', AS_OF)} AS recency,
         count(DISTINCT transaction_id) AS frequency,
         {_money_sum('line_value')} AS monetary
  FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

METRICS_CTE = f"""{CLEAN_CTE},
{PROFILES_CTE},
{LINE_METRICS_CTE},
metrics AS (
  SELECT lm.customer_id, lm.recency, lm.frequency, lm.monetary, CAST(p.loyalty_days AS DOUBLE) AS loyalty_days
  FROM line_metrics lm LEFT JOIN profiles p USING (customer_id))"""

SCORES_CTE = f"""{METRICS_CTE},
filled AS (
  SELECT customer_id, recency, frequency, monetary,
         coalesce(loyalty_days, (SELECT median(loyalty_days) FROM metrics)) AS loyalty_days,
         loyalty_days IS NULL AS imputed
  FROM metrics),
scored0 AS (
  SELECT *,
    CAST(CASE WHEN recency <= 30 THEN 4 WHEN recency <= 90 THEN 3 WHEN recency <= 180 THEN 2 ELSE 1 END AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency >= 4 THEN 4 WHEN frequency = 3 THEN 3 WHEN frequency = 2 THEN 2 ELSE 1 END AS INTEGER) AS f_score,
    CAST(CASE WHEN monetary >= 500 THEN 4 WHEN monetary >= 200 THEN 3 WHEN monetary >= 50 THEN 2 ELSE 1 END AS INTEGER) AS m_score,
    CAST(CASE WHEN loyalty_days >= 200 THEN 4 WHEN loyalty_days >= 120 THEN 3 WHEN loyalty_days >= 60 THEN 2 ELSE 1 END AS INTEGER) AS l_score
  FROM filled),
scored AS (
  SELECT *, CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm_score,
         CAST(r_score + f_score + m_score + l_score AS INTEGER) AS total_score,
         CASE WHEN (r_score >= 3 AND f_score >= 3 AND m_score >= 3) OR r_score + f_score + m_score + l_score >= 15 THEN 'High Value'
              WHEN (f_score >= 3 OR l_score >= 3) AND r_score >= 2 THEN 'Active'
              WHEN (m_score >= 2 OR f_score >= 2) AND r_score <= 2 THEN 'Infrequent'
              ELSE 'Inactive' END AS segment
  FROM scored0)"""

BRANCH_COUNTS_CTE = """branch_counts AS (
  SELECT customer_id, branch, count(*) AS lines FROM clean
  WHERE customer_id IS NOT NULL AND branch IS NOT NULL GROUP BY customer_id, branch)"""

BRANCH_CTE = f"""lookup AS (
  SELECT CAST(no AS VARCHAR) AS branch_no, min(name) AS branch_name FROM branches WHERE no IS NOT NULL GROUP BY no),
{BRANCH_COUNTS_CTE},
home AS (
  SELECT customer_id, arg_min(branch, (-lines, branch)) AS branch, max(lines) AS lines
  FROM branch_counts GROUP BY customer_id),
attached AS (
  SELECT m.customer_id, p.branch_no, l.branch_name
  FROM metrics m LEFT JOIN profiles p USING (customer_id) LEFT JOIN lookup l ON l.branch_no = p.branch_no),
backfilled AS (
  SELECT a.customer_id, a.branch_no, coalesce(a.branch_name, hl.branch_name) AS branch_name,
         CASE WHEN a.branch_name IS NOT NULL THEN 'master' WHEN hl.branch_name IS NOT NULL THEN 'inferred' END AS branch_source
  FROM attached a LEFT JOIN home h USING (customer_id)
  LEFT JOIN lookup hl ON hl.branch_no = CAST(h.branch AS VARCHAR))"""

RULES_ONLY_CTE = f"""{SCORES_CTE},
{BRANCH_CTE},
customers AS (
  SELECT s.customer_id, s.recency, s.frequency, s.monetary, s.loyalty_days, s.r_score, s.f_score, s.m_score,
         s.l_score, s.rfm_score, s.total_score, s.segment, p.name, p.email, p.phone, p.branch_no,
         p.predicted_gender, p.age, b.branch_name
  FROM scored s LEFT JOIN profiles p USING (customer_id) LEFT JOIN backfilled b USING (customer_id))"""

_LINE_COLS = "loyalty_account, date, trx_type, sale_value, qty, transaction_id, branch, loaded_at"

EXPECTED_SQL: dict[str, str] = {
    "filter_date_range": f"SELECT * FROM trx_lines WHERE date >= {START} AND date <= {END}",
    "filter_transaction_types": "SELECT * FROM trx_lines WHERE trx_type IN ('Sale', 'Refund')",
    "dedup_trx_lines": ("SELECT loyalty_account, date, trx_type, sale_value, qty, transaction_id, branch, "
                        "min(loaded_at) AS loaded_at FROM trx_lines GROUP BY ALL"),
    "line_values": f"SELECT {_LINE_COLS}, {_line_value()} AS line_value FROM trx_lines",
    "clean_trx_lines": f"WITH {CLEAN_CTE} SELECT * FROM clean",
    "quarantine_bad_lines": f"""SELECT * FROM (SELECT {_LINE_COLS},
        CASE WHEN date IS NULL THEN 'no_date'
             WHEN trx_type IS NULL OR trx_type NOT IN ('Sale', 'Refund', 'Void') THEN 'bad_type'
             WHEN sale_value IS NULL OR isnan(sale_value) THEN 'no_value'
             WHEN qty IS NULL THEN 'no_qty' WHEN loyalty_account IS NULL THEN 'anonymous'
             WHEN transaction_id IS NULL THEN 'no_receipt' END AS reason FROM trx_lines) WHERE reason IS NOT NULL""",
    "exclude_test_users": "SELECT * FROM states WHERE NOT coalesce(starts_with(name, 'Test User'), false)",
    "dedup_customer_master": f"""WITH {MASTER_LATEST_CTE.replace("FROM states s WHERE NOT coalesce(starts_with(name, 'Test User'), false)", "FROM states s")}
        SELECT customer_id, name, dob, brand, createdAt, updatedAt, email, phone FROM master_latest""",
    "title_case_names": f"SELECT customer_id, name, {_title('name')} AS name_title FROM states",
    "predict_gender": f"""SELECT s.customer_id, s.name, {_GENDER} AS predicted_gender
        FROM (SELECT *, {_first_token('name')} AS tok FROM states) s LEFT JOIN first_names fn ON fn.first_name = s.tok""",
    "customer_age": f"SELECT customer_id, dob, {_age('dob')} AS age FROM states",
    "parse_customer_dates": f"""SELECT 'master' AS source, customer_id, {_stamp('createdAt')} AS created_at,
            {_stamp('updatedAt')} AS updated_at FROM states
        UNION ALL SELECT 'loyalty', account_no, {_stamp('createdAt')}, {_stamp('updatedAt')} FROM loyalty""",
    "normalize_branch_no": f"SELECT customer_id, brand, {_branch_text('brand')} AS branch_no FROM states",
    "customer_profiles": f"""WITH {PROFILES_CTE} SELECT customer_id, source, name, email, phone, branch_no,
        predicted_gender, age, created_at, loyalty_days FROM profiles""",
    "customer_directory": f"""WITH {MASTER_LATEST_CTE},
        enrolled AS (SELECT account_no AS customer_id, min({_stamp('createdAt')}) AS created_at FROM loyalty GROUP BY 1)
        SELECT coalesce(m.customer_id, e.customer_id) AS customer_id, m.customer_id IS NOT NULL AS in_master,
               e.customer_id IS NOT NULL AS in_loyalty,
               CASE WHEN m.customer_id IS NOT NULL THEN 'master' ELSE 'loyalty' END AS source,
               CASE WHEN m.customer_id IS NOT NULL THEN {_stamp('m.createdAt')} ELSE e.created_at END AS created_at
        FROM master_latest m FULL JOIN enrolled e ON m.customer_id = e.customer_id""",
    "rfm_metrics": f"WITH {METRICS_CTE} SELECT * FROM metrics",
    "recency_per_customer": f"WITH {CLEAN_CTE}, {LINE_METRICS_CTE} SELECT customer_id, last_date, recency FROM line_metrics",
    "frequency_per_customer": f"WITH {CLEAN_CTE}, {LINE_METRICS_CTE} SELECT customer_id, frequency FROM line_metrics",
    "monetary_per_customer": f"WITH {CLEAN_CTE}, {LINE_METRICS_CTE} SELECT customer_id, monetary FROM line_metrics",
    "fill_score_inputs": f"WITH {SCORES_CTE} SELECT customer_id, recency, frequency, monetary, loyalty_days, imputed FROM filled",
    "impute_median_features": f"""WITH {METRICS_CTE}
        SELECT customer_id,
          CAST(coalesce(recency, (SELECT median(recency) FROM metrics)) AS DOUBLE) AS recency,
          CAST(coalesce(frequency, (SELECT median(frequency) FROM metrics)) AS DOUBLE) AS frequency,
          CAST(coalesce(monetary, (SELECT median(monetary) FROM metrics)) AS DOUBLE) AS monetary,
          CAST(coalesce(loyalty_days, (SELECT median(loyalty_days) FROM metrics)) AS DOUBLE) AS loyalty_days
        FROM metrics""",
    "tenure_fill_report": f"""WITH {METRICS_CTE} SELECT count(*) AS customers, median(loyalty_days) AS median_tenure,
        count(*) - count(loyalty_days) AS imputed FROM metrics""",
    "rfm_scores": f"""WITH {SCORES_CTE} SELECT customer_id, recency, frequency, monetary, loyalty_days,
        r_score, f_score, m_score, l_score, rfm_score, total_score FROM scored""",
    "rule_segments": f"""WITH {SCORES_CTE} SELECT customer_id, r_score, f_score, m_score, l_score, total_score,
        segment FROM scored""",
    "score_grid": f"""WITH {SCORES_CTE} SELECT r_score, f_score, m_score, l_score, any_value(rfm_score) AS rfm_score,
        any_value(total_score) AS total_score, any_value(segment) AS segment, count(*) AS customers
        FROM scored GROUP BY r_score, f_score, m_score, l_score""",
    "segment_distribution": f"""WITH {SCORES_CTE}, c AS (SELECT segment, count(*) AS count FROM scored GROUP BY segment)
        SELECT segment, count, round_even(count / (SELECT sum(count) FROM c) * 100.0 * 100.0, 0) / 100.0 AS pct FROM c
        ORDER BY CASE segment WHEN 'High Value' THEN 0 WHEN 'Active' THEN 1 WHEN 'Infrequent' THEN 2 ELSE 3 END""",
    "segment_spend_summary": f"""WITH {SCORES_CTE} SELECT segment, count(*) AS customers, {_money_sum('monetary')} AS total_monetary,
        avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
        avg(loyalty_days) AS avg_loyalty_days FROM scored GROUP BY segment""",
    "top_customers_by_spend": f"""WITH {SCORES_CTE} SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS rank,
        customer_id, monetary, frequency, segment FROM scored ORDER BY monetary DESC, customer_id LIMIT 100""",
    "unknown_customers": f"""WITH {CLEAN_CTE}, {LINE_METRICS_CTE}
        SELECT customer_id, lines, monetary, first_date, last_date FROM line_metrics
        WHERE customer_id NOT IN (SELECT customer_id FROM states WHERE customer_id IS NOT NULL)
          AND customer_id NOT IN (SELECT account_no FROM loyalty WHERE account_no IS NOT NULL)""",
    "branch_lookup": "SELECT CAST(no AS VARCHAR) AS branch_no, min(name) AS branch_name FROM branches WHERE no IS NOT NULL GROUP BY no",
    "attach_branch_name": f"WITH {METRICS_CTE}, {BRANCH_CTE} SELECT * FROM attached",
    "branch_line_counts": f"WITH {CLEAN_CTE}, {BRANCH_COUNTS_CTE} SELECT * FROM branch_counts",
    "home_branch": f"WITH {METRICS_CTE}, {BRANCH_CTE} SELECT * FROM home",
    "unresolved_branch_lines": f"""WITH {METRICS_CTE}, {BRANCH_CTE} SELECT * FROM clean
        WHERE customer_id IN (SELECT customer_id FROM attached WHERE branch_name IS NULL)""",
    "backfill_branch_name": f"WITH {METRICS_CTE}, {BRANCH_CTE} SELECT * FROM backfilled",
    "branch_name_sources": f"""WITH {METRICS_CTE}, {BRANCH_CTE},
        src(source) AS (VALUES ('master'), ('inferred'), ('none'))
        SELECT src.source, count(b.customer_id) AS customers FROM src
        LEFT JOIN backfilled b ON coalesce(b.branch_source, 'none') = src.source GROUP BY src.source""",
    "segment_customers_rules_only": f"WITH {RULES_ONLY_CTE} SELECT * FROM customers",
    "segment_counts": f"""WITH {RULES_ONLY_CTE} SELECT segment, count(*) AS count, '2025-01-01 00:00:00' AS timestamp
        FROM customers GROUP BY segment ORDER BY count DESC, segment""",
    "segment_demographics": f"""WITH {RULES_ONLY_CTE} SELECT segment, predicted_gender,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24'
             WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
             WHEN age <= 64 THEN '55-64' ELSE '65+' END AS age_band, count(*) AS customers
        FROM customers GROUP BY ALL""",
    "branch_segment_mix": f"""WITH {RULES_ONLY_CTE}, pairs AS (SELECT branch_name, segment, count(*) AS customers FROM customers GROUP BY ALL)
        SELECT branch_name, segment, customers,
               customers / sum(customers) OVER (PARTITION BY branch_name) AS share FROM pairs""",
    "preview_customers": f"WITH {RULES_ONLY_CTE} SELECT * FROM customers ORDER BY customer_id LIMIT 5",
    "input_audit": f"""WITH {METRICS_CTE}
        SELECT 'states' AS stage, (SELECT count(*) FROM states) AS rows
        UNION ALL SELECT 'loyalty', (SELECT count(*) FROM loyalty)
        UNION ALL SELECT 'trx_lines', (SELECT count(*) FROM trx_lines)
        UNION ALL SELECT 'branches', (SELECT count(*) FROM branches)
        UNION ALL SELECT 'lines_in_range', (SELECT count(*) FROM trx_lines WHERE date >= {START} AND date <= {END})
        UNION ALL SELECT 'lines_retained', (SELECT count(*) FROM clean)
        UNION ALL SELECT 'customers_out', (SELECT count(*) FROM metrics)""",
    "late_arrival_report": f"""SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS lines,
        count(*) FILTER (WHERE date IS NULL) AS undated,
        count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(date) > 48 * 3600000000) AS late_lines,
        max({_days('date', 'loaded_at')}) AS max_delay_days FROM trx_lines GROUP BY 1""",
    "standardize_features": f"""WITH {METRICS_CTE},
        f AS (SELECT customer_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency, monetary,
                     coalesce(loyalty_days, (SELECT median(loyalty_days) FROM metrics)) AS loyalty_days FROM metrics),
        st AS (SELECT avg(recency) mr, stddev_pop(recency) sr, avg(frequency) mf, stddev_pop(frequency) sf,
                      avg(monetary) mm, stddev_pop(monetary) sm, avg(loyalty_days) ml, stddev_pop(loyalty_days) sl FROM f)
        SELECT customer_id,
          CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS z_recency,
          CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS z_frequency,
          CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS z_monetary,
          CASE WHEN sl > 0 THEN (loyalty_days - ml) / sl ELSE 0.0 END AS z_loyalty_days
        FROM f, st""",
    "rank_and_label_clusters": f"""WITH {METRICS_CTE},
        f AS (SELECT customer_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency, monetary,
                     coalesce(loyalty_days, (SELECT median(loyalty_days) FROM metrics)) AS loyalty_days,
                     CAST(customer_id % 5 AS INTEGER) AS cluster FROM metrics),
        c AS (SELECT cluster, avg(recency) r, avg(frequency) fr, avg(monetary) m, avg(loyalty_days) l FROM f GROUP BY cluster),
        ranked AS (SELECT cluster, row_number() OVER (ORDER BY r, fr DESC, m DESC, l DESC, cluster) AS rk FROM c)
        SELECT f.customer_id, f.cluster,
          ['High Value', 'Loyal', 'Potential', 'At Risk', 'Churn Risk'][rk] AS cluster_segment
        FROM f JOIN ranked USING (cluster)""",
}


def _runs_sql(runs: list[tuple[str, str, str, str]]) -> str:
    """Rule segments of several (run, as_of, start, end) runs, as a CTE chain ending in ``run_segments``."""
    parts = []
    for key, as_of, start, end in runs:
        a, s, e = f"TIMESTAMP '{as_of}'", f"TIMESTAMP '{start}'", f"TIMESTAMP '{end}'"
        parts.append(f"""SELECT '{key}' AS run, {a} AS as_of, customer_id, max(date) AS last_date,
            count(DISTINCT transaction_id) AS frequency, {_money_sum('line_value')} AS monetary
            FROM (SELECT DISTINCT loyalty_account AS customer_id, date, trx_type, sale_value, qty, transaction_id, branch,
                         {_line_value()} AS line_value FROM trx_lines
                  WHERE date >= {s} AND date <= {e} AND trx_type IN ('Sale', 'Refund'))
            WHERE customer_id IS NOT NULL GROUP BY customer_id""")
    union = "\nUNION ALL\n".join(parts)
    return f"""{PROFILES_CTE},
run_metrics AS (
  SELECT r.run, r.customer_id, {_days('r.last_date', 'r.as_of')} AS recency, r.frequency, r.monetary,
         CAST({_days('p.created_at', 'r.as_of')} AS DOUBLE) AS loyalty_days
  FROM ({union}) r LEFT JOIN profiles p USING (customer_id)),
run_filled AS (
  SELECT m.run, m.customer_id, m.recency, m.frequency, m.monetary, coalesce(m.loyalty_days, md.med) AS loyalty_days
  FROM run_metrics m JOIN (SELECT run, median(loyalty_days) AS med FROM run_metrics GROUP BY run) md USING (run)),
run_scored AS (
  SELECT *,
    CASE WHEN recency <= 30 THEN 4 WHEN recency <= 90 THEN 3 WHEN recency <= 180 THEN 2 ELSE 1 END AS r,
    CASE WHEN frequency >= 4 THEN 4 WHEN frequency = 3 THEN 3 WHEN frequency = 2 THEN 2 ELSE 1 END AS f,
    CASE WHEN monetary >= 500 THEN 4 WHEN monetary >= 200 THEN 3 WHEN monetary >= 50 THEN 2 ELSE 1 END AS m,
    CASE WHEN loyalty_days >= 200 THEN 4 WHEN loyalty_days >= 120 THEN 3 WHEN loyalty_days >= 60 THEN 2 ELSE 1 END AS l
  FROM run_filled),
run_segments AS (
  SELECT run, customer_id,
    CASE WHEN (r >= 3 AND f >= 3 AND m >= 3) OR r + f + m + l >= 15 THEN 'High Value'
         WHEN (f >= 3 OR l >= 3) AND r >= 2 THEN 'Active'
         WHEN (m >= 2 OR f >= 2) AND r <= 2 THEN 'Infrequent' ELSE 'Inactive' END AS segment
  FROM run_scored)"""


def _month_runs():
    runs = []
    for m in range(1, 13):
        ny, nm = (2025, 1) if m == 12 else (2024, m + 1)
        as_of = f"{ny:04d}-{nm:02d}-01 00:00:00"
        start = f"{ny - 1:04d}-{nm:02d}-01 00:00:00"
        import datetime as _dt
        end = (_dt.datetime(ny, nm, 1) - _dt.timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S")
        runs.append((f"2024-{m:02d}-01", as_of, start, end))
    return runs


EXPECTED_SQL["monthly_segment_snapshots"] = f"""WITH {_runs_sql(_month_runs())}
SELECT CAST(run AS DATE) AS month, segment, count(*) AS customers FROM run_segments GROUP BY ALL"""

EXPECTED_SQL["segment_migration"] = f"""WITH {_runs_sql([
    ("before", "2024-07-01 00:00:00", "2023-07-01 00:00:00", "2024-06-30 00:00:00"),
    ("after", "2025-01-01 00:00:00", "2024-01-01 00:00:00", "2024-12-31 00:00:00")])},
pc AS (SELECT customer_id, max(CASE WHEN run = 'before' THEN segment END) AS b,
              max(CASE WHEN run = 'after' THEN segment END) AS a FROM run_segments GROUP BY customer_id)
SELECT coalesce(b, 'Absent') AS segment_before, coalesce(a, 'Absent') AS segment_after, count(*) AS customers
FROM pc GROUP BY ALL"""

_DEDUP_ALL = f"""lines_all AS (
  SELECT DISTINCT loyalty_account AS customer_id, date, trx_type, sale_value, qty, transaction_id, branch,
         {_line_value()} AS line_value
  FROM trx_lines WHERE date IS NOT NULL AND trx_type IN ('Sale', 'Refund'))"""

EXPECTED_SQL["stream_dedup_lines"] = EXPECTED_SQL["dedup_trx_lines"]
EXPECTED_SQL["daily_branch_sales"] = f"""WITH {_DEDUP_ALL}
SELECT CAST(date AS DATE) AS day, branch, {_money_sum('line_value')} AS net_sales,
       count(DISTINCT transaction_id) AS receipts, count(DISTINCT customer_id) AS customers, count(*) AS lines
FROM lines_all GROUP BY 1, 2"""
EXPECTED_SQL["customer_activity_span"] = f"""WITH {_DEDUP_ALL}
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT transaction_id) AS receipts,
       {_money_sum('line_value')} AS lifetime_value
FROM lines_all WHERE customer_id IS NOT NULL GROUP BY customer_id"""
EXPECTED_SQL["incremental_rfm_metrics"] = EXPECTED_SQL["rfm_metrics"]
EXPECTED_SQL["streaming_segment_counts"] = f"""WITH {SCORES_CTE} SELECT segment, count(*) AS count,
    '2025-01-01 00:00:00' AS timestamp FROM scored GROUP BY segment ORDER BY count DESC, segment"""

EXPECTED_SQL["cohort_retention"] = f"""WITH {_DEDUP_ALL},
active AS (SELECT customer_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(CAST(line_value AS DECIMAL(18,6))) AS value
           FROM lines_all WHERE customer_id IS NOT NULL GROUP BY ALL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size, count(*) AS customers,
       count(*) / cohort_size AS retention, coalesce(CAST(sum(value) AS DOUBLE), 0.0) AS net_sales
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size"""

EXPECTED_SQL["shared_accounts"] = f"""WITH {CLEAN_CTE},
visits AS (SELECT DISTINCT customer_id, date, branch FROM clean WHERE customer_id IS NOT NULL AND branch IS NOT NULL),
judged AS (SELECT *, EXISTS (SELECT 1 FROM visits o WHERE o.customer_id = v.customer_id AND o.branch <> v.branch
                             AND o.date <= v.date AND o.date >= v.date - INTERVAL 30 MINUTE) AS clash FROM visits v)
SELECT customer_id, count(*) AS visits, count(*) FILTER (WHERE clash) AS clashes, count(DISTINCT branch) AS branches
FROM judged GROUP BY customer_id HAVING count(*) FILTER (WHERE clash) > 0"""

EXPECTED_SQL["segment_outcomes"] = f"""WITH {_runs_sql(_month_runs()[:9])}, {_DEDUP_ALL},
later AS (SELECT run, customer_id, bool_or(trx_type = 'Sale') AS bought, sum(CAST(line_value AS DECIMAL(18,6))) AS value
          FROM run_segments JOIN lines_all USING (customer_id)
          WHERE date >= CAST(run AS DATE) + INTERVAL 1 MONTH AND date < CAST(run AS DATE) + INTERVAL 1 MONTH + INTERVAL 90 DAY
          GROUP BY run, customer_id)
SELECT CAST(run AS DATE) AS month, segment, count(*) AS customers, count(*) FILTER (WHERE bought) AS buyers,
       count(*) FILTER (WHERE bought) / count(*) AS buyer_share, coalesce(CAST(sum(value) AS DOUBLE), 0.0) AS net_sales
FROM run_segments LEFT JOIN later USING (run, customer_id) GROUP BY ALL"""

_CONTACT = lambda col, must_have: f"""SELECT customer_id, '{col}' || lower(regexp_replace({col}, '[{_WS}]+', '', 'g')) AS contact
    FROM profiles WHERE regexp_matches({col}, '{must_have}')"""
EXPECTED_SQL["household_segments"] = f"""WITH RECURSIVE {METRICS_CTE},
contacts AS ({_CONTACT('email', '@')} UNION {_CONTACT('phone', '[0-9]')}),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (contact)),
accounts AS (SELECT customer_id FROM profiles UNION SELECT customer_id FROM metrics),
reached AS (SELECT customer_id, customer_id AS other FROM accounts UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other),
households AS (SELECT customer_id, min(other) AS household_id FROM reached GROUP BY customer_id),
members AS (SELECT household_id, count(*) AS accounts, CAST(max(loyalty_days) AS DOUBLE) AS loyalty_days
            FROM households LEFT JOIN profiles USING (customer_id) GROUP BY household_id),
spend AS (SELECT household_id, {_days('max(date)', AS_OF)} AS recency, count(DISTINCT transaction_id) AS frequency, {_money_sum('line_value')} AS monetary
          FROM clean JOIN households USING (customer_id) GROUP BY household_id),
scores AS (SELECT *,
    CASE WHEN recency <= 30 THEN 4 WHEN recency <= 90 THEN 3 WHEN recency <= 180 THEN 2 ELSE 1 END AS r,
    CASE WHEN frequency >= 4 THEN 4 WHEN frequency = 3 THEN 3 WHEN frequency = 2 THEN 2 ELSE 1 END AS f,
    CASE WHEN monetary >= 500 THEN 4 WHEN monetary >= 200 THEN 3 WHEN monetary >= 50 THEN 2 ELSE 1 END AS m,
    CASE WHEN tenure >= 200 THEN 4 WHEN tenure >= 120 THEN 3 WHEN tenure >= 60 THEN 2 ELSE 1 END AS l
  FROM (SELECT *, coalesce(loyalty_days, median(loyalty_days) OVER ()) AS tenure FROM spend JOIN members USING (household_id)))
SELECT household_id, accounts, recency, frequency, monetary, loyalty_days,
    CASE WHEN (r >= 3 AND f >= 3 AND m >= 3) OR r + f + m + l >= 15 THEN 'High Value'
         WHEN (f >= 3 OR l >= 3) AND r >= 2 THEN 'Active'
         WHEN (m >= 2 OR f >= 2) AND r <= 2 THEN 'Infrequent' ELSE 'Inactive' END AS segment
FROM scores"""
