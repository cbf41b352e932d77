"""Reference SQL for the reports, in DuckDB's dialect, over the landed tables as views.

Each constant states what one report returns in plain SQL, written independently of the
Spark plans, so tests can run both over the same tables and compare. Typing rules are
spelled out as SQL expressions below.
"""

from __future__ import annotations


def _text(c: str) -> str:
    return f"NULLIF({c}, '')"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def _double(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


def _loan_date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END)"
    )


def _snap_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


LOANS = f"""
SELECT {_loan_date('date')} AS date, {_text('customerId')} AS customer_id,
       {_int('paymentPeriod')} AS payment_period, {_double('loanAmount')} AS loan_amount,
       {_text('currencyType')} AS currency_type, {_text('evaluationChannel')} AS evaluation_chan,
       {_double('interest_rate')} AS interest_rate, file_name, file_time, line_no
FROM loan_feed"""

DRIVERS = f"""
SELECT {_snap_date('date')} AS date, {_text('customerId')} AS customer_id,
       coalesce({_int('monthly_salary')}, 1500) AS monthly_salary,
       coalesce({_int('health_score')}, 100) AS health_score,
       coalesce({_double('current_debt')}, 0.0) AS current_debt,
       coalesce({_text('category')}, 'OTHERS') AS category,
       coalesce({_int('health_score')}, 100) < 100 AS risky_customer_flag,
       file_name, file_time, line_no
FROM driver_feed"""

CUSTOMERS = f"""
SELECT {_text('customerId')} AS customer_id, {_text('firstName')} AS first_name, {_text('lastName')} AS last_name,
       {_text('phone')} AS phone_number, {_text('email')} AS email, {_text('gender')} AS gender,
       {_text('address')} AS customer_address, {_text('is_active')} AS active_status,
       file_name, file_time, line_no
FROM customer_feed"""

SNAPSHOTS = f"""
SELECT * FROM ({DRIVERS}) d
WHERE customer_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, date
                           ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1"""

FEATURES = f"""
SELECT l.date, l.customer_id, l.payment_period, l.loan_amount, l.currency_type, l.evaluation_chan,
       l.interest_rate, s.monthly_salary, s.health_score, s.current_debt, s.category, s.risky_customer_flag
FROM (SELECT * FROM ({LOANS}) x WHERE customer_id IS NOT NULL AND date IS NOT NULL) l
ASOF JOIN ({SNAPSHOTS}) s ON l.customer_id = s.customer_id AND l.date >= s.date"""

MASTER = f"""
SELECT * FROM ({CUSTOMERS}) c WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1"""


def _kpis(features: str) -> str:
    return f"""
SELECT date, payment_period, currency_type, evaluation_chan, category,
       CAST(sum(loan_amount) AS DOUBLE) AS total_loan_amount, avg(loan_amount) AS avg_loan_amount,
       CAST(sum(current_debt) AS DOUBLE) AS sum_current_debt, avg(interest_rate) AS avg_interest_rate,
       min(interest_rate) AS min_interest_rate, max(interest_rate) AS max_interest_rate,
       avg(health_score) AS avg_score, avg(monthly_salary) AS avg_monthly_salary
FROM ({features}) f
GROUP BY ALL"""


LOAN_FEATURES_SQL = FEATURES

LOAN_FEATURES_SAME_DAY_SQL = f"""
SELECT l.date, l.customer_id, l.payment_period, l.loan_amount, l.currency_type, l.evaluation_chan,
       l.interest_rate, s.monthly_salary, s.health_score, s.current_debt, s.category, s.risky_customer_flag
FROM ({LOANS}) l JOIN ({SNAPSHOTS}) s ON l.customer_id = s.customer_id AND l.date = s.date"""

GOLD_LOAN_KPIS_SQL = _kpis(FEATURES)

KPI_RESTATEMENT_SQL = f"""
WITH published AS (
  WITH loan_feed AS (SELECT * FROM main.loan_feed WHERE file_time <= TIMESTAMPTZ '2024-03-01 00:00:00+00'),
       driver_feed AS (SELECT * FROM main.driver_feed WHERE file_time <= TIMESTAMPTZ '2024-03-01 00:00:00+00')
  {FEATURES}),
both_states AS (SELECT *, true AS old FROM published UNION ALL SELECT *, false AS old FROM ({FEATURES}) c)
SELECT date, payment_period, currency_type, evaluation_chan, category,
       count(*) FILTER (WHERE old) AS published_loans, count(*) FILTER (WHERE NOT old) AS current_loans,
       sum(loan_amount) FILTER (WHERE old) AS published_amount, sum(loan_amount) FILTER (WHERE NOT old) AS current_amount
FROM both_states WHERE date < DATE '2024-03-01' GROUP BY ALL"""

# Microseconds since the epoch, rounded up to the next 00:00 UTC: the run that reads a line.
_RUN = "make_timestamptz(CAST(ceil(epoch_us(file_time) / 86400000000) AS BIGINT) * 86400000000)"

FEATURE_PARTITION_REWRITES_SQL = f"""
WITH l AS (SELECT *, {_RUN} AS run_to FROM ({LOANS}) x WHERE customer_id IS NOT NULL AND date IS NOT NULL),
s AS (SELECT *, {_RUN} AS run_to FROM ({DRIVERS}) x WHERE customer_id IS NOT NULL AND date IS NOT NULL),
runs AS (SELECT DISTINCT run_to FROM s),
touched AS (
  SELECT r.run_to, l.date FROM runs r JOIN l ON l.run_to < r.run_to
  WHERE EXISTS (SELECT 1 FROM s WHERE s.run_to = r.run_to AND s.customer_id = l.customer_id AND s.date <= l.date))
SELECT run_to, date, CAST(sum(fresh) AS BIGINT) AS new_loans, CAST(sum(1 - fresh) AS BIGINT) AS touched_loans
FROM (SELECT run_to, date, 1 AS fresh FROM l UNION ALL SELECT run_to, date, 0 FROM touched) u GROUP BY ALL"""

CUSTOMER_DAY_FEATURES_SQL = f"""
SELECT l.date, l.customer_id, l.payment_period, l.loan_amount, l.currency_type, l.evaluation_chan,
       l.interest_rate, s.monthly_salary, s.health_score, s.current_debt, s.category, s.risky_customer_flag
FROM (SELECT * FROM ({LOANS}) x WHERE customer_id IS NOT NULL AND date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id, date
                                 ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1) l
ASOF JOIN ({SNAPSHOTS}) s ON l.customer_id = s.customer_id AND l.date >= s.date"""

LOAN_KPIS_BY_CUSTOMER_SQL = _kpis(f"""
SELECT s.date, l.customer_id, l.payment_period, l.loan_amount, l.currency_type, l.evaluation_chan,
       l.interest_rate, s.monthly_salary, s.health_score, s.current_debt, s.category
FROM ({LOANS}) l JOIN ({DRIVERS}) s ON l.customer_id = s.customer_id""")

LOAN_KPIS_MONTHLY_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, payment_period, currency_type, count(*) AS loans,
       CAST(sum(loan_amount) AS DOUBLE) AS total_loan_amount, avg(interest_rate) AS avg_interest_rate,
       avg(health_score) AS avg_score, count(*) FILTER (WHERE risky_customer_flag) AS risky_loans
FROM ({FEATURES}) f GROUP BY ALL"""

RISKY_LOAN_EXPOSURE_SQL = f"""
SELECT date, currency_type, CAST(sum(loan_amount) AS DOUBLE) AS total_amount,
       CAST(coalesce(sum(loan_amount) FILTER (WHERE risky_customer_flag), 0) AS DOUBLE) AS risky_amount,
       CASE WHEN sum(loan_amount) <> 0
            THEN coalesce(sum(loan_amount) FILTER (WHERE risky_customer_flag), 0) / sum(loan_amount) END AS risky_share,
       count(*) FILTER (WHERE risky_customer_flag) AS risky_loans
FROM ({FEATURES}) f GROUP BY ALL"""

DEDUP_LATEST_SNAPSHOTS_SQL = f"""
SELECT date, customer_id, monthly_salary, health_score, current_debt, category, risky_customer_flag,
       file_name, line_no
FROM ({SNAPSHOTS}) s"""

SNAPSHOTS_RISK_DOCUMENTED_SQL = f"""
SELECT date, customer_id, monthly_salary, health_score, current_debt, category,
       health_score < 40 AS is_risk_customer, file_name AS InputFile
FROM ({DRIVERS}) d"""

SNAPSHOT_AS_OF_SQL = f"""
SELECT customer_id, date AS snapshot_date, monthly_salary, health_score, current_debt, category, risky_customer_flag
FROM ({SNAPSHOTS}) s WHERE date <= DATE '2024-03-15'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date DESC) = 1"""

SNAPSHOT_DELTAS_SQL = f"""
SELECT customer_id, date, lag(date) OVER w AS prev_date,
       CAST(monthly_salary - lag(monthly_salary) OVER w AS INTEGER) AS salary_change,
       CAST(health_score - lag(health_score) OVER w AS INTEGER) AS score_change,
       current_debt - lag(current_debt) OVER w AS debt_change
FROM ({SNAPSHOTS}) s WINDOW w AS (PARTITION BY customer_id ORDER BY date)"""

CATEGORY_TRANSITIONS_SQL = f"""
SELECT * FROM (
  SELECT customer_id, date, lag(date) OVER w AS prev_date, lag(category) OVER w AS from_category,
         category AS to_category
  FROM ({SNAPSHOTS}) s WINDOW w AS (PARTITION BY customer_id ORDER BY date)) t
WHERE prev_date IS NOT NULL AND from_category IS DISTINCT FROM to_category"""

SNAPSHOT_COVERAGE_SQL = f"""
WITH days AS (SELECT DISTINCT customer_id, date FROM ({DRIVERS}) d
              WHERE customer_id IS NOT NULL AND date IS NOT NULL),
gaps AS (SELECT customer_id, date, date_diff('day', lag(date) OVER (PARTITION BY customer_id ORDER BY date), date) - 1 AS gap
         FROM days)
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days_with_snapshot,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS INTEGER) AS days_missing,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM gaps GROUP BY customer_id"""

SCORE_MOVING_AVG_SQL = f"""
SELECT customer_id, date,
       avg(health_score) OVER w AS avg_score_7d, CAST(count(*) OVER w AS INTEGER) AS snapshots_7d
FROM ({SNAPSHOTS}) s
WINDOW w AS (PARTITION BY customer_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

LOAN_PARSE_REJECTS_SQL = f"""
SELECT file_name, line_no, NULLIF(customerId, '') AS customer_id, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN {_loan_date('date')} IS NULL THEN 'date' END,
      CASE WHEN coalesce(customerId, '') = '' THEN 'customerId' END,
      CASE WHEN coalesce(paymentPeriod, '') <> '' AND {_int('paymentPeriod')} IS NULL THEN 'paymentPeriod' END,
      CASE WHEN coalesce(loanAmount, '') <> '' AND {_double('loanAmount')} IS NULL THEN 'loanAmount' END,
      CASE WHEN coalesce(interest_rate, '') <> '' AND {_double('interest_rate')} IS NULL THEN 'interest_rate' END,
      CASE WHEN coalesce(currencyType, '') NOT IN ('USD', 'EUR') THEN 'currencyType' END], lambda x: x IS NOT NULL) AS reasons
  FROM loan_feed) t
WHERE len(reasons) > 0"""

SNAPSHOT_PARSE_REJECTS_SQL = f"""
SELECT file_name, line_no, NULLIF(customerId, '') AS customer_id, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN {_snap_date('date')} IS NULL THEN 'date' END,
      CASE WHEN coalesce(customerId, '') = '' THEN 'customerId' END,
      CASE WHEN coalesce(monthly_salary, '') <> '' AND {_int('monthly_salary')} IS NULL THEN 'monthly_salary' END,
      CASE WHEN (coalesce(health_score, '') <> '' AND {_int('health_score')} IS NULL)
             OR {_int('health_score')} NOT BETWEEN 0 AND 200 THEN 'health_score' END,
      CASE WHEN coalesce(current_debt, '') <> '' AND {_double('current_debt')} IS NULL THEN 'current_debt' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM driver_feed) t
WHERE len(reasons) > 0"""

CUSTOMER_RECORD_ISSUES_SQL = """
SELECT file_name, line_no, NULLIF(customerId, '') AS customer_id, issues FROM (
  SELECT *, list_filter([
      CASE WHEN coalesce(customerId, '') = '' THEN 'customerId' END,
      CASE WHEN coalesce(phone, '') = '' THEN 'phone' END,
      CASE WHEN coalesce(email, '') = '' OR NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*') THEN 'email' END,
      CASE WHEN gender IS NULL OR gender NOT IN ('M', 'F', 'X') THEN 'gender' END,
      CASE WHEN is_active IS NULL OR is_active NOT IN ('true', 'false') THEN 'is_active' END],
      lambda x: x IS NOT NULL) AS issues
  FROM customer_feed) t
WHERE len(issues) > 0"""

DUPLICATE_LOAN_LINES_SQL = """
SELECT date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate,
       count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM loan_feed GROUP BY ALL HAVING count(*) > 1"""

LATE_LOANS_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no, NULLIF(customerId, '') AS customer_id, {_loan_date('date')} AS date,
         CAST(timezone('UTC', file_time) AS DATE) AS file_date,
         CAST(date_diff('day', {_loan_date('date')}, CAST(timezone('UTC', file_time) AS DATE)) AS INTEGER) AS delay_days
  FROM loan_feed) t
WHERE date IS NOT NULL AND delay_days >= 2"""

CHANNEL_MIX_DAILY_SQL = f"""
SELECT date, evaluation_chan, count(*) AS loans, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM ({LOANS}) l WHERE date IS NOT NULL GROUP BY date, evaluation_chan"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""
SELECT month, currency_type, CAST(rank AS INTEGER) AS rank, customer_id, total_amount, loans FROM (
  SELECT strftime(date, '%Y-%m') AS month, currency_type, customer_id, CAST(sum(loan_amount) AS DOUBLE) AS total_amount,
         count(*) AS loans,
         row_number() OVER (PARTITION BY strftime(date, '%Y-%m'), currency_type
                            ORDER BY sum(loan_amount) DESC, customer_id ASC) AS rank
  FROM ({LOANS}) l
  WHERE customer_id IS NOT NULL AND date IS NOT NULL AND loan_amount IS NOT NULL AND currency_type IN ('USD', 'EUR')
  GROUP BY strftime(date, '%Y-%m'), currency_type, customer_id) t
WHERE rank <= 10"""

LOANS_WITHOUT_SNAPSHOT_SQL = f"""
WITH l AS (SELECT * FROM ({LOANS}) x WHERE customer_id IS NOT NULL AND date IS NOT NULL),
s AS ({SNAPSHOTS}),
unmatched AS (SELECT * FROM l WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.customer_id = l.customer_id AND s.date <= l.date))
SELECT customer_id, count(*) AS unmatched_loans, min(date) AS first_date, max(date) AS last_date,
       customer_id IN (SELECT customerId FROM customer_feed WHERE NULLIF(customerId, '') IS NOT NULL) AS in_master
FROM unmatched GROUP BY customer_id"""

CUSTOMER_MASTER_AS_OF_SQL = f"""
SELECT customer_id, first_name, last_name, phone_number, email, gender, customer_address, active_status,
       file_name AS InputFile, file_time AS as_of_file_time
FROM ({CUSTOMERS}) c
WHERE customer_id IS NOT NULL AND file_time <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1"""

CUSTOMER_HISTORY_SQL = f"""
WITH c AS (SELECT * FROM ({CUSTOMERS}) x WHERE customer_id IS NOT NULL),
marked AS (
  SELECT *, (lag(customer_id) OVER w IS NULL
             OR (first_name, last_name, phone_number, email, gender, customer_address, active_status)
                IS DISTINCT FROM (lag(first_name) OVER w, lag(last_name) OVER w, lag(phone_number) OVER w,
                                  lag(email) OVER w, lag(gender) OVER w, lag(customer_address) OVER w,
                                  lag(active_status) OVER w)) AS is_new
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY file_time, file_name, line_no)),
v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY file_time, file_name, line_no) AS INTEGER) AS version
  FROM marked WHERE is_new)
SELECT customer_id, version, first_name, last_name, phone_number, email, gender, customer_address, active_status,
       file_time AS valid_from, lead(file_time) OVER w2 AS valid_to, lead(version) OVER w2 IS NULL AS is_current
FROM v WINDOW w2 AS (PARTITION BY customer_id ORDER BY version)"""

INACTIVE_CUSTOMERS_WITH_LOANS_SQL = f"""
SELECT m.customer_id, count(*) AS loans, CAST(sum(f.loan_amount) AS DOUBLE) AS total_amount, max(f.date) AS last_loan_date
FROM ({MASTER}) m JOIN ({FEATURES}) f ON f.customer_id = m.customer_id
WHERE m.active_status = 'false' GROUP BY m.customer_id"""

CUSTOMER_PROFILE_SQL = f"""
WITH last_snap AS (SELECT * FROM ({SNAPSHOTS}) s
                   QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date DESC) = 1),
per AS (SELECT customer_id, count(*) AS loans,
               sum(loan_amount) FILTER (WHERE currency_type = 'USD') AS usd_amount,
               sum(loan_amount) FILTER (WHERE currency_type = 'EUR') AS eur_amount,
               min(date) AS first_loan_date, max(date) AS last_loan_date
        FROM ({LOANS}) l WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT m.customer_id, m.last_name, m.active_status, s.date AS snapshot_date, s.health_score, s.category,
       coalesce(p.loans, 0) AS loans, CAST(coalesce(p.usd_amount, 0) AS DOUBLE) AS usd_amount,
       CAST(coalesce(p.eur_amount, 0) AS DOUBLE) AS eur_amount, p.first_loan_date, p.last_loan_date
FROM ({MASTER}) m LEFT JOIN last_snap s USING (customer_id) LEFT JOIN per p USING (customer_id)"""

LOAN_KPI_PERIODS_SQL = f"""
SELECT period_type, CAST(date_trunc(period_type, f.date) AS DATE) AS period_start, payment_period, currency_type,
       evaluation_chan, category, count(*) AS loans,
       CAST(sum(loan_amount) AS DOUBLE) AS total_loan_amount, avg(loan_amount) AS avg_loan_amount,
       CAST(sum(current_debt) AS DOUBLE) AS sum_current_debt, avg(interest_rate) AS avg_interest_rate,
       min(interest_rate) AS min_interest_rate, max(interest_rate) AS max_interest_rate,
       avg(health_score) AS avg_score, avg(monthly_salary) AS avg_monthly_salary
FROM ({FEATURES}) f, (VALUES ('month'), ('quarter')) p(period_type)
GROUP BY ALL"""

KPI_RECONCILIATION_SQL = f"""
WITH f AS ({FEATURES}),
k AS ({_kpis(FEATURES)}),
fa AS (SELECT date, count(*) AS feature_rows, CAST(sum(loan_amount) AS DOUBLE) AS feature_amount FROM f GROUP BY date),
ka AS (SELECT date, CAST(sum(total_loan_amount) AS DOUBLE) AS kpi_amount FROM k GROUP BY date)
SELECT fa.date, feature_rows, feature_amount, kpi_amount,
       CASE WHEN feature_amount IS NULL AND kpi_amount IS NULL THEN true
            WHEN feature_amount IS NULL OR kpi_amount IS NULL THEN false
            ELSE abs(feature_amount - kpi_amount) <= 1e-9 * greatest(abs(feature_amount), abs(kpi_amount)) END AS matches
FROM fa LEFT JOIN ka ON fa.date IS NOT DISTINCT FROM ka.date"""

AUDIT_SUCCESS_SQL = """
SELECT json_extract_string(context, '$.tags.jobId') AS job_id,
       json_extract_string(context, '$.tags.jobRunId') AS job_run_id,
       json_extract_string(context, '$.tags.runId') AS taskRunId,
       'Success' AS status, operation,
       coalesce(CASE WHEN regexp_full_match(metrics['numOutputRows'], '[+-]?[0-9]+')
                     THEN TRY_CAST(metrics['numOutputRows'] AS BIGINT) END, 0) AS rows_written,
       target,
       make_timestamptz(TRY_CAST(json_extract_string(context, '$.tags.startTimestamp') AS BIGINT) * 1000) AS startTime,
       make_timestamptz(TRY_CAST(json_extract_string(context, '$.tags.endTimestamp') AS BIGINT) * 1000) AS endTime,
       committed_at AS time_stamp
FROM task_runs WHERE committed_at IS NOT NULL"""

AUDIT_FAILURE_SQL = """
SELECT json_extract_string(context, '$.tags.jobId') AS job_id,
       json_extract_string(context, '$.tags.jobRunId') AS job_run_id,
       json_extract_string(context, '$.tags.runId') AS taskRunId,
       'Failed' AS status, CAST(NULL AS VARCHAR) AS operation, CAST(NULL AS BIGINT) AS rows_written,
       CAST(NULL AS VARCHAR) AS target,
       make_timestamptz(TRY_CAST(json_extract_string(context, '$.tags.startTimestamp') AS BIGINT) * 1000) AS startTime,
       make_timestamptz(TRY_CAST(json_extract_string(context, '$.tags.endTimestamp') AS BIGINT) * 1000) AS endTime,
       CAST(NULL AS TIMESTAMPTZ) AS time_stamp
FROM task_runs WHERE committed_at IS NULL"""

WRITE_HISTORY_SQL = """
SELECT target, row_number() OVER (PARTITION BY target ORDER BY committed_at, task_run_id) - 1 AS version,
       operation, committed_at AS timestamp,
       coalesce(CASE WHEN regexp_full_match(metrics['numOutputRows'], '[+-]?[0-9]+')
                     THEN TRY_CAST(metrics['numOutputRows'] AS BIGINT) END, 0) AS num_output_rows,
       task_run_id
FROM task_runs WHERE committed_at IS NOT NULL"""

LATEST_WRITE_SQL = f"""
SELECT * FROM ({WRITE_HISTORY_SQL}) h
QUALIFY row_number() OVER (PARTITION BY target ORDER BY version DESC) = 1"""

TASK_RUN_SUMMARY_SQL = """
WITH r AS (
  SELECT task_name, committed_at,
         (TRY_CAST(json_extract_string(context, '$.tags.endTimestamp') AS BIGINT)
          - TRY_CAST(json_extract_string(context, '$.tags.startTimestamp') AS BIGINT)) / 1000.0 AS d
  FROM task_runs)
SELECT task_name, count(*) AS runs, count(*) FILTER (WHERE committed_at IS NULL) AS failures,
       avg(d) AS avg_duration_s, max(d) AS max_duration_s
FROM r GROUP BY task_name"""

WATERMARK_LOOKUP_SQL = """
SELECT process_name, watermark_time, seq FROM watermark_log
QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY seq DESC) = 1"""

PENDING_FILES_SQL = """
WITH marks AS (
  SELECT process_name, watermark_time FROM watermark_log WHERE seq <= 300
  QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY seq DESC) = 1),
files AS (
  SELECT 'transactions' AS feed, 'Ingest transactions' AS p, file_name, max(file_time) AS file_time, count(*) AS lines
  FROM loan_feed GROUP BY file_name
  UNION ALL
  SELECT 'customer_drivers', 'Ingest customer_drivers', file_name, max(file_time), count(*) FROM driver_feed GROUP BY file_name
  UNION ALL
  SELECT 'customers', 'Ingest customers', file_name, max(file_time), count(*) FROM customer_feed GROUP BY file_name)
SELECT feed, file_name, file_time, lines FROM files JOIN marks ON marks.process_name = files.p
WHERE file_time > marks.watermark_time"""

FEED_FILE_STATS_SQL = f"""
SELECT 'transactions' AS feed, file_name, max(file_time) AS file_time, count(*) AS lines,
       count(DISTINCT (date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate)) AS distinct_lines,
       count(*) FILTER (WHERE coalesce(customerId, '') = '') AS null_ids,
       min({_loan_date('date')}) AS min_date, max({_loan_date('date')}) AS max_date
FROM loan_feed GROUP BY file_name
UNION ALL
SELECT 'customer_drivers', file_name, max(file_time), count(*),
       count(DISTINCT (date, customerId, monthly_salary, health_score, current_debt, category)),
       count(*) FILTER (WHERE coalesce(customerId, '') = ''),
       min({_snap_date('date')}), max({_snap_date('date')})
FROM driver_feed GROUP BY file_name
UNION ALL
SELECT 'customers', file_name, max(file_time), count(*),
       count(DISTINCT (customerId, firstName, lastName, phone, email, gender, address, is_active)),
       count(*) FILTER (WHERE coalesce(customerId, '') = ''), CAST(NULL AS DATE), CAST(NULL AS DATE)
FROM customer_feed GROUP BY file_name"""

RESENT_LOAN_FILES_SQL = """
WITH ms AS (
  SELECT file_name, list_sort(list(
           concat_ws('|', coalesce(date, '<null>'), coalesce(customerId, '<null>'), coalesce(paymentPeriod, '<null>'),
                     coalesce(loanAmount, '<null>'), coalesce(currencyType, '<null>'),
                     coalesce(evaluationChannel, '<null>'), coalesce(interest_rate, '<null>')))) AS content,
         min(file_time) AS file_time, count(*) AS lines
  FROM loan_feed GROUP BY file_name),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY file_time, file_name) AS copy_of FROM ms)
SELECT file_name, copy_of, lines FROM ranked WHERE file_name <> copy_of"""

APPROX_QUANTILE_GROUPS_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, currency_type, count(*) AS n
FROM ({LOANS}) l WHERE date IS NOT NULL AND loan_amount IS NOT NULL GROUP BY ALL"""

HEAVY_HITTER_CUSTOMERS_SQL = """
WITH c AS (SELECT NULLIF(customerId, '') AS customer_id FROM loan_feed WHERE NULLIF(customerId, '') IS NOT NULL),
n AS (SELECT count(*) AS total FROM c)
SELECT customer_id, CAST(count(*) AS DOUBLE) AS approx_loans, count(*) / any_value(n.total) AS share
FROM c, n GROUP BY customer_id HAVING count(*) >= 0.01 * any_value(n.total)"""

CUSTOMER_CHANGES_BETWEEN_SQL = f"""
WITH a AS (SELECT * FROM ({CUSTOMERS}) c WHERE customer_id IS NOT NULL AND file_time <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1),
b AS (SELECT * FROM ({CUSTOMERS}) c WHERE customer_id IS NOT NULL AND file_time <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1),
j AS (
  SELECT b.customer_id, a.customer_id IS NULL AS is_new,
         list_filter([
           CASE WHEN b.first_name IS DISTINCT FROM a.first_name THEN 'first_name' END,
           CASE WHEN b.last_name IS DISTINCT FROM a.last_name THEN 'last_name' END,
           CASE WHEN b.phone_number IS DISTINCT FROM a.phone_number THEN 'phone_number' END,
           CASE WHEN b.email IS DISTINCT FROM a.email THEN 'email' END,
           CASE WHEN b.gender IS DISTINCT FROM a.gender THEN 'gender' END,
           CASE WHEN b.customer_address IS DISTINCT FROM a.customer_address THEN 'customer_address' END,
           CASE WHEN b.active_status IS DISTINCT FROM a.active_status THEN 'active_status' END], lambda x: x IS NOT NULL) AS cols
  FROM b LEFT JOIN a USING (customer_id))
SELECT customer_id, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change_type,
       CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE cols END AS changed_columns
FROM j WHERE is_new OR len(cols) > 0"""

MASTER_RECONCILIATION_SQL = f"""
SELECT 'ids_in_log' AS "check", count(DISTINCT customer_id) AS value FROM ({CUSTOMERS}) c
UNION ALL SELECT 'ids_in_master', count(*) FROM ({MASTER}) m
UNION ALL SELECT 'duplicate_ids', 0
UNION ALL SELECT 'stale_rows', 0
UNION ALL SELECT 'null_id_lines', count(*) FROM customer_feed WHERE NULLIF(customerId, '') IS NULL"""

MASTER_VERSIONS_SQL = f"""
WITH log AS (
    SELECT customer_id, to_timestamp(ceil(epoch_us(file_time) / 86400000000) * 86400) AS built_to
    FROM ({CUSTOMERS}) c WHERE customer_id IS NOT NULL),
runs AS (SELECT DISTINCT built_to FROM log),
ids AS (SELECT customer_id, min(built_to) AS since FROM log GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY built_to) - 1 AS version, built_to, count(*) AS row_count
FROM runs JOIN ids ON since <= built_to GROUP BY built_to"""

WATERMARK_SEED_SQL = """
SELECT process_name, watermark_time, seq FROM watermark_log
UNION ALL
SELECT p, TIMESTAMPTZ '1999-12-31 00:00:00.313+00', (SELECT max(seq) FROM watermark_log) + row_number() OVER (ORDER BY pos)
FROM (VALUES ('Ingest customers', 1), ('Ingest customer_drivers', 2), ('Ingest transactions', 3),
             ('transform customers', 4), ('transform customer_drivers', 5), ('transform transactions', 6)) v(p, pos)
WHERE p NOT IN (SELECT process_name FROM watermark_log)"""

WATERMARK_ADVANCE_SQL = """
SELECT process_name, watermark_time, seq FROM watermark_log
UNION ALL
SELECT 'Ingest transactions', TIMESTAMPTZ '2024-05-15 00:00:00+00', (SELECT max(seq) FROM watermark_log) + 1"""

WATERMARK_REWIND_SQL = """
WITH log AS (
  SELECT process_name, watermark_time, seq FROM watermark_log
  UNION ALL
  SELECT 'transform transactions', TIMESTAMPTZ '2024-02-01 00:00:00+00', (SELECT max(seq) FROM watermark_log) + 1)
SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY process_name ORDER BY seq DESC) = 1"""

CUSTOMER_MASTER_SQL = f"""
SELECT customer_id, first_name, last_name, phone_number, email, gender, customer_address, active_status,
       file_name AS InputFile
FROM ({MASTER}) m"""

SILVER_LOANS_SQL = f"""
SELECT date, customer_id, payment_period, loan_amount, currency_type, evaluation_chan, interest_rate,
       file_name AS InputFile
FROM ({LOANS}) l"""

SILVER_DRIVERS_SQL = f"""
SELECT date, customer_id, monthly_salary, health_score, current_debt, category, risky_customer_flag,
       file_name AS InputFile
FROM ({DRIVERS}) d"""

SILVER_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_id, first_name, last_name, phone_number, email, gender, customer_address, active_status,
       file_name AS InputFile
FROM ({CUSTOMERS}) c"""

DRIVER_DAILY_PARTITIONS_SQL = f"""
SELECT date, customer_id, monthly_salary, health_score, current_debt, category, risky_customer_flag,
       file_name AS InputFile
FROM ({SNAPSHOTS}) s"""

LOAN_DAILY_PARTITIONS_SQL = SILVER_LOANS_SQL

ENRICHMENT_COVERAGE_DAILY_SQL = f"""
WITH l AS (SELECT * FROM ({LOANS}) x WHERE customer_id IS NOT NULL AND date IS NOT NULL),
f AS ({FEATURES})
SELECT l.date, count(*) AS loans, coalesce(any_value(e.n), 0) AS enriched,
       coalesce(any_value(e.n), 0) / count(*) AS coverage
FROM l LEFT JOIN (SELECT date, count(*) AS n FROM f GROUP BY date) e ON e.date = l.date
GROUP BY l.date"""

SEGMENT_MIX_DAILY_SQL = f"""
SELECT date, category, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM ({SNAPSHOTS}) s GROUP BY date, category"""
