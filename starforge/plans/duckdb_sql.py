"""DuckDB formulations of the jobs, used to test them.

Each constant is one query over the landing tables registered as views
under their own names (user_rows, course_rows, ...). They restate the
rules directly with global window functions: row_number() over the whole
table for keys and per-key windows for duplicates. That is fine on one
machine for a test and independent of the Spark design being tested.
Runs whose values depend on the moment of the run (rejected_at) have no
formulation here.
"""

from __future__ import annotations

from starforge.functions.cleanse import WHITESPACE_CHARS
from starforge.functions.labels import CHANNEL_ALIASES, CITY_ALIASES, MODALITY_SUBSTRINGS
from starforge.operators.quality import REASON_MESSAGES

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def email(x: str) -> str:
    return f"lower({key(x)})"


def key(x: str) -> str:
    return strip(f"coalesce({x}, '')")


def amount_text(x: str) -> str:
    kept = f"regexp_replace({x}, '[^0-9.]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({kept}, '[0-9]+(\\.[0-9]*)?|\\.[0-9]+') THEN {kept} END)"


def amount_value(x: str) -> str:
    return f"CAST({amount_text(x)} AS DOUBLE)"


def amount_stored(x: str) -> str:
    return f"CAST({amount_text(x)} AS DECIMAL(10,2))"


def signed_amount(x: str) -> str:
    stored = amount_stored(x)
    return f"(CASE WHEN starts_with({strip(x)}, '-') THEN -{stored} ELSE {stored} END)"


def parse_date(x: str) -> str:
    s = strip(x)
    branches = []
    for sep in ("-", "/"):
        ymd = f"'[0-9]{{4}}{sep}[0-9]{{1,2}}{sep}[0-9]{{1,2}}'"
        dmy = f"'[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}'"

        def part(i: int, sep=sep) -> str:
            return f"CAST(split_part({s}, '{sep}', {i}) AS INTEGER)"

        branches.append(
            f"WHEN regexp_full_match({s}, {ymd}) AND {part(1)} >= 1 "
            f"THEN try(make_date({part(1)}, {part(2)}, {part(3)}))"
        )
        branches.append(
            f"WHEN regexp_full_match({s}, {dmy}) AND {part(3)} >= 1 "
            f"THEN try(make_date({part(3)}, {part(2)}, {part(1)}))"
        )
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' OR contains(lower({x}), 'mala') THEN NULL "
        + " ".join(branches)
        + " END)"
    )


def digits(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN CAST({x} AS INTEGER) END)"


def title(x: str) -> str:
    runs = f"regexp_extract_all({strip(x)}, '\\p{{L}}+|\\P{{L}}+')"
    cased = (
        f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
        "THEN upper(r[1]) || lower(r[2:]) ELSE r END)"
    )
    return f"array_to_string({cased}, '')"


def _aliases(x: str, aliases: dict[str, list[str]], missing: str, otherwise: str) -> str:
    k = f"lower({key(x)})"
    whens = " ".join(
        f"WHEN {k} IN ({', '.join(_q(s) for s in spellings)}) THEN {_q(label)}"
        for label, spellings in aliases.items()
    )
    return f"(CASE {whens} WHEN {x} IS NULL OR {x} = '' THEN {_q(missing)} ELSE {otherwise} END)"


def city(x: str) -> str:
    return _aliases(x, CITY_ALIASES, "Desconocida", strip(x))


def channel(x: str) -> str:
    return _aliases(x, CHANNEL_ALIASES, "Desconocido", title(x))


def modality(x: str) -> str:
    k = f"lower({key(x)})"
    whens = " ".join(
        f"WHEN {' OR '.join(f'contains({k}, {_q(p)})' for p in parts)} THEN {_q(label)}"
        for label, parts in MODALITY_SUBSTRINGS
    )
    return f"(CASE {whens} WHEN {x} IS NULL OR {x} = '' THEN 'No definida' ELSE {title(x)} END)"


def not_blank(columns: list[str]) -> str:
    return "NOT (" + " AND ".join(f"coalesce({c}, '') = ''" for c in columns) + ")"


def reason_message(code: str) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in REASON_MESSAGES.items())
    return f"(CASE {code} {whens} END)"


USER_COLS = ["source_id", "name", "email", "city", "signup_date", "signup_channel"]
COURSE_COLS = ["source_id", "course_name", "category", "instructor", "modality", "base_cost"]
CAMPAIGN_COLS = ["source_id", "campaign_name", "channel", "budget", "start_date", "end_date"]
ENROLLMENT_COLS = [
    "source_id", "email", "course_name", "campaign_name", "enrolled_on", "amount", "progress",
]
PAYMENT_COLS = ["payment_id", "email", "paid_on", "amount", "method", "payment_ref", "status"]


def _dedup(order: str, keys: str, code: str) -> str:
    return (
        f"coalesce(r0, CASE WHEN row_number() OVER (PARTITION BY r0 IS NULL, {keys} "
        f"ORDER BY {order}) > 1 THEN '{code}' END) AS reason_code"
    )


# The whole warehouse as common table expressions.
WAREHOUSE_CTES = f"""
stg_users AS (
  SELECT load_seq, {', '.join(USER_COLS)} FROM user_rows WHERE {not_blank(USER_COLS)}),
ju AS (
  SELECT *, CASE WHEN e = '' THEN 'email_empty' WHEN NOT contains(e, '@') THEN 'email_no_at' END AS r0
  FROM (SELECT *, {email('email')} AS e FROM stg_users)),
judged_users AS (SELECT *, {_dedup('load_seq', 'e', 'email_duplicate')} FROM ju),
dim_user AS (
  SELECT row_number() OVER (ORDER BY load_seq) AS user_sk, {digits('source_id')} AS source_id,
         {strip('name')} AS name, e AS email, {city('city')} AS city,
         coalesce({parse_date('signup_date')}, DATE '2026-01-01') AS signup_date
  FROM judged_users WHERE reason_code IS NULL),
stg_courses AS (
  SELECT load_seq, {', '.join(COURSE_COLS)} FROM course_rows WHERE {not_blank(COURSE_COLS)}),
jc AS (
  SELECT *, CASE WHEN n = '' THEN 'course_empty'
                 WHEN {amount_text('base_cost')} IS NULL THEN 'cost_invalid' END AS r0
  FROM (SELECT *, {key('course_name')} AS n FROM stg_courses)),
judged_courses AS (SELECT *, {_dedup('load_seq', 'n', 'course_duplicate')} FROM jc),
dim_course AS (
  SELECT row_number() OVER (ORDER BY load_seq) AS course_sk, {digits('source_id')} AS source_id,
         n AS course_name, {title('category')} AS category, {strip('instructor')} AS instructor,
         {modality('modality')} AS modality, {amount_stored('base_cost')} AS base_cost
  FROM judged_courses WHERE reason_code IS NULL),
stg_campaigns AS (
  SELECT load_seq, {', '.join(CAMPAIGN_COLS)} FROM campaign_rows WHERE {not_blank(CAMPAIGN_COLS)}),
jp AS (
  SELECT *, CASE WHEN n = '' THEN 'campaign_empty'
                 WHEN {amount_text('budget')} IS NULL THEN 'budget_invalid' END AS r0
  FROM (SELECT *, {key('campaign_name')} AS n FROM stg_campaigns)),
judged_campaigns AS (SELECT *, {_dedup('load_seq', 'n', 'campaign_duplicate')} FROM jp),
stg_notes AS (
  SELECT load_seq, sc[1] AS campaign_name, sc[2] AS reported_channel, sc[3] AS owner,
         sc[4] AS objective, sc[5] AS remark
  FROM (SELECT load_seq, list_transform(cells, lambda c: {strip('c')}) AS sc
        FROM campaign_note_rows WHERE row_no > 0 AND len(cells) >= 5)),
last_note AS (
  SELECT campaign_name, owner, objective, load_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_name ORDER BY load_seq DESC) AS rn
    FROM stg_notes) WHERE rn = 1),
dim_campaign AS (
  SELECT row_number() OVER (ORDER BY p.load_seq) AS campaign_sk, {digits('p.source_id')} AS source_id,
         p.n AS campaign_name, {channel('p.channel')} AS channel, {amount_stored('p.budget')} AS budget,
         CASE WHEN ln.campaign_name IS NOT NULL THEN ln.owner ELSE 'Marketing General' END AS owner,
         CASE WHEN ln.campaign_name IS NOT NULL THEN ln.objective ELSE 'Promoción General' END AS objective,
         {parse_date('p.start_date')} AS start_date, {parse_date('p.end_date')} AS end_date
  FROM judged_campaigns p LEFT JOIN last_note ln ON ln.campaign_name = p.n
  WHERE p.reason_code IS NULL),
stg_enrollments AS (
  SELECT load_seq, {', '.join(ENROLLMENT_COLS)} FROM enrollment_rows WHERE {not_blank(ENROLLMENT_COLS)}),
resolved AS (
  SELECT s.*, {email('s.email')} AS email_key, {key('s.course_name')} AS course_key,
         {key('s.campaign_name')} AS campaign_key, u.user_sk, c.course_sk, p.campaign_sk,
         {parse_date('s.enrolled_on')} AS d, {amount_value('s.amount')} AS a
  FROM stg_enrollments s
  LEFT JOIN dim_user u ON u.email = {email('s.email')}
  LEFT JOIN dim_course c ON c.course_name = {key('s.course_name')}
  LEFT JOIN dim_campaign p ON p.campaign_name = {key('s.campaign_name')}),
je AS (
  SELECT *, CASE WHEN d IS NULL THEN 'date_invalid'
                 WHEN a IS NULL OR a <= 0 THEN 'amount_invalid'
                 WHEN user_sk IS NULL THEN 'user_unknown'
                 WHEN course_sk IS NULL THEN 'course_unknown'
                 WHEN campaign_sk IS NULL THEN 'campaign_unknown' END AS r0
  FROM resolved),
judged_enrollments AS (
  SELECT *, {_dedup('load_seq', 'user_sk, course_sk, campaign_sk, d', 'enrollment_duplicate')} FROM je),
fact_enrollment AS (
  SELECT row_number() OVER (ORDER BY load_seq) AS enrollment_sk, user_sk, course_sk, campaign_sk,
         {digits('source_id')} AS source_id, d AS enrolled_on, {amount_stored('amount')} AS amount,
         coalesce({digits('progress')}, 0) AS progress
  FROM judged_enrollments WHERE reason_code IS NULL),
rejects AS (
  SELECT 0 AS stage, 'stg_users' AS source_table, load_seq, source_id, reason_code FROM judged_users WHERE reason_code IS NOT NULL
  UNION ALL SELECT 1, 'stg_courses', load_seq, source_id, reason_code FROM judged_courses WHERE reason_code IS NOT NULL
  UNION ALL SELECT 2, 'stg_campaigns', load_seq, source_id, reason_code FROM judged_campaigns WHERE reason_code IS NOT NULL
  UNION ALL SELECT 3, 'stg_enrollments', load_seq, source_id, reason_code FROM judged_enrollments WHERE reason_code IS NOT NULL),
reject_log AS (
  SELECT row_number() OVER (ORDER BY stage, load_seq) AS reject_id, source_table,
         coalesce(source_id, 'None') AS source_id, reason_code, {reason_message('reason_code')} AS reason
  FROM rejects),
star AS (
  SELECT f.*, c.course_name, c.category, c.modality, c.base_cost
  FROM fact_enrollment f JOIN dim_course c USING (course_sk)),
stg_payments AS (
  SELECT load_seq, {', '.join(PAYMENT_COLS)} FROM payment_rows WHERE {not_blank(PAYMENT_COLS)}),
deliveries AS (
  SELECT min(load_seq) AS load_seq, count(*) AS copies, {', '.join(PAYMENT_COLS)}
  FROM stg_payments GROUP BY ALL),
clean_deliveries AS (
  SELECT load_seq, copies, {digits('payment_id')} AS payment_id, {email('email')} AS email,
         {parse_date('paid_on')} AS paid_on, {signed_amount('amount')} AS amount,
         nullif(lower({strip('method')}), '') AS method, nullif(lower({strip('status')}), '') AS status,
         nullif({strip('payment_ref')}, '') AS payment_ref
  FROM deliveries)
"""


def with_warehouse(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES.strip()}\n{select}"


def _per_line(table: str, expr: str, name: str) -> str:
    return f"SELECT load_seq, {expr} AS {name} FROM {table}"


def _failing(table: str, cond: str, code: str) -> str:
    return f"SELECT load_seq, '{code}' AS reason_code FROM {table} WHERE {cond}"


STRIP_TEXT_SQL = _per_line("user_rows", strip("name"), "name")
NORMALIZE_EMAIL_SQL = _per_line("user_rows", email("email"), "email")
TITLE_CASE_SQL = _per_line("course_rows", title("category"), "category")
PARSE_AMOUNT_SQL = (
    f"SELECT load_seq, {amount_value('base_cost')} AS value, "
    f"{amount_stored('base_cost')} AS stored FROM course_rows"
)
PARSE_DATE_SQL = _per_line("enrollment_rows", parse_date("enrolled_on"), "enrolled_on")
DATE_OR_DEFAULT_SQL = _per_line(
    "user_rows", f"coalesce({parse_date('signup_date')}, DATE '2026-01-01')", "signup_date"
)
NORMALIZE_CITY_SQL = _per_line("user_rows", city("city"), "city")
NORMALIZE_CHANNEL_SQL = _per_line("campaign_rows", channel("channel"), "channel")
NORMALIZE_MODALITY_SQL = _per_line("course_rows", modality("modality"), "modality")
DIGITS_OR_NULL_SQL = _per_line("enrollment_rows", digits("source_id"), "source_id")
DIGITS_OR_ZERO_SQL = _per_line("enrollment_rows", f"coalesce({digits('progress')}, 0)", "progress")
STAGE_AS_TEXT_SQL = f"SELECT load_seq, {', '.join(USER_COLS)} FROM user_rows"
DROP_BLANK_ROWS_SQL = (
    f"SELECT load_seq, email, amount FROM enrollment_rows WHERE {not_blank(ENROLLMENT_COLS)}"
)
MIN_WIDTH_FILTER_SQL = "SELECT load_seq, cells FROM campaign_note_rows WHERE len(cells) >= 5"
RULE_REQUIRED_SQL = _failing("course_rows", f"{key('course_name')} = ''", "course_empty")
RULE_CONTAINS_SQL = _failing("user_rows", f"NOT contains({email('email')}, '@')", "email_no_at")
RULE_NUMERIC_SQL = _failing("course_rows", f"{amount_text('base_cost')} IS NULL", "cost_invalid")
RULE_VALID_DATE_SQL = _failing("enrollment_rows", f"{parse_date('enrolled_on')} IS NULL", "date_invalid")
RULE_POSITIVE_SQL = _failing(
    "enrollment_rows", f"coalesce({amount_value('amount')} > 0, false) = false", "amount_invalid"
)
VALIDATE_AND_ROUTE_SQL = f"""
SELECT load_seq, CASE WHEN r IS NULL THEN 'valid' ELSE 'rejected' END AS route, r AS reason_code
FROM (SELECT load_seq, CASE WHEN {key('course_name')} = '' THEN 'course_empty'
                            WHEN {amount_text('base_cost')} IS NULL THEN 'cost_invalid' END AS r
      FROM course_rows WHERE {not_blank(COURSE_COLS)})
"""
TABLE_SCAN_SQL = "SELECT load_seq, email, campaign_name, amount FROM enrollment_rows"

DIM_USER_SQL = with_warehouse("SELECT * FROM dim_user")
DIM_COURSE_SQL = with_warehouse("SELECT * FROM dim_course")
DIM_CAMPAIGN_SQL = with_warehouse("SELECT * FROM dim_campaign")
FACT_ENROLLMENT_SQL = with_warehouse("SELECT * FROM fact_enrollment")
SURROGATE_LOOKUP_SQL = with_warehouse(
    "SELECT load_seq, user_sk, course_sk, campaign_sk FROM resolved"
)
ORPHAN_ROWS_SQL = with_warehouse(
    """SELECT load_seq, 'user' AS dimension FROM resolved WHERE user_sk IS NULL
UNION ALL SELECT load_seq, 'course' FROM resolved WHERE course_sk IS NULL
UNION ALL SELECT load_seq, 'campaign' FROM resolved WHERE campaign_sk IS NULL"""
)
ENRICH_WITH_DEFAULTS_SQL = with_warehouse("SELECT campaign_name, owner, objective FROM dim_campaign")
DEDUP_KEEP_FIRST_SQL = with_warehouse(
    """SELECT load_seq, e AS email, k AS kept, CASE WHEN NOT k THEN 'email_duplicate' END AS reason_code
FROM (SELECT load_seq, e, row_number() OVER (PARTITION BY e ORDER BY load_seq) = 1 AS k
      FROM ju WHERE r0 IS NULL)"""
)
DEDUP_FACT_GRAIN_SQL = with_warehouse(
    """SELECT load_seq, user_sk, course_sk, campaign_sk, d AS enrolled_on,
       row_number() OVER (PARTITION BY user_sk, course_sk, campaign_sk, d ORDER BY load_seq) = 1 AS kept
FROM je WHERE r0 IS NULL"""
)
DEDUP_KEEP_LAST_SQL = with_warehouse("SELECT campaign_name, owner, objective, load_seq FROM last_note")
SURROGATE_KEY_SQL = with_warehouse(
    "SELECT load_seq, row_number() OVER (ORDER BY load_seq) AS course_sk "
    "FROM judged_courses WHERE reason_code IS NULL"
)
STAR_JOIN_SQL = with_warehouse(
    "SELECT enrollment_sk, course_name, category, modality, amount, progress FROM star"
)
REVENUE_BY_CAMPAIGN_SQL = with_warehouse(
    """SELECT campaign_name, channel, count(*) AS enrollments, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM fact_enrollment JOIN dim_campaign USING (campaign_sk)
GROUP BY campaign_name, channel ORDER BY revenue DESC"""
)
REVENUE_BY_COURSE_SQL = with_warehouse(
    """SELECT course_name, category, modality, count(*) AS enrollments,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, avg(CAST(progress AS DOUBLE)) AS avg_progress
FROM star GROUP BY course_name, category, modality ORDER BY revenue DESC"""
)
ORDER_BY_REVENUE_SQL = with_warehouse(
    """SELECT row_number() OVER (ORDER BY revenue DESC, campaign_name) AS position, campaign_name, revenue
FROM (SELECT campaign_name, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
      FROM fact_enrollment JOIN dim_campaign USING (campaign_sk) GROUP BY campaign_name)"""
)
CONTROL_TOTALS_SQL = with_warehouse(
    """SELECT table_name, total FROM (
  SELECT 1 AS pos, 'src_users' AS table_name, (SELECT count(*) FROM stg_users) AS total
  UNION ALL SELECT 2, 'stg_users', (SELECT count(*) FROM stg_users)
  UNION ALL SELECT 3, 'dim_user', (SELECT count(*) FROM dim_user)
  UNION ALL SELECT 4, 'fact_enrollment', (SELECT count(*) FROM fact_enrollment)
  UNION ALL SELECT 5, 'reject_log', (SELECT count(*) FROM reject_log)) ORDER BY pos"""
)
LOAD_COUNTS_SQL = with_warehouse(
    """SELECT 'stg_users' AS table_name, count(*) AS rows FROM stg_users
UNION ALL SELECT 'stg_courses', count(*) FROM stg_courses
UNION ALL SELECT 'stg_campaigns', count(*) FROM stg_campaigns
UNION ALL SELECT 'stg_enrollments', count(*) FROM stg_enrollments
UNION ALL SELECT 'stg_payments', count(*) FROM stg_payments
UNION ALL SELECT 'stg_campaign_notes', count(*) FROM stg_notes
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_course', count(*) FROM dim_course
UNION ALL SELECT 'dim_campaign', count(*) FROM dim_campaign
UNION ALL SELECT 'fact_enrollment', count(*) FROM fact_enrollment
UNION ALL SELECT 'reject_log', count(*) FROM reject_log"""
)
FORMAT_MEASURES_SQL = with_warehouse(
    """SELECT course_name, '$' || format('{:,.2f}', revenue) AS revenue_text,
       format('{:.1f}', avg_progress) || '%' AS progress_text
FROM (SELECT course_name, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
             avg(CAST(progress AS DOUBLE)) AS avg_progress FROM star GROUP BY course_name)"""
)
REVENUE_BY_MONTH_SQL = with_warehouse(
    """SELECT CAST(date_trunc('month', enrolled_on) AS DATE) AS month, count(*) AS enrollments,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM fact_enrollment GROUP BY 1"""
)
REVENUE_BY_CITY_SQL = with_warehouse(
    """SELECT city, count(*) AS enrollments, count(DISTINCT user_sk) AS users,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM fact_enrollment JOIN dim_user USING (user_sk) GROUP BY city"""
)
CAMPAIGN_BUDGET_RETURN_SQL = with_warehouse(
    """SELECT campaign_name, budget, count(enrollment_sk) AS enrollments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN budget <> 0 THEN CAST(coalesce(sum(amount), 0) AS DOUBLE) / CAST(budget AS DOUBLE) END
         AS return_ratio
FROM dim_campaign LEFT JOIN fact_enrollment USING (campaign_sk) GROUP BY campaign_name, budget"""
)
USER_ACTIVITY_SUMMARY_SQL = with_warehouse(
    """SELECT user_sk, email, count(*) AS enrollments, count(DISTINCT course_sk) AS courses,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, min(enrolled_on) AS first_enrolled,
       max(enrolled_on) AS last_enrolled
FROM fact_enrollment JOIN dim_user USING (user_sk) GROUP BY user_sk, email"""
)
COURSE_CATEGORY_ROLLUP_SQL = with_warehouse(
    """SELECT 'category_modality' AS level, category, modality, count(*) AS enrollments,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM star GROUP BY category, modality
UNION ALL SELECT 'category', category, NULL, count(*), CAST(sum(amount) AS DECIMAL(20,2))
FROM star GROUP BY category
UNION ALL SELECT 'total', NULL, NULL, count(*), CAST(sum(amount) AS DECIMAL(20,2)) FROM star"""
)
SIGNUP_COHORT_REVENUE_SQL = with_warehouse(
    """SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
       CAST(date_trunc('month', enrolled_on) AS DATE) AS activity_month,
       count(DISTINCT user_sk) AS users, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM fact_enrollment JOIN dim_user USING (user_sk) GROUP BY 1, 2"""
)
PROGRESS_BAND_DISTRIBUTION_SQL = with_warehouse(
    """SELECT modality, band, count(*) AS enrollments,
       count(*) / sum(count(*)) OVER (PARTITION BY modality) AS share
FROM (SELECT modality, CASE WHEN progress <= 24 THEN '0-24' WHEN progress <= 49 THEN '25-49'
                            WHEN progress <= 74 THEN '50-74' WHEN progress <= 100 THEN '75-100'
                            ELSE '>100' END AS band FROM star)
GROUP BY modality, band"""
)
TOP_COURSES_BY_CAMPAIGN_SQL = with_warehouse(
    """SELECT campaign_name, course_name, revenue, enrollments, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT campaign_name, course_name, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS enrollments,
         rank() OVER (PARTITION BY campaign_name ORDER BY sum(amount) DESC) AS rnk
  FROM fact_enrollment JOIN dim_campaign USING (campaign_sk) JOIN dim_course USING (course_sk)
  GROUP BY campaign_name, course_name) WHERE rnk <= 3"""
)
MONTHLY_RUNNING_REVENUE_SQL = with_warehouse(
    """SELECT campaign_name, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY campaign_name ORDER BY month) AS DECIMAL(20,2)) AS running_revenue
FROM (SELECT campaign_name, CAST(date_trunc('month', enrolled_on) AS DATE) AS month,
             CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
      FROM fact_enrollment JOIN dim_campaign USING (campaign_sk) GROUP BY 1, 2)"""
)
PRICE_DEVIATION_REPORT_SQL = with_warehouse(
    """SELECT course_name, base_cost, count(*) AS enrollments,
       count(*) FILTER (WHERE amount < base_cost) AS below_list,
       count(*) FILTER (WHERE amount > base_cost) AS above_list,
       avg(CASE WHEN base_cost <> 0 THEN CAST(amount AS DOUBLE) / CAST(base_cost AS DOUBLE) END) AS mean_ratio
FROM star GROUP BY course_name, base_cost"""
)
PAYMENTS_CLEANSED_SQL = f"""
SELECT load_seq, {digits('payment_id')} AS payment_id, {email('email')} AS email,
       {parse_date('paid_on')} AS paid_on, {signed_amount('amount')} AS amount,
       nullif(lower({strip('method')}), '') AS method, nullif(lower({strip('status')}), '') AS status,
       nullif({strip('payment_ref')}, '') AS payment_ref
FROM payment_rows WHERE {not_blank(PAYMENT_COLS)}
"""
PAYMENT_REDELIVERY_DEDUP_SQL = with_warehouse("SELECT load_seq, payment_ref, copies FROM deliveries")
PAYMENT_REF_REPEATS_SQL = with_warehouse(
    """SELECT payment_ref, count(*) AS deliveries, count(DISTINCT nullif(email, '')) AS emails,
       count(DISTINCT payment_id) AS payment_ids
FROM clean_deliveries WHERE payment_ref IS NOT NULL GROUP BY payment_ref HAVING count(*) >= 2"""
)
PAYMENT_ENROLLMENT_RECONCILIATION_SQL = with_warehouse(
    """, enrolled AS (SELECT email, sum(amount) AS enrolled FROM fact_enrollment JOIN dim_user USING (user_sk)
                  GROUP BY email),
paid AS (SELECT email, sum(amount) AS paid FROM clean_deliveries
         WHERE status = 'pagado' AND amount IS NOT NULL AND email IN (SELECT email FROM dim_user)
         GROUP BY email)
SELECT email, CAST(coalesce(enrolled, 0) AS DECIMAL(20,2)) AS enrolled,
       CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS paid,
       CAST(coalesce(enrolled, 0) - coalesce(paid, 0) AS DECIMAL(21,2)) AS difference
FROM enrolled FULL OUTER JOIN paid USING (email)"""
)
UNMATCHED_PAYMENTS_SQL = with_warehouse(
    """SELECT email, count(*) AS deliveries, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS amount,
       count(*) FILTER (WHERE status = 'pagado') AS paid_deliveries
FROM clean_deliveries WHERE email NOT IN (SELECT email FROM dim_user) GROUP BY email"""
)
REJECT_SUMMARY_SQL = with_warehouse(
    """SELECT source_table, reason_code, count(*) AS rejects,
       count(*) / max(staged) AS share
FROM reject_log JOIN (
  SELECT 'stg_users' AS source_table, count(*) AS staged FROM stg_users
  UNION ALL SELECT 'stg_courses', count(*) FROM stg_courses
  UNION ALL SELECT 'stg_campaigns', count(*) FROM stg_campaigns
  UNION ALL SELECT 'stg_enrollments', count(*) FROM stg_enrollments) USING (source_table)
GROUP BY source_table, reason_code"""
)
STAGE_RECONCILIATION_SQL = with_warehouse(
    """SELECT table_name, staged, loaded, rejected, staged = loaded + rejected AS balanced FROM (
  SELECT 1 AS pos, 'stg_users' AS table_name, (SELECT count(*) FROM stg_users) AS staged,
         (SELECT count(*) FROM dim_user) AS loaded,
         (SELECT count(*) FROM reject_log WHERE source_table = 'stg_users') AS rejected
  UNION ALL SELECT 2, 'stg_courses', (SELECT count(*) FROM stg_courses), (SELECT count(*) FROM dim_course),
         (SELECT count(*) FROM reject_log WHERE source_table = 'stg_courses')
  UNION ALL SELECT 3, 'stg_campaigns', (SELECT count(*) FROM stg_campaigns),
         (SELECT count(*) FROM dim_campaign),
         (SELECT count(*) FROM reject_log WHERE source_table = 'stg_campaigns')
  UNION ALL SELECT 4, 'stg_enrollments', (SELECT count(*) FROM stg_enrollments),
         (SELECT count(*) FROM fact_enrollment),
         (SELECT count(*) FROM reject_log WHERE source_table = 'stg_enrollments')) ORDER BY pos"""
)
ORPHAN_KEY_REPORT_SQL = with_warehouse(
    """SELECT dimension, value, count(*) AS lines FROM (
  SELECT CASE reason_code WHEN 'user_unknown' THEN 'user' WHEN 'course_unknown' THEN 'course'
              ELSE 'campaign' END AS dimension,
         CASE reason_code WHEN 'user_unknown' THEN email_key WHEN 'course_unknown' THEN course_key
              ELSE campaign_key END AS value
  FROM judged_enrollments
  WHERE reason_code IN ('user_unknown', 'course_unknown', 'campaign_unknown'))
GROUP BY dimension, value"""
)
DUPLICATE_EMAIL_REPORT_SQL = with_warehouse(
    """SELECT e AS email, count(*) AS lines, min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq,
       count(DISTINCT email) AS distinct_raw
FROM ju WHERE r0 IS NULL GROUP BY e HAVING count(*) >= 2"""
)
CAMPAIGN_DATE_ANOMALIES_SQL = with_warehouse(
    """SELECT campaign_name, start_date, end_date,
       CASE WHEN start_date IS NULL THEN 'start_missing' WHEN end_date IS NULL THEN 'end_missing'
            ELSE 'ends_before_start' END AS issue
FROM dim_campaign WHERE start_date IS NULL OR end_date IS NULL OR end_date < start_date"""
)
_CITY_SPELLINGS = ", ".join(_q(s) for spellings in CITY_ALIASES.values() for s in spellings)
UNMAPPED_CITY_VALUES_SQL = with_warehouse(
    f"""SELECT {strip('city')} AS value, count(*) AS lines, count(DISTINCT e) AS users
FROM judged_users WHERE reason_code IS NULL AND city IS NOT NULL AND city <> ''
  AND lower({strip('city')}) NOT IN ({_CITY_SPELLINGS})
GROUP BY 1"""
)


def _profile(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {strip(c)} = '') AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length "
            f"FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _profile("user_rows", USER_COLS),
        _profile("course_rows", COURSE_COLS),
        _profile("campaign_rows", CAMPAIGN_COLS),
        _profile("enrollment_rows", ENROLLMENT_COLS),
        _profile("payment_rows", PAYMENT_COLS),
    ]
)
NOTE_CONFLICTS_SQL = with_warehouse(
    """SELECT n.campaign_name, n.notes, n.owners, l.owner AS winning_owner, l.objective AS winning_objective
FROM (SELECT campaign_name, count(*) AS notes, count(DISTINCT owner) AS owners,
             count(DISTINCT (owner, objective)) AS pairs
      FROM stg_notes GROUP BY campaign_name) n JOIN last_note l USING (campaign_name)
WHERE n.notes >= 2 AND n.pairs > 1"""
)
LATE_ENROLLMENT_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', landed_day) AS DATE) AS landed_month, count(*) AS lines,
       count(*) FILTER (WHERE lag_days > 14) AS late_lines, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT landed_day, landed_day - d AS lag_days
      FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_day,
                   {parse_date('enrolled_on')} AS d FROM enrollment_rows
            WHERE {not_blank(ENROLLMENT_COLS)}) WHERE d IS NOT NULL)
GROUP BY 1
"""

INCREMENTAL_ENROLLMENT_LOAD_SQL = FACT_ENROLLMENT_SQL
FACT_PARTITIONED_WRITE_SQL = with_warehouse(
    """SELECT CAST(date_trunc('month', enrolled_on) AS DATE) AS month, count(*) AS rows
FROM fact_enrollment GROUP BY 1"""
)
TABLE_APPEND_SQL = (
    "SELECT load_seq, payment_id, email, paid_on, amount, method, payment_ref, status, landed_at "
    "FROM payment_rows"
)
CONSTRAINT_CHECK_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS \"check\", "
    "CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS row_id WHERE false"
)
LOAD_STAGING_SQL = with_warehouse(
    """SELECT 'stg_users' AS table_name, count(*) AS rows FROM stg_users
UNION ALL SELECT 'stg_courses', count(*) FROM stg_courses
UNION ALL SELECT 'stg_campaigns', count(*) FROM stg_campaigns
UNION ALL SELECT 'stg_enrollments', count(*) FROM stg_enrollments
UNION ALL SELECT 'stg_payments', count(*) FROM stg_payments
UNION ALL SELECT 'stg_campaign_notes', count(*) FROM stg_notes"""
)
FULL_REFRESH_SQL = CONTROL_TOTALS_SQL
RERUN_AFTER_STOP_SQL = CONTROL_TOTALS_SQL
XLSX_INGEST_SQL = (
    "SELECT row_number() OVER (ORDER BY load_seq) AS row_seq, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in ENROLLMENT_COLS)
    + " FROM enrollment_rows"
)
CSV_INGEST_SQL = (
    "SELECT row_number() OVER (ORDER BY load_seq) AS row_seq, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in PAYMENT_COLS)
    + " FROM payment_rows"
)
DOCX_TABLE_INGEST_SQL = (
    "SELECT doc_name, table_no, row_no, list_transform(cells, lambda c: "
    + strip("c")
    + ") AS cells FROM campaign_note_rows WHERE row_no > 0"
)

ENROLLMENT_STREAM_FACT_SQL = FACT_ENROLLMENT_SQL
USER_STREAM_UPSERT_SQL = DIM_USER_SQL
REJECT_STREAM_COUNTS_SQL = with_warehouse(
    """SELECT reason_code, count(*) AS rejects, (SELECT count(*) FROM stg_enrollments) AS landed_lines
FROM judged_enrollments WHERE reason_code IS NOT NULL GROUP BY reason_code"""
)
PAYMENT_STREAM_DAILY_TOTALS_SQL = with_warehouse(
    """SELECT paid_on, count(*) AS deliveries, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM clean_deliveries WHERE status = 'pagado' AND amount IS NOT NULL AND paid_on IS NOT NULL
GROUP BY paid_on"""
)
LATE_ROW_MONITOR_SQL = f"""
SELECT landed_day, count(*) AS lines, count(*) FILTER (WHERE d IS NULL) AS unparsable,
       count(*) FILTER (WHERE d IS NOT NULL AND landed_day - d > 14) AS late
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_day, {parse_date('enrolled_on')} AS d
      FROM enrollment_rows WHERE {not_blank(ENROLLMENT_COLS)})
GROUP BY landed_day
"""

PAYER_IDENTITY_COMPONENTS_SQL = with_warehouse(
    """, payer_lines AS (
  SELECT """ + email("email") + """ AS email, nullif(""" + strip("payment_ref") + """, '') AS ref
  FROM stg_payments),
nodes AS (SELECT DISTINCT email FROM payer_lines WHERE email <> ''),
links AS (
  SELECT DISTINCT a.email AS a, b.email AS b FROM payer_lines a JOIN payer_lines b USING (ref)
  WHERE a.email <> '' AND b.email <> '' AND a.email <> b.email),
reach(node, comp) AS (
  SELECT email, email FROM nodes
  UNION SELECT l.b, r.comp FROM reach r JOIN links l ON l.a = r.node),
labelled AS (SELECT node AS email, min(comp) AS component FROM reach GROUP BY node)
SELECT email, component, count(*) OVER (PARTITION BY component) AS component_size FROM labelled"""
).replace("WITH ", "WITH RECURSIVE ", 1)

FACT_PAYMENT_SQL = with_warehouse(
    f""", pay AS (
  SELECT s.*, u.user_sk, {digits('payment_id')} AS c_id, {parse_date('paid_on')} AS c_paid_on,
         {signed_amount('amount')} AS c_amount,
         CASE WHEN c_paid_on IS NULL THEN 'date_invalid' WHEN c_amount IS NULL THEN 'amount_invalid'
              WHEN u.user_sk IS NULL THEN 'user_unknown' END AS r0
  FROM stg_payments s LEFT JOIN dim_user u ON u.email = {email('s.email')}),
judged_payments AS (SELECT *, {_dedup('load_seq', ', '.join(PAYMENT_COLS), 'payment_duplicate')} FROM pay)
SELECT row_number() OVER (ORDER BY load_seq) AS payment_sk, user_sk, c_id AS payment_id, c_paid_on AS paid_on,
       c_amount AS amount, nullif(lower({strip('method')}), '') AS method,
       nullif(lower({strip('status')}), '') AS status, nullif({strip('payment_ref')}, '') AS payment_ref
FROM judged_payments WHERE reason_code IS NULL"""
)
DIM_USER_HISTORY_SQL = f"""
WITH lines AS (
  SELECT load_seq, landed_at, {email('email')} AS e, {strip('name')} AS n, {city('city')} AS c,
         coalesce({parse_date('signup_date')}, DATE '2026-01-01') AS d
  FROM user_rows WHERE {not_blank(USER_COLS)} AND contains({email('email')}, '@')),
opened AS (
  SELECT * FROM lines WINDOW w AS (PARTITION BY e ORDER BY load_seq)
  QUALIFY row_number() OVER w = 1 OR n IS DISTINCT FROM lag(n) OVER w OR c IS DISTINCT FROM lag(c) OVER w
          OR d IS DISTINCT FROM lag(d) OVER w)
SELECT e AS email, row_number() OVER w AS version, n AS name, c AS city, d AS signup_date, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY e ORDER BY load_seq)
"""
ENROLLMENT_PAYMENT_MATCHING_SQL = with_warehouse(
    """, wanted AS (
  SELECT enrollment_sk, email, amount,
         row_number() OVER (PARTITION BY email, amount ORDER BY enrolled_on, enrollment_sk) AS nth
  FROM fact_enrollment JOIN dim_user USING (user_sk)),
offered AS (
  SELECT load_seq AS payment_seq, email, amount, paid_on,
         row_number() OVER (PARTITION BY email, amount ORDER BY paid_on NULLS LAST, load_seq) AS nth
  FROM clean_deliveries WHERE status = 'pagado')
SELECT enrollment_sk, email, amount, payment_seq, paid_on FROM wanted LEFT JOIN offered USING (email, amount, nth)"""
)
COURSE_COMPANIONS_SQL = with_warehouse(
    """, taken AS (SELECT DISTINCT user_sk, course_name FROM star),
shared AS (
  SELECT a.course_name, b.course_name AS companion, count(*) AS shared_users
  FROM taken a JOIN taken b USING (user_sk) WHERE a.course_name <> b.course_name GROUP BY ALL)
SELECT course_name, row_number() OVER (PARTITION BY course_name ORDER BY shared_users DESC, companion) AS rank,
       companion, shared_users
FROM shared QUALIFY rank <= 5"""
)
_EARLY = "landed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'"
# Lines whose user was unknown to the first run and that the later dimension accepts.
ENROLLMENT_REJECT_REPLAY_SQL = with_warehouse(
    f""", known AS (
  SELECT DISTINCT {email('email')} AS e FROM user_rows WHERE {_EARLY})
SELECT load_seq, user_sk, course_sk, campaign_sk, {digits('source_id')} AS source_id, d AS enrolled_on,
       {amount_stored('amount')} AS amount, coalesce({digits('progress')}, 0) AS progress
FROM judged_enrollments WHERE reason_code IS NULL AND email_key NOT IN (SELECT e FROM known)"""
).replace("FROM enrollment_rows WHERE ", f"FROM enrollment_rows WHERE {_EARLY} AND ", 1)
