"""Reference SQL of the batch jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job of ``buzzwatch.plans.jobs``
returns; the tests run it in DuckDB with every input table registered as a
view of the same name and compare the rows.  It is a specification, not an
execution path: the jobs themselves never run it.

DuckDB has no look-around and its ``lower`` maps ``İ`` to a plain ``i``, so
the SQL mimics Java's lower-casing (``İ`` to ``i`` plus a combining dot) and
tests word boundaries by wrapping every run of word characters in the
control characters 0x01 and 0x02: a term occurs as a word exactly when its
wrapped form, with 0x02 in front if it starts with a non-word character and
0x01 behind if it ends with one, is a substring of the wrapped text.
"""

from __future__ import annotations

_W = r"[\p{L}\p{Nd}_]"
_EOL = r"[\n\r\x{85}\x{2028}\x{2029}]"


def _lower(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def _norm(x: str) -> str:
    return f"regexp_replace({_lower(x)}, '[[:punct:]]', '', 'g')"


def _wrap(x: str) -> str:
    return rf"regexp_replace({x}, '({_W}+)', chr(1) || '\1' || chr(2), 'g')"


def _wrapped_term(x: str) -> str:
    """The needle for ``x`` occurring as a word; the empty term needs any word (0x01)."""
    return (f"CASE WHEN {x} = '' THEN chr(1) ELSE "
            f"(CASE WHEN regexp_matches({x}, '^{_W}') THEN '' ELSE chr(2) END) || {_wrap(x)} || "
            f"(CASE WHEN regexp_matches({x}, '{_W}$') THEN '' ELSE chr(1) END) END")


def _tick(ts: str, seconds: int) -> str:
    return f"(epoch_us({ts}) // {seconds * 1_000_000})"


def _tick_start(tick: str, seconds: int) -> str:
    return f"make_timestamp(({tick}) * {seconds * 1_000_000})"


_EN_ES = "en_es AS (SELECT * FROM statuses WHERE lang IN ('en', 'es'))"
_LEXICON = "lexicon AS (SELECT DISTINCT language, word FROM stop_terms WHERE language IN ('en', 'es'))"
_PRODUCT_RULES = (
    "product_rules AS (SELECT rule_id, threshold, "
    "CAST(CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') THEN try_cast(product_id AS INTEGER) END "
    "AS BIGINT) AS pid FROM alert_rules WHERE rule_type = 'ProductRule')")
_BRAND_RULES = "brand_rules AS (SELECT rule_id, threshold FROM alert_rules WHERE rule_type = 'BrandRule')"
_WATCHED = ("watched AS (SELECT product_id, name FROM product_catalog "
            "WHERE product_id IN (SELECT pid FROM product_rules WHERE pid IS NOT NULL))")


def _name_tokens(source: str = "product_catalog") -> str:
    low = f"rtrim({_lower('name')}, ' ')"
    return (f"name_tokens AS (SELECT product_id, CASE WHEN {low} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({low}, ' ') END AS tokens FROM {source} WHERE name IS NOT NULL)")


def _stop_list(languages: tuple[str, ...]) -> str:
    langs = ", ".join(f"'{x}'" for x in languages)
    return (f"stop AS (SELECT coalesce(list(DISTINCT word), []::VARCHAR[]) AS words "
            f"FROM lexicon WHERE language IN ({langs}))")


_REMOVED = ("removed AS (SELECT t.product_id, list_filter(t.tokens, lambda x: x <> '' AND NOT "
            "list_contains(s.words, x)) AS words FROM name_tokens t, stop s)")

_KEYWORDS = ("keywords AS (SELECT DISTINCT product_id, regexp_replace(w, '[[:punct:]]', '', 'g') AS keyword "
             "FROM (SELECT product_id, unnest(words) AS w FROM removed))")

_KEYWORDS_CLEAN = (
    "keywords AS (SELECT DISTINCT product_id, w AS keyword FROM (SELECT t.product_id, unnest(list_filter("
    "list_transform(t.tokens, lambda x: regexp_replace(x, '[[:punct:]]', '', 'g')), "
    "lambda x: x <> '' AND NOT list_contains(s.words, x))) AS w FROM name_tokens t, stop s))")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _keyword_ctes(clean: bool) -> list[str]:
    return [_PRODUCT_RULES, _WATCHED, _LEXICON, _name_tokens("watched"), _stop_list(("en", "es")),
            _KEYWORDS_CLEAN if clean else _REMOVED, *([] if clean else [_KEYWORDS])]


def _hits_ctes(clean: bool = False, ignore_case: bool = False, multiline: bool = False, seconds: int = 5) -> list[str]:
    text = _lower("text") if ignore_case else "text"
    single = "" if multiline else f" AND NOT regexp_matches(text, '{_EOL}')"
    posts = (f"posts AS (SELECT row_number() OVER () AS rid, status_id, author_id, created_at, {_wrap(text)} AS wt "
             f"FROM en_es WHERE text IS NOT NULL{single})")
    needles = f"needles AS (SELECT product_id, {_wrapped_term('keyword')} AS needle FROM keywords)"
    hits = ("hits AS (SELECT DISTINCT p.rid, p.status_id, p.author_id, n.product_id, p.created_at, "
            f"{_tick('p.created_at', seconds)} AS tick FROM posts p JOIN needles n ON contains(p.wt, n.needle))")
    return [_EN_ES, *_keyword_ctes(clean), posts, needles, hits]


def _names_ctes(multiline: bool = False) -> list[str]:
    single = "" if multiline else f" AND NOT regexp_matches(text, '{_EOL}')"
    posts = (f"posts AS (SELECT status_id, created_at, received_at, text, {_wrap(_lower('text'))} AS wt "
             f"FROM en_es WHERE text IS NOT NULL{single})")
    names = (f"names AS (SELECT product_id, {_norm('name')} AS nn FROM product_catalog WHERE name IS NOT NULL)")
    needles = f"needles AS (SELECT product_id, {_wrapped_term('nn')} AS needle FROM names)"
    matches = ("matches AS (SELECT p.status_id, p.created_at, p.received_at, p.text, n.product_id FROM posts p "
               "JOIN needles n ON contains(p.wt, n.needle))")
    return [_EN_ES, posts, names, needles, matches]


def _brand_ctes(mode: str = "whole") -> list[str]:
    terms = f"terms AS (SELECT DISTINCT {_norm('term')} AS nt FROM brand_terms)"
    if mode == "whole":
        matches = (f"brand AS (SELECT * FROM en_es e WHERE text IS NOT NULL AND "
                   f"{_lower('text')} IN (SELECT nt FROM terms))")
        return [_EN_ES, terms, matches]
    posts = f"posts AS (SELECT *, {_wrap(_lower('text'))} AS wt FROM en_es WHERE text IS NOT NULL)"
    needles = f"needles AS (SELECT {_wrapped_term('nt')} AS needle FROM terms)"
    matches = "brand AS (SELECT * EXCLUDE (wt) FROM posts p WHERE EXISTS (SELECT 1 FROM needles n WHERE contains(p.wt, n.needle)))"
    return [_EN_ES, terms, posts, needles, matches]


def _series(subjects: str, events: str, key: str, seconds: int, mode: str, prefix: str = "") -> list[str]:
    """Dense running means of ``events`` (key, tick) per subject of ``subjects`` (key).

    The CTEs are named ``<prefix>spine`` ... ``<prefix>rates``.
    """
    p = prefix
    rate = ("(curr_mean - prev_mean) * 100" if mode == "delta"
            else "(curr_mean - prev_mean) / prev_mean * 100")
    return [
        f"{p}bounds AS (SELECT min({_tick('created_at', seconds)}) AS o, "
        f"max({_tick('created_at', seconds)}) AS l FROM statuses)",
        f"{p}spine AS (SELECT s.{key}, t.tick FROM {subjects} s, "
        f"(SELECT unnest(generate_series(o, l)) AS tick FROM {p}bounds) t)",
        f"{p}counts AS (SELECT {key}, tick, count(*) AS x FROM {events} GROUP BY ALL)",
        f"{p}filled AS (SELECT sp.{key}, sp.tick, CAST(coalesce(c.x, 0) AS BIGINT) AS mentions, "
        f"sp.tick - b.o + 1 AS n FROM {p}spine sp LEFT JOIN {p}counts c ON c.{key} = sp.{key} "
        f"AND c.tick = sp.tick, {p}bounds b)",
        f"{p}sums AS (SELECT *, CAST(sum(mentions) OVER (PARTITION BY {key} ORDER BY tick ROWS BETWEEN "
        f"UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS mention_sum FROM {p}filled)",
        f"{p}means AS (SELECT *, mention_sum / n AS curr_mean, "
        f"CASE WHEN n = 1 THEN 0.0 ELSE (mention_sum - mentions) / (n - 1) END AS prev_mean FROM {p}sums)",
        f"{p}rates AS (SELECT {key}, tick, mentions, mention_sum, n AS ticks, prev_mean, curr_mean, "
        f"CASE WHEN prev_mean = 0 THEN 0.0 ELSE {rate} END AS rate FROM {p}means)",
    ]


def _brand_rates_ctes(brand_mode: str = "whole", seconds: int = 5, mode: str = "delta", prefix: str = "",
                      with_posts: bool = True) -> list[str]:
    brand = _brand_ctes(brand_mode)
    return [*(brand if with_posts else brand[1:]), f"{prefix}brand_subject AS (SELECT 'brand' AS subject)",
            f"{prefix}brand_events AS (SELECT 'brand' AS subject, {_tick('created_at', seconds)} AS tick FROM brand)",
            *_series(f"{prefix}brand_subject", f"{prefix}brand_events", "subject", seconds, mode, prefix)]


def _product_rates_ctes(mode: str = "delta", **hit_options) -> list[str]:
    return [*_hits_ctes(**hit_options), "subjects AS (SELECT product_id FROM watched)",
            *_series("subjects", "hits", "product_id", 5, mode)]


_RATE_COLS = "tick, mentions, mention_sum, ticks, prev_mean, curr_mean, rate"

_BRAND_FIRE = (
    "SELECT 'BrandNotification' AS type, r.rate AS percentage_exceeded, b.rule_id AS brand_rule_id, "
    "NULL::VARCHAR AS product_rule_id, NULL::TIMESTAMP AS moment, r.tick, NULL::BIGINT AS product_id "
    "FROM rates r JOIN brand_rules b ON b.threshold IS NOT NULL AND b.threshold <= r.rate")


def _product_fire(scoped: bool) -> str:
    scope = " AND p.pid = r.product_id" if scoped else ""
    return ("SELECT 'ProductNotification' AS type, r.rate AS percentage_exceeded, NULL::VARCHAR AS brand_rule_id, "
            "p.rule_id AS product_rule_id, NULL::TIMESTAMP AS moment, r.tick, r.product_id "
            f"FROM rates r JOIN product_rules p ON p.threshold IS NOT NULL AND p.threshold <= r.rate{scope}")


# ------------------------------------------------------------------ queries

LANGUAGE_FILTER_SQL = "SELECT status_id, created_at, lang, text FROM statuses WHERE lang IN ('en', 'es')"

FIRST_DELIVERIES_SQL = (
    "SELECT status_id, author_id, created_at, received_at, lang, text FROM ("
    "SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS k FROM statuses) WHERE k = 1")

_FEED_CHECKS = f"""docs AS (
  SELECT line_id, received_at, payload, CASE WHEN json_valid(payload) THEN payload END AS doc FROM feed_payloads),
parsed AS (
  SELECT line_id, received_at, payload, doc, json_type(doc) AS doc_type,
         json_exists(doc, '$.id') AS has_id, json_exists(doc, '$.text') AS has_text,
         json_type(doc, '$.id') AS id_type, json_type(doc, '$.text') AS text_type,
         json_type(doc, '$.created_at') AS created_type, json_extract_string(doc, '$.created_at') AS created_text,
         json_type(doc, '$.lang') AS lang_type, json_type(doc, '$.user.id') AS user_id_type
  FROM docs),
checked AS (
  SELECT *, try_strptime(substr(created_text, 5), '%b %d %H:%M:%S %z %Y') AS created_at,
    CASE WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
         WHEN NOT has_id AND NOT has_text THEN 'not_status'
         WHEN NOT has_id OR id_type NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) IS NULL THEN 'bad_id'
         WHEN NOT has_text OR text_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_text'
         WHEN created_type IS DISTINCT FROM 'VARCHAR'
              OR NOT regexp_full_match(created_text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}')
              OR try_strptime(substr(created_text, 5), '%b %d %H:%M:%S %z %Y') IS NULL THEN 'bad_created_at'
    END AS reason
  FROM parsed)
"""

POSTS_FROM_JSON_SQL = ("WITH " + _FEED_CHECKS +
                       "SELECT line_id, CAST(json_extract_string(doc, '$.id') AS BIGINT) AS status_id, "
                       "CASE WHEN user_id_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.user.id') AS BIGINT) END AS author_id, "
                       "created_at, CASE WHEN lang_type = 'VARCHAR' THEN json_extract_string(doc, '$.lang') END AS lang, "
                       "json_extract_string(doc, '$.text') AS text, received_at FROM checked WHERE reason IS NULL")

FEED_QUARANTINE_SQL = ("WITH " + _FEED_CHECKS +
                       "SELECT line_id, reason, payload, received_at FROM checked WHERE reason IS NOT NULL")

COERCED_RULES_SQL = (
    "SELECT rule_id, rule_type, threshold, CAST(CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') "
    "THEN try_cast(product_id AS INTEGER) END AS BIGINT) AS product_id FROM alert_rules")

ORPHAN_RULES_SQL = _with(_PRODUCT_RULES.replace("FROM alert_rules", ", product_id AS product_text FROM alert_rules")) + (
    "SELECT rule_id, product_text, CASE WHEN product_text IS NULL THEN 'missing' WHEN pid IS NULL THEN 'unreadable' "
    "ELSE 'unknown_product' END AS reason FROM product_rules "
    "WHERE pid IS NULL OR pid NOT IN (SELECT product_id FROM product_catalog)")

WATCHED_PRODUCTS_SQL = _with(_PRODUCT_RULES, _WATCHED) + "SELECT product_id, name FROM watched"

STOPWORD_LEXICON_SQL = _with(_LEXICON) + "SELECT language, word FROM lexicon"

NORMALIZED_TERMS_SQL = f"SELECT setting, term, {_norm('term')} AS normalized FROM brand_terms"

NORMALIZED_PRODUCT_NAMES_SQL = f"SELECT product_id, name, {_norm('name')} AS normalized FROM product_catalog"

NAME_TOKENS_SQL = _with(_name_tokens()) + "SELECT product_id, tokens FROM name_tokens"


def _stopwords_removed_sql(languages: tuple[str, ...]) -> str:
    return _with(_LEXICON, _name_tokens(), _stop_list(languages), _REMOVED) + "SELECT product_id, words FROM removed"


STOPWORDS_REMOVED_EN_SQL = _stopwords_removed_sql(("en",))
STOPWORDS_REMOVED_ES_SQL = _stopwords_removed_sql(("es",))
STOPWORDS_REMOVED_ANY_SQL = _stopwords_removed_sql(("en", "es"))

PRODUCT_KEYWORDS_SQL = _with(*_keyword_ctes(False)) + "SELECT product_id, keyword FROM keywords"
PRODUCT_KEYWORDS_CLEAN_SQL = _with(*_keyword_ctes(True)) + "SELECT product_id, keyword FROM keywords"

BRAND_MENTIONS_SQL = _with(*_brand_ctes("whole")) + (
    "SELECT status_id AS post_id, NULL::TIMESTAMP AS date, text AS description FROM brand")
BRAND_MENTIONS_CONTAINS_SQL = _with(*_brand_ctes("contains")) + (
    "SELECT status_id AS post_id, NULL::TIMESTAMP AS date, text AS description FROM brand")

PRODUCT_MENTIONS_SQL = _with(*_names_ctes(False)) + (
    "SELECT status_id AS post_id, NULL::TIMESTAMP AS date, text AS description, product_id FROM matches")
PRODUCT_MENTIONS_MULTILINE_SQL = _with(*_names_ctes(True)) + (
    "SELECT status_id AS post_id, NULL::TIMESTAMP AS date, text AS description, product_id FROM matches")

_HITS_SELECT = "SELECT status_id, product_id, created_at, tick FROM hits"
KEYWORD_HITS_SQL = _with(*_hits_ctes()) + _HITS_SELECT
KEYWORD_HITS_IGNORE_CASE_SQL = _with(*_hits_ctes(ignore_case=True)) + _HITS_SELECT
KEYWORD_HITS_MULTILINE_SQL = _with(*_hits_ctes(multiline=True)) + _HITS_SELECT
KEYWORD_HITS_CLEAN_SQL = _with(*_hits_ctes(clean=True)) + _HITS_SELECT

MENTIONS_EVENT_TIME_SQL = _with(*_brand_ctes("whole"), *_names_ctes(False)[1:]) + (
    "SELECT 'brand' AS kind, status_id AS post_id, created_at AS date, text AS description, "
    "NULL::BIGINT AS product_id FROM brand UNION ALL "
    "SELECT 'product', status_id, created_at, text, product_id FROM matches")

PRODUCT_MENTION_DAILY_SQL = _with(*_names_ctes(False)) + (
    "SELECT product_id, CAST(make_timestamp((epoch_us(created_at) // 86400000000) * 86400000000) AS DATE) AS day, "
    "count(*) AS mentions, count(DISTINCT status_id) AS distinct_posts FROM matches GROUP BY ALL")

BRAND_COUNTS_SQL = _with(*_brand_rates_ctes()) + (
    f"SELECT tick, {_tick_start('tick', 5)} AS tick_start, mentions FROM rates")
PRODUCT_COUNTS_SQL = _with(*_product_rates_ctes()) + (
    f"SELECT product_id, tick, {_tick_start('tick', 5)} AS tick_start, mentions FROM rates")

BRAND_RATES_SQL = _with(*_brand_rates_ctes()) + f"SELECT {_RATE_COLS} FROM rates"
BRAND_RATES_PERCENT_SQL = _with(*_brand_rates_ctes(mode="percent")) + f"SELECT {_RATE_COLS} FROM rates"
BRAND_RATES_HOURLY_SQL = _with(*_brand_rates_ctes(seconds=3600)) + f"SELECT {_RATE_COLS} FROM rates"
PRODUCT_RATES_SQL = _with(*_product_rates_ctes()) + f"SELECT product_id, {_RATE_COLS} FROM rates"
PRODUCT_RATES_PERCENT_SQL = _with(*_product_rates_ctes("percent")) + f"SELECT product_id, {_RATE_COLS} FROM rates"
PRODUCT_RATES_ACTIVE_SQL = _with(*_product_rates_ctes()) + (
    f"SELECT product_id, {_RATE_COLS} FROM rates WHERE mentions > 0")

BRAND_ALERTS_SQL = _with(*_brand_rates_ctes(), _BRAND_RULES) + _BRAND_FIRE
BRAND_ALERTS_PERCENT_SQL = _with(*_brand_rates_ctes(mode="percent"), _BRAND_RULES) + _BRAND_FIRE
BRAND_ALERTS_INTENDED_SQL = _with(*_brand_rates_ctes("contains", mode="percent"), _BRAND_RULES) + _BRAND_FIRE
PRODUCT_ALERTS_SQL = _with(*_product_rates_ctes()) + _product_fire(False)
PRODUCT_ALERTS_SCOPED_SQL = _with(*_product_rates_ctes()) + _product_fire(True)
PRODUCT_ALERTS_INTENDED_SQL = _with(*_product_rates_ctes(
    "percent", clean=True, ignore_case=True, multiline=True)) + _product_fire(True)


def _notifications_ctes() -> list[str]:
    brand_fire = _BRAND_FIRE.replace("FROM rates r", "FROM b_rates r")
    return [*_product_rates_ctes(), *_brand_rates_ctes(prefix="b_", with_posts=False), _BRAND_RULES,
            f"notes AS ({brand_fire} UNION ALL {_product_fire(False)})"]


NOTIFICATIONS_SQL = _with(*_notifications_ctes()) + "SELECT * FROM notes"

ALERT_SUMMARY_SQL = _with(*_notifications_ctes()) + (
    "SELECT coalesce(brand_rule_id, product_rule_id) AS rule_id, count(*) AS fires, min(tick) AS first_tick, "
    "max(tick) AS last_tick, max(percentage_exceeded) AS max_rate, count(DISTINCT product_id) AS products "
    "FROM notes GROUP BY 1")

_HISTORY = (
    "edits AS (SELECT DISTINCT e.rule_id, e.edit_id, e.edited_at, e.threshold FROM rule_edits e "
    "WHERE e.rule_id IN (SELECT rule_id FROM alert_rules)), "
    "history AS (SELECT r.rule_id, NULL::BIGINT AS edit_id, NULL::TIMESTAMPTZ AS valid_from, "
    "(SELECT min(edited_at) FROM edits e WHERE e.rule_id = r.rule_id) AS valid_to, r.threshold FROM alert_rules r "
    "UNION ALL SELECT rule_id, edit_id, edited_at, lead(edited_at) OVER (PARTITION BY rule_id ORDER BY edited_at, edit_id), "
    "threshold FROM edits)")

RULE_THRESHOLDS_ASOF_SQL = "WITH " + _HISTORY + " SELECT rule_id, edit_id, valid_from, valid_to, threshold FROM history"

def _as_of_fire(kind: str) -> str:
    """Rate rows joined with the threshold interval holding at each tick's end, where it fires."""
    end = "to_timestamp((r.tick + 1) * 5)"
    if kind == "brand":
        head = ("SELECT 'BrandNotification' AS type, r.rate AS percentage_exceeded, b.rule_id AS brand_rule_id, "
                "NULL::VARCHAR AS product_rule_id, NULL::TIMESTAMP AS moment, r.tick, NULL::BIGINT AS product_id "
                "FROM b_rates r JOIN brand_rules b ON TRUE")
    else:
        head = ("SELECT 'ProductNotification' AS type, r.rate AS percentage_exceeded, NULL::VARCHAR AS brand_rule_id, "
                "b.rule_id AS product_rule_id, NULL::TIMESTAMP AS moment, r.tick, r.product_id "
                "FROM rates r JOIN product_rules b ON TRUE")
    return (f"{head} JOIN history h ON h.rule_id = b.rule_id "
            f"AND (h.valid_from IS NULL OR h.valid_from <= {end}) AND (h.valid_to IS NULL OR {end} < h.valid_to) "
            "WHERE h.threshold IS NOT NULL AND h.threshold <= r.rate")


BRAND_ALERTS_RULE_HISTORY_SQL = (_with(*_brand_rates_ctes(prefix="b_"), _BRAND_RULES, _HISTORY)
                                 + _as_of_fire("brand"))

NOTIFICATIONS_RULE_HISTORY_SQL = (
    _with(*_product_rates_ctes(), *_brand_rates_ctes(prefix="b_", with_posts=False), _BRAND_RULES, _HISTORY)
    + _as_of_fire("brand") + " UNION ALL " + _as_of_fire("product"))


_MONITOR_TABLES = (("brand_mentions", BRAND_MENTIONS_SQL), ("product_mentions", PRODUCT_MENTIONS_SQL),
                   ("notifications", NOTIFICATIONS_SQL))
MONITOR_BATCH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in _MONITOR_TABLES)

NOTIFICATIONS_BACKFILL_SQL = (
    f"SELECT * FROM (SELECT *, CAST({_tick_start('tick', 5)} AS DATE) AS day FROM ({NOTIFICATIONS_SQL})) "
    "WHERE day IN (DATE '2026-03-04', DATE '2026-03-05')")

MENTION_UPSERT_SQL = _with(*_brand_ctes("whole"), *_names_ctes(False)[1:]) + (
    "SELECT status_id, subject, any_value(product_id) AS product_id, min(received_at) AS first_received, "
    "arg_min(text, received_at) AS text FROM ("
    "SELECT status_id, 'brand' AS subject, NULL::BIGINT AS product_id, received_at, text FROM brand UNION ALL "
    "SELECT status_id, 'product:' || CAST(product_id AS VARCHAR), product_id, received_at, text FROM matches) "
    "GROUP BY status_id, subject")

RESUME_RATES_FROM_STATE_SQL = _with(*_brand_ctes("whole"), *_hits_ctes()[1:]) + f""",
subjects AS (SELECT 'brand' AS subject_key UNION ALL SELECT 'product:' || CAST(product_id AS VARCHAR) FROM watched),
latest AS (SELECT max(last_tick) AS t FROM trend_state),
st AS (SELECT s.subject_key, coalesce(v.mention_sum, 0) AS s0, coalesce(v.tick_count, 0) AS n0,
              coalesce(v.last_tick, (SELECT t FROM latest)) AS t0
       FROM subjects s LEFT JOIN trend_state v ON v.subject_key = s.subject_key),
bounds AS (SELECT max({_tick('created_at', 5)}) AS l FROM statuses),
events AS (SELECT 'brand' AS subject_key, {_tick('created_at', 5)} AS tick FROM brand
           UNION ALL SELECT 'product:' || CAST(product_id AS VARCHAR), tick FROM hits),
spine AS (SELECT st.*, unnest(generate_series(t0 + 1, l)) AS tick FROM st, bounds WHERE t0 < l),
counts AS (SELECT subject_key, tick, count(*) AS x FROM events GROUP BY ALL),
filled AS (SELECT sp.subject_key, sp.tick, CAST(coalesce(c.x, 0) AS BIGINT) AS mentions, s0, n0, t0
           FROM spine sp LEFT JOIN counts c ON c.subject_key = sp.subject_key AND c.tick = sp.tick),
sums AS (SELECT *, CAST(s0 + sum(mentions) OVER (PARTITION BY subject_key ORDER BY tick ROWS BETWEEN UNBOUNDED
                PRECEDING AND CURRENT ROW) AS BIGINT) AS mention_sum, n0 + (tick - t0) AS ticks FROM filled),
means AS (SELECT *, mention_sum / ticks AS curr_mean,
                 CASE WHEN tick = t0 + 1 THEN (CASE WHEN n0 = 0 THEN 0.0 ELSE s0 / n0 END)
                      ELSE (mention_sum - mentions) / (ticks - 1) END AS prev_mean FROM sums)
SELECT subject_key, tick, mentions, mention_sum, ticks, prev_mean, curr_mean,
       CASE WHEN prev_mean = 0 THEN 0.0 ELSE (curr_mean - prev_mean) * 100 END AS rate FROM means
"""

MONITOR_RAW_FEED_SQL = (f"WITH parsed AS MATERIALIZED ({POSTS_FROM_JSON_SQL}), "
                        + NOTIFICATIONS_SQL.removeprefix("WITH ").replace("FROM statuses", "FROM parsed"))

_RULE_IDS = "rule_ids AS (SELECT rule_id FROM alert_rules WHERE rule_type IN ('BrandRule', 'ProductRule'))"

ALERT_PRECISION_SQL = _with(*_notifications_ctes(), _RULE_IDS, (
    "series AS (SELECT NULL::BIGINT AS product_id, tick, mention_sum, prev_mean FROM b_rates "
    "UNION ALL SELECT product_id, tick, mention_sum, prev_mean FROM rates)"), (
    "followed AS (SELECT coalesce(n.brand_rule_id, n.product_rule_id) AS rule_id, b.tick IS NOT NULL AS judged, "
    "(b.mention_sum - a.mention_sum) / 720 > a.prev_mean AS lasting FROM notes n "
    "JOIN series a ON a.tick = n.tick AND a.product_id IS NOT DISTINCT FROM n.product_id "
    "LEFT JOIN series b ON b.tick = n.tick + 720 AND b.product_id IS NOT DISTINCT FROM n.product_id)")) + (
    "SELECT r.rule_id, count(f.rule_id) AS notifications, count(*) FILTER (judged) AS judged, "
    "count(*) FILTER (lasting) AS lasting, "
    "CASE WHEN count(*) FILTER (judged) > 0 THEN count(*) FILTER (lasting) / count(*) FILTER (judged) END AS precision "
    "FROM rule_ids r LEFT JOIN followed f ON f.rule_id = r.rule_id GROUP BY r.rule_id")

ALERT_INCIDENTS_SQL = _with(*_notifications_ctes(), (
    "named AS (SELECT coalesce(brand_rule_id, product_rule_id) AS rule_id, CASE WHEN brand_rule_id IS NOT NULL "
    "THEN 'brand' ELSE 'product:' || CAST(product_id AS VARCHAR) END AS subject_key, tick, percentage_exceeded FROM notes)"), (
    "marked AS (SELECT *, tick - lag(tick, 1, -1000) OVER (PARTITION BY rule_id, subject_key ORDER BY tick) > 120 AS new FROM named)"), (
    "numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY rule_id, subject_key ORDER BY tick) AS k FROM marked)"), (
    "runs AS (SELECT rule_id, subject_key, min(tick) AS start_tick, max(tick) AS end_tick, count(*) AS notifications, "
    "max(percentage_exceeded) AS peak_rate FROM numbered GROUP BY rule_id, subject_key, k)"), (
    f"seen AS (SELECT 'brand' AS subject_key, {_tick('created_at', 5)} AS tick, author_id FROM brand UNION ALL "
    "SELECT 'product:' || CAST(product_id AS VARCHAR), tick, author_id FROM hits)"), (
    "by_author AS (SELECT r.rule_id, r.subject_key, r.start_tick, s.author_id, count(*) AS n FROM runs r JOIN seen s "
    "ON s.subject_key = r.subject_key AND s.tick BETWEEN r.start_tick AND r.end_tick GROUP BY ALL)")) + (
    "SELECT r.*, CAST(coalesce(sum(n), 0) AS BIGINT) AS mentions, count(n) AS authors, coalesce(max(n), 0) AS top_author_mentions "
    "FROM runs r LEFT JOIN by_author USING (rule_id, subject_key, start_tick) GROUP BY ALL")

KEYWORD_NOISE_SQL = _with(
    _EN_ES, *_keyword_ctes(False),
    f"posts AS (SELECT row_number() OVER () AS rid, {_wrap('text')} AS wt, {_wrap(_lower('text'))} AS lowered "
    f"FROM en_es WHERE text IS NOT NULL AND NOT regexp_matches(text, '{_EOL}'))",
    f"needles AS (SELECT product_id, keyword, {_wrapped_term('keyword')} AS needle FROM keywords)",
    f"names AS (SELECT product_id, {_wrapped_term(_norm('name'))} AS full_name FROM watched)",
    "found AS (SELECT rid, product_id, keyword, contains(lowered, full_name) AS named, "
    "count(*) OVER (PARTITION BY rid, product_id) AS together "
    "FROM posts JOIN needles ON contains(wt, needle) JOIN names USING (product_id))") + (
    "SELECT k.product_id, k.keyword, count(rid) AS hits, count(*) FILTER (together = 1) AS sole_hits, "
    "count(*) FILTER (named) AS named_hits FROM keywords k LEFT JOIN found f "
    "ON f.product_id = k.product_id AND f.keyword = k.keyword GROUP BY ALL")

UNWATCHED_RISES_SQL = _with(
    *_names_ctes(False), _PRODUCT_RULES, _WATCHED,
    f"events AS (SELECT product_id, {_tick('created_at', 5)} AS tick FROM matches "
    "WHERE product_id NOT IN (SELECT product_id FROM watched))",
    "mentioned AS (SELECT DISTINCT product_id FROM events)",
    *_series("mentioned", "events", "product_id", 5, "delta")) + (
    "SELECT product_id, any_value(name) AS name, CAST(sum(mentions) AS BIGINT) AS mentions, max(rate) AS peak_rate, "
    "arg_max(tick, (rate, -tick)) AS peak_tick FROM rates JOIN product_catalog USING (product_id) "
    "GROUP BY product_id HAVING max(rate) > 0")


def _after_erasure(sql: str) -> str:
    return f"({sql.replace('FROM statuses', 'FROM remaining')})"


ERASE_ACCOUNT_SQL = "WITH remaining AS (SELECT * FROM statuses WHERE author_id <> 4242424242) " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_before, "
    f"(SELECT count(*) FROM {_after_erasure(sql)}) AS rows_after"
    for name, sql in (("statuses", "SELECT * FROM statuses"), *_MONITOR_TABLES))


def _delayed_notifications(seconds: int) -> str:
    """``(rule_id, tick, product_id)`` of the notifications without statuses that arrive later than so many seconds."""
    in_time = f"{_EN_ES[:-1]} AND epoch_us(received_at) - epoch_us(created_at) <= {seconds * 1_000_000})"
    return ("SELECT coalesce(brand_rule_id, product_rule_id) AS rule_id, tick, product_id "
            f"FROM ({NOTIFICATIONS_SQL.replace(_EN_ES, in_time)})")


ALERT_DELAY_TRADEOFF_SQL = _with(_RULE_IDS, f"whole AS MATERIALIZED ({_delayed_notifications(1 << 40)})") + " UNION ALL ".join(
    f"SELECT {seconds}::BIGINT AS allowance_seconds, r.rule_id, count(a.tick) AS raised, "
    "count(*) FILTER (a.tick IS NULL AND w.tick IS NOT NULL) AS missed, "
    "count(*) FILTER (a.tick IS NOT NULL AND w.tick IS NULL) AS extra "
    f"FROM ({_delayed_notifications(seconds)}) a FULL JOIN whole w ON a.rule_id = w.rule_id AND a.tick = w.tick "
    "AND coalesce(a.product_id, -1) = coalesce(w.product_id, -1) "
    "RIGHT JOIN rule_ids r ON r.rule_id = coalesce(a.rule_id, w.rule_id) GROUP BY r.rule_id"
    for seconds in (5, 60, 600, 3600, 21600))
