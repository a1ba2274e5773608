"""DuckDB statements of what the jobs in ``reviewlab.plans.jobs`` return.

They are the executable specification the jobs are tested against: each
statement reads the tables ``hotel_reviews``, ``review_feed``, ``score_corrections``
and ``feature_contracts`` as views and returns the rows of the job of the same
name. They state the rules directly (whole-stratum windows, per-row term
lists) rather than the way the Spark jobs distribute the work.

The statements share common table expressions, built once below.
"""

from __future__ import annotations

# Whole-field missing markers of the review exports (case-sensitive, untrimmed).
_MARKERS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

# The 29 whitespace characters of Python's str.strip(), as an RE2 class.
_WS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"


def _isnan(expr: str) -> str:
    # Compared as text: DuckDB folds isnan() to false when a Parquet column's
    # statistics (which leave NaN out) are present.
    return f"(({expr})::VARCHAR IN ('nan', '-nan'))"


def _text(col: str) -> str:
    return f"CASE WHEN {col} IN ({_MARKERS}) THEN NULL ELSE {col} END"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(score: str) -> str:
    return (
        f"CASE WHEN {score} IS NULL OR {_isnan(score)} OR {score} = 'inf'::DOUBLE THEN NULL "
        f"WHEN {score} < 6.0 THEN 'NEGATIVE' WHEN {score} < 8.0 THEN 'NEUTRAL' "
        f"ELSE 'POSITIVE' END"
    )


def _clean(expr: str) -> str:
    return (
        "trim(regexp_replace(regexp_replace(lower(coalesce("
        f"{expr}, '')), 'no positive|no negative', ' ', 'g'), '[^a-z]+', ' ', 'g'))"
    )


def _tokens_json(clean: str) -> str:
    return (
        f"CASE WHEN {clean} = '' THEN '[]' "
        f"ELSE '[\"' || replace({clean}, ' ', '\", \"') || '\"]' END"
    )


def _features_cte(source: str, keep: str = "", prefix: str = "") -> str:
    """CTEs ``scanned`` -> ``combined`` -> ``cleaned`` -> ``features`` over a review table.

    ``prefix`` starts every CTE name, so two feature tables can share a statement.
    """
    return f"""
{prefix}scanned AS (
    SELECT {keep}
        review_id,
        {_text('Negative_Review')} AS Negative_Review,
        {_text('Positive_Review')} AS Positive_Review,
        Review_Total_Negative_Word_Counts,
        Review_Total_Positive_Word_Counts,
        CASE WHEN {_isnan('Reviewer_Score')} THEN NULL ELSE Reviewer_Score END AS Reviewer_Score
    FROM {source}
),
{prefix}combined AS (
    SELECT *,
        {_strip("coalesce(Positive_Review, '') || ' ' || coalesce(Negative_Review, '')")}
            AS full_review
    FROM {prefix}scanned
),
{prefix}cleaned AS (
    SELECT *, {_clean('full_review')} AS clean_review FROM {prefix}combined
),
{prefix}features AS (
    SELECT {keep}
        review_id, Negative_Review, Positive_Review,
        Review_Total_Negative_Word_Counts, Review_Total_Positive_Word_Counts,
        Reviewer_Score, full_review, clean_review,
        {_tokens_json('clean_review')} AS tokens,
        {_label('Reviewer_Score')} AS sentiment
    FROM {prefix}cleaned
)"""


FEATURES_CTE = _features_cte("hotel_reviews")

# Exact stratified split: whole-stratum ranking by md5('42:' || review_id).
SPLIT_CTE = f"""{FEATURES_CTE},
model_rows AS (
    SELECT review_id, coalesce(clean_review, '') AS clean_review, sentiment FROM features
),
strata AS (SELECT sentiment, count(*) AS c FROM model_rows GROUP BY sentiment),
totals AS (
    SELECT sum(c)::BIGINT AS n, ceil(0.2::DOUBLE * sum(c))::BIGINT AS n_test FROM strata
),
floors AS (
    SELECT sentiment, c, n - n_test AS n_train,
        (c * (n - n_test)) // n AS fl, (c * (n - n_test)) % n AS rem
    FROM strata, totals
),
quotas AS (
    SELECT sentiment,
        fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, sentiment ASC NULLS FIRST)
                       <= n_train - sum(fl) OVER () THEN 1 ELSE 0 END AS quota
    FROM floors
),
ranked AS (
    SELECT m.*, row_number() OVER (
        PARTITION BY m.sentiment ORDER BY md5('42:' || m.review_id::VARCHAR), m.review_id
    ) AS r
    FROM model_rows m
),
split_rows AS (
    SELECT row_number() OVER () AS rid, ranked.review_id, ranked.clean_review, ranked.sentiment,
        CASE WHEN r <= quota THEN 'train' ELSE 'test' END AS split
    FROM ranked JOIN quotas ON ranked.sentiment IS NOT DISTINCT FROM quotas.sentiment
)"""


def _terms_cte(min_df: int = 5, max_features: int = 20_000) -> str:
    """Per-row term frequencies, the train-fitted vocabulary and per-row weights."""
    return f"""{SPLIT_CTE},
row_words AS (
    SELECT rid, review_id, sentiment, split,
        list_filter(string_split(clean_review, ' '), lambda x: length(x) >= 2) AS w
    FROM split_rows
),
row_terms AS (
    SELECT rid, review_id, sentiment, split,
        unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term
    FROM row_words
),
row_tf AS (
    SELECT rid, review_id, sentiment, split, term, count(*) AS tf
    FROM row_terms GROUP BY rid, review_id, sentiment, split, term
),
n_train AS (SELECT count(*) AS n FROM split_rows WHERE split = 'train'),
term_stats AS (
    SELECT term, count(*) AS df, sum(tf) AS cf FROM row_tf WHERE split = 'train' GROUP BY term
),
kept AS (
    SELECT term, df, cf FROM term_stats WHERE df >= {min_df}
    ORDER BY cf DESC, term ASC LIMIT {max_features}
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
        df::BIGINT AS df, cf::BIGINT AS cf,
        ln((1 + n_train.n) / (1 + df)) + 1 AS idf, n_train.n::BIGINT AS n_train
    FROM kept, n_train
),
raw_weights AS (
    SELECT t.rid, t.review_id, t.sentiment, t.split, v.term_index, (1 + ln(t.tf)) * v.idf AS raw
    FROM row_tf t JOIN vocabulary v USING (term)
),
weights AS (
    SELECT rid, review_id, sentiment, split, term_index,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY rid)) AS weight
    FROM raw_weights
)"""


TERMS_CTE = _terms_cte()

# ---------------------------------------------------------------- text and labels

BUILD_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

DROP_COLUMNS_SQL = """
SELECT review_id, Negative_Review, Review_Total_Negative_Word_Counts, Positive_Review,
    Review_Total_Positive_Word_Counts, Reviewer_Score
FROM hotel_reviews"""

COMBINE_REVIEWS_SQL = f"WITH {FEATURES_CTE} SELECT review_id, full_review FROM features"

CLEAN_TEXT_SQL = f"WITH {FEATURES_CTE} SELECT review_id, clean_review FROM features"

TOKENIZE_SQL = f"""WITH {FEATURES_CTE}
SELECT review_id, regexp_extract_all(clean_review, '[^\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+') AS tokens
FROM features"""

CLEAN_AND_TOKENIZE_SQL = f"WITH {FEATURES_CTE} SELECT review_id, clean_review, tokens FROM features"

LABEL_SENTIMENT_SQL = f"""
SELECT review_id, Reviewer_Score, {_label('Reviewer_Score')} AS sentiment FROM hotel_reviews"""

MODEL_INPUT_SQL = f"""WITH {FEATURES_CTE}
SELECT review_id, coalesce(clean_review, '') AS clean_review, sentiment FROM features"""

# ---------------------------------------------------------------- profiles

CLASS_TOKEN_SUMMARY_SQL = f"""WITH {FEATURES_CTE}
SELECT sentiment, count(*)::BIGINT AS n_rows,
    avg(CASE WHEN clean_review = '' THEN 0 ELSE len(string_split(clean_review, ' ')) END)::DOUBLE
        AS mean_tokens
FROM features GROUP BY sentiment"""


def _label_shares(group_expr: str, name: str) -> str:
    return f"""
WITH labelled AS (
    SELECT {group_expr} AS {name}, {_label('Reviewer_Score')} AS sentiment FROM hotel_reviews
),
groups AS (SELECT {name}, count(*) AS total FROM labelled GROUP BY {name}),
labels AS (SELECT unnest(['NEGATIVE', 'NEUTRAL', 'POSITIVE']) AS sentiment)
SELECT g.{name}, l.sentiment,
    count(x.sentiment)::BIGINT AS n_rows,
    100.0 * count(x.sentiment) / any_value(g.total) AS pct
FROM groups g CROSS JOIN labels l
LEFT JOIN labelled x ON x.{name} IS NOT DISTINCT FROM g.{name} AND x.sentiment = l.sentiment
GROUP BY g.{name}, l.sentiment"""


HOTEL_SENTIMENT_DISTRIBUTION_SQL = _label_shares("Hotel_Name", "Hotel_Name")

NATIONALITY_SENTIMENT_DISTRIBUTION_SQL = _label_shares(
    f"nullif({_strip('Reviewer_Nationality')}, '')", "nationality"
)

DUPLICATE_ROWS_PROFILE_SQL = """
WITH per_id AS (SELECT review_id, count(*) AS c FROM hotel_reviews GROUP BY review_id)
SELECT
    (SELECT count(*) FROM hotel_reviews)::BIGINT AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_reviews))::BIGINT AS n_distinct_rows,
    ((SELECT count(*) FROM hotel_reviews)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_reviews)))::BIGINT AS n_repeat_rows,
    (SELECT count(*) FROM per_id)::BIGINT AS n_distinct_ids,
    (SELECT count(*) FROM per_id WHERE c > 1)::BIGINT AS n_repeated_ids,
    (SELECT coalesce(max(c), 0) FROM per_id)::BIGINT AS max_copies"""

# ---------------------------------------------------------------- validation


def _data_checks(source: str) -> str:
    """Rows of the placeholder, score, blank-review, label and class checks."""
    blank = _strip("full_review")
    return f"""
SELECT 'placeholder' AS "check", 'Positive_Review' AS "column", 'warning' AS severity,
    count_if({_strip('Positive_Review')} = 'No Positive')::BIGINT AS n_rows, true AS passed
FROM {source}
UNION ALL
SELECT 'placeholder', 'Negative_Review', 'warning',
    count_if({_strip('Negative_Review')} = 'No Negative')::BIGINT, true
FROM {source}
UNION ALL
SELECT 'score_missing', 'Reviewer_Score', 'error',
    count_if(Reviewer_Score IS NULL OR {_isnan('Reviewer_Score')})::BIGINT,
    count_if(Reviewer_Score IS NULL OR {_isnan('Reviewer_Score')}) = 0
FROM {source}
UNION ALL
SELECT 'score_below_floor', 'Reviewer_Score', 'error',
    count_if(NOT {_isnan('Reviewer_Score')} AND Reviewer_Score < 2.5)::BIGINT,
    count_if(NOT {_isnan('Reviewer_Score')} AND Reviewer_Score < 2.5) = 0
FROM {source}
UNION ALL
SELECT 'score_above_ceiling', 'Reviewer_Score', 'error',
    count_if(NOT {_isnan('Reviewer_Score')} AND Reviewer_Score > 10.0)::BIGINT,
    count_if(NOT {_isnan('Reviewer_Score')} AND Reviewer_Score > 10.0) = 0
FROM {source}
UNION ALL
SELECT 'empty_full_review', 'full_review', 'warning', count_if({blank} = '')::BIGINT, true
FROM {source}
UNION ALL
SELECT 'label_outside_domain', 'sentiment', 'error',
    count_if(sentiment IS NULL OR sentiment NOT IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE'))::BIGINT,
    count_if(sentiment IS NULL OR sentiment NOT IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE')) = 0
FROM {source}
UNION ALL
SELECT 'class_' || l, 'sentiment', 'info', count_if(sentiment = l)::BIGINT, true
FROM {source}, (SELECT unnest(['NEGATIVE', 'NEUTRAL', 'POSITIVE']) AS l) labels GROUP BY l"""


_DATA_CHECKS = _data_checks("features")

CHECK_PLACEHOLDERS_SQL = f"""WITH {FEATURES_CTE}, checks AS ({_DATA_CHECKS})
SELECT * FROM checks WHERE "check" = 'placeholder'"""

CHECK_SCORE_RANGE_SQL = f"""WITH {FEATURES_CTE}, checks AS ({_DATA_CHECKS})
SELECT * FROM checks WHERE "check" LIKE 'score_%'"""

CHECK_EMPTY_REVIEW_SQL = f"""WITH {FEATURES_CTE}, checks AS ({_DATA_CHECKS})
SELECT * FROM checks WHERE "check" = 'empty_full_review'"""

CHECK_LABEL_DOMAIN_SQL = f"""WITH {FEATURES_CTE}, checks AS ({_DATA_CHECKS})
SELECT * FROM checks WHERE "check" = 'label_outside_domain'"""

CLASS_DISTRIBUTION_SQL = f"""WITH {FEATURES_CTE},
total AS (SELECT count(*) AS n FROM features),
labels AS (SELECT unnest(['NEGATIVE', 'NEUTRAL', 'POSITIVE']) AS sentiment)
SELECT l.sentiment,
    (SELECT count(*) FROM features f WHERE f.sentiment = l.sentiment)::BIGINT AS n_rows,
    CASE WHEN total.n = 0 THEN 0.0
        ELSE 100.0 * (SELECT count(*) FROM features f WHERE f.sentiment = l.sentiment) / total.n
    END AS pct
FROM labels l, total"""

# On the v1 contract the built feature table has no schema finding, so the
# report is the data checks plus the verdict.
VALIDATION_REPORT_SQL = f"""WITH {FEATURES_CTE}, checks AS ({_DATA_CHECKS})
SELECT * FROM checks
UNION ALL
SELECT 'verdict', NULL, 'info', count_if(severity = 'error' AND NOT passed)::BIGINT,
    count_if(severity = 'error' AND NOT passed) = 0
FROM checks"""

VALIDATE_FEATURES_SQL = VALIDATION_REPORT_SQL

CONTRACT_LOAD_SQL = """
SELECT contract_version, count(*)::INTEGER AS n_columns,
    coalesce(
        list(column_name ORDER BY position)
            FILTER (WHERE kind NOT IN ('string', 'integer', 'float')),
        []::VARCHAR[]
    ) AS unknown_kind_columns,
    count_if(kind NOT IN ('string', 'integer', 'float')) = 0 AS valid
FROM feature_contracts GROUP BY contract_version"""

# ---------------------------------------------------------------- storage

FEATURE_TABLE_READ_SQL = BUILD_FEATURES_SQL
# CSV keeps every value except that an empty or marker-valued text reads back as null.
INTERIM_CSV_ROUNDTRIP_SQL = f"""WITH {FEATURES_CTE}
SELECT review_id, Negative_Review, Positive_Review,
    Review_Total_Negative_Word_Counts, Review_Total_Positive_Word_Counts, Reviewer_Score,
    {_text('full_review')} AS full_review, {_text('clean_review')} AS clean_review,
    {_text('tokens')} AS tokens, {_text('sentiment')} AS sentiment
FROM features"""
INTERIM_READ_OR_BUILD_SQL = INTERIM_CSV_ROUNDTRIP_SQL
LOAD_FEATURE_STORE_SQL = BUILD_FEATURES_SQL

TOKENS_DECODE_SQL = f"""WITH {FEATURES_CTE}
SELECT review_id,
    CASE WHEN clean_review = '' THEN []::VARCHAR[] ELSE string_split(clean_review, ' ') END AS tokens
FROM features"""

FEATURE_TABLE_WRITE_SQL = """
SELECT 'replace' AS mode, count(*)::BIGINT AS rows_written, count(*)::BIGINT AS table_rows
FROM hotel_reviews"""

# ---------------------------------------------------------------- split

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT review_id, sentiment, split FROM split_rows"

SPLIT_CLASS_COUNTS_SQL = f"""WITH {SPLIT_CTE},
counts AS (SELECT split, sentiment, count(*) AS n FROM split_rows GROUP BY split, sentiment)
SELECT split, sentiment, n::BIGINT AS n_rows, 100.0 * n / sum(n) OVER (PARTITION BY split) AS pct
FROM counts"""

TRAIN_SPLIT_SINK_SQL = f"""WITH {SPLIT_CTE}
SELECT review_id, clean_review, sentiment FROM split_rows WHERE split = 'train'"""

TEST_SPLIT_SINK_SQL = f"""WITH {SPLIT_CTE}
SELECT review_id, clean_review, sentiment FROM split_rows WHERE split = 'test'"""

# ---------------------------------------------------------------- TF-IDF

NGRAM_COUNTS_SQL = f"""WITH {FEATURES_CTE},
reviews AS (SELECT DISTINCT review_id, coalesce(clean_review, '') AS clean_review FROM features),
review_words AS (
    SELECT review_id, list_filter(string_split(clean_review, ' '), lambda x: length(x) >= 2) AS w
    FROM reviews
),
review_terms AS (
    SELECT review_id, unnest(w) AS term, 1 AS ngram FROM review_words
    UNION ALL
    SELECT review_id, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])), 2
    FROM review_words
)
SELECT review_id, term, ngram::INTEGER AS ngram, count(*)::INTEGER AS tf
FROM review_terms GROUP BY review_id, term, ngram"""

TFIDF_VOCABULARY_SQL = f"WITH {TERMS_CTE} SELECT term, term_index, df, cf FROM vocabulary"

TFIDF_VOCABULARY_CAPPED_SQL = (
    f"WITH {_terms_cte(max_features=500)} SELECT term, term_index, df, cf FROM vocabulary"
)

TFIDF_IDF_SQL = f"WITH {TERMS_CTE} SELECT term, term_index, idf, n_train FROM vocabulary"

TFIDF_MODEL_ROUNDTRIP_SQL = f"WITH {TERMS_CTE} SELECT term, term_index, df, cf, idf FROM vocabulary"

TFIDF_TRAIN_SQL = f"""WITH {TERMS_CTE}
SELECT review_id, term_index, weight FROM weights WHERE split = 'train'"""

TFIDF_HELDOUT_SQL = f"""WITH {TERMS_CTE}
SELECT review_id, term_index, weight FROM weights WHERE split = 'test'"""

VECTORIZE_FEATURES_SQL = f"""WITH {TERMS_CTE},
vectors AS (
    SELECT rid, list(term_index ORDER BY term_index) AS term_index,
        list(weight ORDER BY term_index) AS weight
    FROM weights GROUP BY rid
)
SELECT s.review_id, s.sentiment, s.split,
    coalesce(v.term_index, []::INTEGER[]) AS term_index,
    coalesce(v.weight, []::DOUBLE[]) AS weight
FROM split_rows s LEFT JOIN vectors v USING (rid)"""

MATRIX_SUMMARY_SQL = f"""WITH {TERMS_CTE},
per_row AS (
    SELECT s.rid, s.split, count(w.term_index) AS nnz
    FROM split_rows s LEFT JOIN weights w USING (rid) GROUP BY s.rid, s.split
),
splits AS (SELECT unnest(['train', 'test']) AS split)
SELECT sp.split,
    count(p.rid)::BIGINT AS n_rows,
    coalesce(sum(p.nnz), 0)::BIGINT AS n_nonzero,
    count_if(p.nnz = 0)::BIGINT AS n_zero_vectors,
    (SELECT count(*) FROM vocabulary)::BIGINT AS vocabulary_size
FROM splits sp LEFT JOIN per_row p USING (split) GROUP BY sp.split"""

CLASS_TOP_TERMS_SQL = f"""WITH {TERMS_CTE},
class_rows AS (
    SELECT sentiment, count(*) AS n FROM split_rows
    WHERE split = 'train' AND sentiment IS NOT NULL GROUP BY sentiment
),
means AS (
    SELECT w.sentiment, v.term, sum(w.weight) / any_value(c.n) AS mean_weight
    FROM weights w JOIN class_rows c USING (sentiment) JOIN vocabulary v USING (term_index)
    WHERE w.split = 'train' GROUP BY w.sentiment, v.term
),
term_ranks AS (
    SELECT sentiment, term, mean_weight,
        row_number() OVER (PARTITION BY sentiment ORDER BY mean_weight DESC, term ASC) AS rank
    FROM means WHERE mean_weight > 0
)
SELECT sentiment, rank::INTEGER AS rank, term, mean_weight FROM term_ranks WHERE rank <= 20"""

# ---------------------------------------------------------------- review feed

FIRST_DELIVERIES_CTE = """
first_deliveries AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id ORDER BY received_at, delivery_id
        ) AS r
        FROM review_feed
    ) WHERE r = 1
)"""

STREAM_DEDUP_FEED_SQL = f"""WITH {FIRST_DELIVERIES_CTE}
SELECT delivery_id, received_at, submitted_at, review_id, source, Hotel_Name,
    Reviewer_Nationality, Positive_Review, Negative_Review, Review_Total_Positive_Word_Counts,
    Review_Total_Negative_Word_Counts, Reviewer_Score
FROM first_deliveries"""

STREAM_CLASS_COUNTS_HOURLY_SQL = f"""WITH {FIRST_DELIVERIES_CTE}
SELECT date_trunc('hour', submitted_at) AS hour, {_label('Reviewer_Score')} AS sentiment,
    count(*)::BIGINT AS n_reviews
FROM first_deliveries
WHERE submitted_at IS NOT NULL AND received_at <= submitted_at + INTERVAL 24 HOUR
GROUP BY ALL"""

STREAM_LATE_ROWS_SQL = """
WITH flagged AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id ORDER BY received_at, delivery_id
    ) > 1 AS is_retry
    FROM review_feed
)
SELECT received_at::DATE AS day,
    count(*)::BIGINT AS n_deliveries,
    count_if(is_retry)::BIGINT AS n_retries,
    count_if(received_at > submitted_at + INTERVAL 24 HOUR)::BIGINT AS n_late,
    count_if(submitted_at > received_at)::BIGINT AS n_clock_ahead,
    count_if(submitted_at IS NULL)::BIGINT AS n_no_submit_time
FROM flagged GROUP BY ALL"""

_FEED_FEATURES_CTE = _features_cte("review_feed", keep="delivery_id, received_at,")

STREAM_INCOMING_FEATURES_SQL = f"""WITH {_FEED_FEATURES_CTE}
SELECT delivery_id, review_id, received_at, Negative_Review, Positive_Review,
    Review_Total_Negative_Word_Counts, Review_Total_Positive_Word_Counts, Reviewer_Score,
    full_review, clean_review, tokens, sentiment
FROM features"""

STREAM_VALIDATION_COUNTERS_SQL = f"""WITH {_FEED_FEATURES_CTE}
{_data_checks('features')}"""

APPEND_FEED_TO_STORE_SQL = f"""WITH {FEATURES_CTE}, {FIRST_DELIVERIES_CTE},
{_features_cte("first_deliveries", prefix="feed_")}
SELECT * FROM features
UNION ALL
SELECT * FROM feed_features"""

REVIEW_SCORE_HISTORY_SQL = f"""WITH {FIRST_DELIVERIES_CTE},
scores AS (
    SELECT review_id, received_at AS valid_from, false AS is_correction, NULL::TIMESTAMP AS corrected_at,
        NULL::BIGINT AS correction_id, Reviewer_Score AS score
    FROM first_deliveries
    UNION ALL
    SELECT c.review_id, greatest(c.corrected_at, f.received_at), true, c.corrected_at, c.correction_id, c.Reviewer_Score
    FROM score_corrections c JOIN first_deliveries f USING (review_id)
),
moments AS (
    SELECT review_id, valid_from, CASE WHEN {_isnan('score')} THEN NULL ELSE score END AS score
    FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY review_id, valid_from
        ORDER BY is_correction DESC, corrected_at DESC NULLS LAST, correction_id DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY review_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR score IS DISTINCT FROM lag(score) OVER w
)
SELECT review_id, valid_from, lead(valid_from) OVER (PARTITION BY review_id ORDER BY valid_from) AS valid_to,
    score AS Reviewer_Score, {_label('score')} AS sentiment
FROM changes"""


def all_queries() -> dict[str, str]:
    """Statement per job name: every ``<NAME>_SQL`` constant of this module."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in sorted(globals().items())
        if name.endswith("_SQL") and isinstance(value, str)
    }
