"""DuckDB reference SQL for the queries that evaluate logged forecasts and hit probabilities."""

_VALID_FORECASTS = """(
    SELECT *, actual - predicted AS residual FROM forecast_log
    WHERE isfinite(actual) AND isfinite(predicted))"""
TEST_FORECASTS = f"(SELECT * FROM {_VALID_FORECASTS} WHERE split_name = 'test')"
_VALID_SCORES = (
    "(SELECT * FROM hit_scores WHERE is_hit IS NOT NULL AND isfinite(probability))"
)
_CONFUSION_COUNTS = """
    count(*) FILTER (NOT is_hit AND NOT called) AS tn,
    count(*) FILTER (NOT is_hit AND called) AS fp,
    count(*) FILTER (is_hit AND NOT called) AS fn,
    count(*) FILTER (is_hit AND called) AS tp"""


def _share(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _harmonic_mean(a: str, b: str) -> str:
    return _share(f"2 * {a} * {b}", f"{a} + {b}")


BLEND_FORECASTS = """
    SELECT video_id,
        max(forecast) FILTER (model_name = 'boosted_leaf') AS leaf_predicted,
        max(forecast) FILTER (model_name = 'boosted_sampled') AS sampled_predicted,
        max(forecast) FILTER (model_name = 'kernel') AS kernel_predicted,
        0.5 * leaf_predicted + 0.3 * sampled_predicted + 0.2 * kernel_predicted AS predicted
    FROM (
        SELECT video_id, model_name, predicted AS forecast FROM forecast_log
        WHERE isfinite(predicted)
        QUALIFY row_number() OVER (
            PARTITION BY video_id, model_name ORDER BY scored_at DESC, forecast_id DESC) = 1)
    GROUP BY video_id HAVING predicted IS NOT NULL"""

REGRESSION_METRICS = f"""
    SELECT model_name, split_name, count(*) AS row_count, avg(abs(residual)) AS mae,
        sqrt(avg(residual ** 2)) AS rmse,
        CASE
            WHEN count(*) < 2 THEN NULL
            WHEN count(DISTINCT actual) = 1 THEN (max(abs(residual)) = 0)::DOUBLE
            ELSE 1 - sum(residual ** 2) / sum((actual - mean) ** 2)
        END AS r2
    FROM (
        SELECT *, avg(actual) OVER (PARTITION BY model_name, split_name) AS mean FROM {_VALID_FORECASTS})
    GROUP BY model_name, split_name"""

TRAIN_TEST_SCORES = f"""
    WITH metrics AS ({REGRESSION_METRICS})
    SELECT model_name, coalesce(train.row_count, 0) AS train_rows, train.r2 AS train_r2,
        coalesce(test.row_count, 0) AS test_rows, test.r2 AS test_r2
    FROM (SELECT DISTINCT model_name FROM metrics)
    LEFT JOIN (FROM metrics WHERE split_name = 'train') train USING (model_name)
    LEFT JOIN (FROM metrics WHERE split_name = 'test') test USING (model_name)"""

TOLERANCE_ACCURACY = f"""
    SELECT model_name, allowed_error, count(*) AS row_count,
        count(*) FILTER (abs(residual) <= allowed_error) AS within_count,
        100 * within_count / row_count AS accuracy_percentage
    FROM (
        SELECT *, unnest([1000000, 5000000, 10000000])::BIGINT AS allowed_error
        FROM {TEST_FORECASTS})
    GROUP BY model_name, allowed_error"""

RESIDUALS = f"""
    SELECT forecast_id, video_id, model_name, actual, predicted, residual,
        {_share("100 * residual", "actual")} AS error_percentage
    FROM {TEST_FORECASTS}"""

RESIDUAL_HISTOGRAM = f"""
    WITH ranges AS (
        SELECT model_name, CASE WHEN min(residual) = max(residual) THEN 0.5 ELSE 0 END AS margin,
            min(residual) - margin AS low, max(residual) + margin AS high
        FROM {TEST_FORECASTS} GROUP BY model_name),
    bins AS (
        SELECT model_name, bin_no, low + (bin_no - 1) * ((high - low) / 20) AS lower_edge,
            CASE WHEN bin_no = 20 THEN high ELSE low + bin_no * ((high - low) / 20) END
                AS upper_edge
        FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM ranges))
    SELECT bins.*, count(residual) AS row_count
    FROM bins LEFT JOIN {TEST_FORECASTS} f ON f.model_name = bins.model_name
        AND residual >= lower_edge AND (residual < upper_edge OR bin_no = 20)
    GROUP BY ALL"""

CONFUSION_MATRIX = f"""
    SELECT model_name, {_CONFUSION_COUNTS}, count(*) FILTER (is_hit) AS actual_hits,
        count(*) FILTER (called) AS predicted_hits, count(*) AS row_count
    FROM (SELECT *, probability > 0.5 AS called FROM {_VALID_SCORES}) GROUP BY model_name"""

_SCORES_BY_CLASS = f"""(
    SELECT *, unnest(['hit', 'miss']) AS class_name, unnest([true, false]) AS class
    FROM {_VALID_SCORES})"""

CLASS_DISTRIBUTION = f"""
    SELECT model_name, class_name, count(*) FILTER (is_hit = class) AS actual_rows,
        count(*) FILTER ((probability > 0.5) = class) AS predicted_rows
    FROM {_SCORES_BY_CLASS} GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
    WITH counts AS (
        SELECT model_name, class_name, count(*) FILTER (is_hit = class) AS members,
            count(*) FILTER (called = class) AS calls,
            count(*) FILTER (is_hit = class AND called = class) AS right_calls,
            avg((is_hit = called)::INT) AS accuracy
        FROM (SELECT *, probability >= 0.9::DOUBLE AS called FROM {_SCORES_BY_CLASS}) GROUP BY ALL),
    classes AS (
        SELECT model_name, class_name, {_share("right_calls", "calls")} AS precision_score,
            {_share("right_calls", "members")} AS recall_score,
            {_harmonic_mean("precision_score", "recall_score")} AS f1_score,
            members AS support, accuracy
        FROM counts)
    SELECT * FROM classes
    UNION ALL
    SELECT model_name, mean_name, weighted_avg(precision_score, weight),
        weighted_avg(recall_score, weight), weighted_avg(f1_score, weight), sum(support)::BIGINT,
        accuracy
    FROM (
        SELECT *, unnest(['macro', 'weighted']) AS mean_name, unnest([1, support]) AS weight
        FROM classes)
    GROUP BY model_name, mean_name, accuracy"""

THRESHOLD_SWEEP = f"""
    SELECT model_name, threshold, {_CONFUSION_COUNTS}, avg((is_hit = called)::INT) AS accuracy,
        {_share("tp", "tp + fp")} AS hit_precision, {_share("tp", "tp + fn")} AS hit_recall,
        {_harmonic_mean("hit_precision", "hit_recall")} AS hit_f1,
        {_share("tn", "tn + fn")} AS miss_precision, {_share("tn", "tn + fp")} AS miss_recall,
        {_harmonic_mean("miss_precision", "miss_recall")} AS miss_f1
    FROM (
        SELECT *, probability >= threshold AS called
        FROM (SELECT *, unnest([0.5, 0.55, 0.6, 0.65, 0.7])::DOUBLE AS threshold FROM {_VALID_SCORES}))
    GROUP BY model_name, threshold"""

APPLY_THRESHOLD = """
    SELECT score_id, video_id, model_name,
        CASE WHEN isfinite(probability) THEN (probability >= 0.9::DOUBLE)::INT END AS decision
    FROM hit_scores"""

PRECISION_RECALL_CURVE = f"""
    SELECT model_name, threshold, tp, fp, {_share("tp", "tp + fp")} AS precision_score,
        {_share("tp", "hits")} AS recall_score,
        {_harmonic_mean("precision_score", "recall_score")} AS f1_score
    FROM (
        SELECT DISTINCT model_name, probability AS threshold,
            count(*) FILTER (is_hit) OVER from_top AS tp,
            count(*) FILTER (NOT is_hit) OVER from_top AS fp,
            count(*) FILTER (is_hit) OVER (PARTITION BY model_name) AS hits
        FROM {_VALID_SCORES} WINDOW from_top AS (PARTITION BY model_name ORDER BY probability DESC))"""
