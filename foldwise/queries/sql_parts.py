"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

from collections.abc import Mapping, Sequence

THRESHOLDS = "(SELECT i / 20 AS threshold FROM range(21) AS steps(i))"
VALID_SCORE_FILTER = "label IN (0, 1) AND isfinite(score)"
DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM passenger_requests)"
DISTINCT_SCORES = "(SELECT DISTINCT ON (score_id) * FROM model_scores)"
FINITE_POINTS = "(SELECT * FROM regression_points WHERE isfinite(x) AND isfinite(y))"
CROSS_ENTROPY = "-ln(abs(1 - label - least(greatest(score, 1e-7), 1 - 1e-7)))"
PASSENGER_KEYS = """SELECT 'gender' AS column_name, unnest(['Male', 'Female']) AS item
    UNION ALL SELECT 'travel_class', unnest(['Crew', 'C3', 'C2', 'C1'])"""


def items(relation: str) -> str:
    return f"""(SELECT *, unnest(['gender', 'travel_class', 'joined']) AS column_name,
        unnest([gender, travel_class, joined]) AS item FROM {relation})"""


def finite(column: str) -> str:
    return f"if(isfinite({column}), {column}, NULL)"


def clipped(value: str, lower: str, upper: str) -> str:
    return f"if({value} < {lower}, {lower}, if({value} > {upper}, {upper}, {value}))"


def tukey_clipped(value: str, quartiles: str, iqr_multiplier: float) -> str:
    margin = f"{iqr_multiplier} * ({quartiles}[3] - {quartiles}[1])"
    return clipped(value, f"{quartiles}[1] - {margin}", f"{quartiles}[3] + {margin}")


def scaled(value: str, quartiles: str) -> str:
    return f"({value} - {quartiles}[2]) / nullif({quartiles}[3] - {quartiles}[1], 0)"


def quartiles(value: str) -> str:
    return f"quantile_cont({value}, [0.25, 0.5, 0.75])"


def summary_stats(value: str) -> str:
    return f"""avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS minimum,
        quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
        quantile_cont({value}, 0.75) AS q3, max({value}) AS maximum"""


def shuffled(relation: str, label: str, key: str, seed: int | str, by: str = "") -> str:
    """Rank labelled rows within each class by a seeded hash of the key.

    Adds the rank ``place``, the class size ``m`` and the total row count ``n``.
    """
    return f"""(SELECT *,
        row_number() OVER (PARTITION BY {by} {label} ORDER BY md5({seed} || ':' || {key})) AS place,
        count(*) OVER (PARTITION BY {by} {label}) AS m, count(*) OVER (PARTITION BY {by} true) AS n
        FROM {relation} WHERE {label} IN (0, 1))"""


def quota(total: str, label: str) -> str:
    """Allocate ``total`` across classes by largest remainder; expects ``shuffled`` rows."""
    twice_remainder = f"2 * (({total}) * m % n)"
    return f"(({total}) * m // n + ({twice_remainder} > n OR ({twice_remainder} = n AND {label} = 0))::INT)"


def split(relation: str, label: str, key: str, seed: int | str, by: str = "") -> str:
    return f"""(SELECT * EXCLUDE (place, m, n),
        if(place <= {quota("(n + 4) // 5", label)}, 'test', 'train') AS side
        FROM {shuffled(relation, label, key, seed, by)})"""


def target_codes(relation: str, category: str, label: str) -> str:
    return f"""(SELECT {category} AS category, count(*) AS n_rows, avg({label}) AS mean,
        1 / (1 + exp((20 - count(*)) / 10)) AS trust,
        trust * mean + (1 - trust) * (SELECT avg({label}) FROM {relation}) AS code
        FROM {relation} WHERE {category} IS NOT NULL GROUP BY {category})"""


def auc(scored: str, by: str = "true") -> str:
    """Compute ROC AUC per ``group_key`` from the rank sum of the positives."""
    return f"""(SELECT group_key, count_if(label = 1)::BIGINT AS n_positive,
        count_if(label = 0)::BIGINT AS n_negative,
        (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT {by} AS group_key, label, rank() OVER (PARTITION BY {by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank FROM {scored})
        GROUP BY group_key)"""


def threshold_rates(scored: str, by: str = "") -> str:
    def rate(numerator: str, denominator: str) -> str:
        return f"round_even(100 * coalesce(({numerator}) / nullif({denominator}, 0), 0), 0) / 100"

    return f"""(SELECT {by} threshold,
        count_if(score >= threshold AND label = 1)::BIGINT AS tp,
        count_if(score >= threshold AND label = 0)::BIGINT AS fp,
        count_if(score < threshold AND label = 1)::BIGINT AS fn,
        count_if(score < threshold AND label = 0)::BIGINT AS tn,
        {rate("tp", "tp + fp")} AS "precision", {rate("tp", "tp + fn")} AS recall,
        {rate("2 * tp", "2 * tp + fp + fn")} AS f1, {rate("tp + tn", "count(*)")} AS accuracy
        FROM {scored}, {THRESHOLDS} GROUP BY {by} threshold)"""


def neighbors(
    queries: str,
    points: str,
    key: str,
    features: Sequence[str],
    k: int,
    p: int,
    on: str = "true",
) -> str:
    """Join each query ``q`` to its k nearest points ``d`` (distance ``s``, rank ``nearness``)."""
    abs_diffs = [f"abs(q.{name} - d.{name})" for name in features]
    distance = " + ".join(diff if p == 1 else f"{diff} * {diff}" for diff in abs_diffs)
    return f"""(SELECT q, d, near[1] AS s, nearness
        FROM (SELECT asker, unnest(nearest) AS near, generate_subscripts(nearest, 1) AS nearness
            FROM (SELECT q.{key} AS asker, min((round({distance}, 9), d.{key}), {k}) AS nearest
                FROM {queries} AS q JOIN {points} AS d ON {on} GROUP BY asker))
        JOIN {queries} AS q ON q.{key} = asker JOIN {points} AS d ON d.{key} = near[2])"""


def imputed(relation: str, donors: str, key: str, features: Sequence[str]) -> str:
    """Impute each missing feature with the mean of the row's five nearest donors."""
    squared_diffs = [
        f"(q.{name} - d.{name}) * (q.{name} - d.{name})" for name in features
    ]
    sum_of_squares = " + ".join(f"coalesce({term}, 0)" for term in squared_diffs)
    n_shared_features = " + ".join(
        f"({term} IS NOT NULL)::INT" for term in squared_diffs
    )
    distance = (
        f"round({len(features)} * (({sum_of_squares}) / ({n_shared_features})), 9)"
    )
    donor_joins = " ".join(f"""LEFT JOIN (SELECT q.{key},
            list_avg(min_by(d.{name}, ({distance}, d.{key}), 5)) AS fill_{name}
            FROM {relation} AS q, {donors} AS d
            WHERE q.{name} IS NULL AND d.{name} IS NOT NULL AND {n_shared_features} > 0
            GROUP BY q.{key}) USING ({key})""" for name in features)
    imputed_projection = ", ".join(
        f"coalesce({name}, fill_{name}, (SELECT avg({name}) FROM {donors})) AS {name}"
        for name in features
    )
    return f"(SELECT target.* REPLACE ({imputed_projection}) FROM {relation} AS target {donor_joins})"


def prepared(
    split_sql: str,
    key: str,
    label: str,
    features: Sequence[str],
    mappings: Mapping[str, Mapping],
    category: str,
    continuous_columns: Sequence[str],
    iqr_multiplier: float,
) -> str:
    """Map, target-encode, clip, scale and impute features, fitting on ``side = 'train'`` rows."""
    feature_exprs = {name: finite(name) for name in features} | {category: "code"}
    for name, mapping in mappings.items():
        cases = " ".join(f"WHEN '{text}' THEN {code}" for text, code in mapping.items())
        feature_exprs[name] = f"(CASE {name} {cases} END)::DOUBLE"
    feature_projection = ", ".join(
        f"{expr} AS {name}" for name, expr in feature_exprs.items()
    )
    quartile_aggs = ", ".join(
        f"{quartiles(name)} AS q_{name}" for name in continuous_columns
    )
    return f"""(WITH sides AS MATERIALIZED {split_sql},
        train AS (FROM sides WHERE side = 'train'),
        coded AS (SELECT {key}, side, {feature_projection}, {label}
            FROM sides LEFT JOIN {target_codes("train", category, label)} ON {category} = category),
        fenced AS (SELECT coded.*
            REPLACE ({", ".join(f"{tukey_clipped(n, f'q_{n}', iqr_multiplier)} AS {n}" for n in continuous_columns)})
            FROM coded, (SELECT {quartile_aggs} FROM coded WHERE side = 'train')),
        scaled AS MATERIALIZED (SELECT fenced.*
            REPLACE ({", ".join(f"{scaled(n, f'q_{n}')} AS {n}" for n in continuous_columns)})
            FROM fenced, (SELECT {quartile_aggs} FROM fenced WHERE side = 'train')),
        donors AS (FROM scaled WHERE side = 'train')
        FROM {imputed("scaled", "donors", key, features)})"""
