"""DuckDB reference queries for `baseline`, computed from one row per user and label."""

from landfall.plans.destinations_sql import LABELLED_USERS

_WITH_SCORES = f"""
WITH labelled AS ({LABELLED_USERS}),
everyone AS (
    SELECT *, [language, affiliate_provider] AS segment
    FROM (FROM labelled UNION ALL BY NAME SELECT *, 'new' AS subset FROM test_users)
),
fitted AS (SELECT segment, country_destination AS country FROM everyone WHERE subset = 'fit'),
counted AS (
    SELECT * FROM (
        SELECT *, unnest((SELECT list(DISTINCT country_destination) FROM train_users)) AS country
        FROM everyone
    )
    LEFT JOIN (SELECT segment, country, count(*) AS alike FROM fitted GROUP BY ALL)
    USING (segment, country)
    LEFT JOIN (SELECT country, count(*) AS overall FROM fitted GROUP BY ALL) USING (country)
),
scores AS (
    SELECT *, row_number() OVER (own ORDER BY probability DESC, country)::INT AS rank,
           rank() OVER (own ORDER BY probability DESC) - 1 AS likelier
    FROM (
        SELECT *, coalesce(coalesce(alike, 0) / sum(alike) OVER own,
                           overall / sum(overall) OVER own, 0) AS probability
        FROM counted WINDOW own AS (PARTITION BY subset, id)
    )
    WINDOW own AS (PARTITION BY subset, id)
),
truths AS (FROM scores WHERE country = country_destination)
"""

SCORE_ACCURACY = f"""
{_WITH_SCORES}
SELECT subset, count(*) AS users, avg((rank = 1)::INT) AS top1_accuracy,
       avg((likelier < 5)::INT) AS top5_accuracy
FROM truths GROUP BY subset
"""

WEIGHTED_LOG_LOSS = f"""
{_WITH_SCORES}
SELECT subset, count(*) AS users, sum(weight) AS total_weight,
       sum(-weight * ln(greatest(probability, 1e-10))) AS loss
FROM truths GROUP BY subset
"""

RANKING_SCORE = f"""
{_WITH_SCORES}
SELECT subset, count(*) AS users, avg(if(rank <= 5, 1 / log2(rank + 1), 0)) AS ndcg
FROM truths GROUP BY subset
"""

CONFUSION_MATRIX = f"""
{_WITH_SCORES}
SELECT subset, country_destination, country AS predicted, count(*) AS users
FROM scores WHERE rank = 1 AND subset != 'new' GROUP BY ALL
"""

CLASS_REPORT = f"""
{_WITH_SCORES},
report AS (
    SELECT 'label' AS scope, country, coalesce(hits / nullif(named, 0), 0) AS "precision",
           coalesce(hits / nullif(support, 0), 0) AS recall,
           if(hits = 0, 0, 2 / (1 / "precision" + 1 / recall)) AS f1, support
    FROM (
        SELECT country, count(*) FILTER (country = country_destination) AS support,
               count(*) FILTER (rank = 1) AS named,
               count(*) FILTER (rank = 1 AND country = country_destination) AS hits
        FROM scores WHERE subset = 'holdout' GROUP BY country
    )
    WHERE support + named > 0
)
FROM report
UNION ALL
SELECT 'average', 'all', coalesce(weighted_avg("precision", support), 0),
       coalesce(weighted_avg(recall, support), 0), coalesce(weighted_avg(f1, support), 0),
       coalesce(sum(support), 0)::BIGINT
FROM report
"""

TOP_FIVE_DESTINATIONS = f"""
{_WITH_SCORES}
SELECT id, rank, country, probability FROM scores WHERE subset = 'new' AND rank <= 5
"""

COMPARE_PREDICTION_DISTRIBUTION = f"""
{_WITH_SCORES}
SELECT *, predicted_count / nullif(sum(predicted_count) OVER (), 0) AS predicted_share,
       train_count / sum(train_count) OVER () AS train_share
FROM (
    SELECT country, count(*) FILTER (subset = 'new' AND rank <= 5) AS predicted_count,
           count(*) FILTER (country = country_destination) AS train_count
    FROM scores GROUP BY country
)
"""
