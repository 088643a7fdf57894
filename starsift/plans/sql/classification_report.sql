WITH classes AS (
    SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (
        SELECT class, sum(n) FILTER (label = class AND prediction = class) AS hits,
               sum(n) FILTER (label = class)::BIGINT AS support,
               coalesce(hits / nullif(sum(n) FILTER (prediction = class), 0), 0) AS "precision",
               coalesce(hits / nullif(support, 0), 0) AS recall
        FROM ${confusion_matrix}, (VALUES (0), (1)) AS both_classes(class)
        GROUP BY class
    )
), shares AS (
    SELECT *, coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share FROM classes
)
SELECT class::VARCHAR AS line, "precision", recall, f1, support FROM classes
UNION ALL
SELECT 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted', sum(share * "precision"), sum(share * recall), sum(share * f1), sum(support)::BIGINT FROM shares
UNION ALL
SELECT 'accuracy', sum(share * recall), sum(share * recall), sum(share * recall), sum(support)::BIGINT FROM shares
