-- The smallest item that each item of the relation given (item, tie) is connected to through shared ties.
WITH RECURSIVE labels (item, label) USING KEY (item) AS (
    SELECT DISTINCT item, item FROM $1
    UNION ALL
    SELECT target.item, min(offer.label)
    FROM (SELECT tie, min(label) AS label FROM labels JOIN $1 USING (item) GROUP BY tie) AS offer
    JOIN $1 AS target USING (tie)
    JOIN recurring.labels AS known ON known.item = target.item AND offer.label < known.label
    GROUP BY target.item
)
SELECT * FROM labels
