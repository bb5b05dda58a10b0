WITH ties AS (SELECT company_id AS item, user_id AS tie FROM ${seats}),
placed AS (
    SELECT DISTINCT company_id, coalesce(label, company_id) AS network_id
    FROM company_roles LEFT JOIN ${components_of ties} ON item = company_id
),
sizes AS (
    SELECT network_id, count(DISTINCT company_id) AS companies, count(DISTINCT tie) AS people
    FROM placed LEFT JOIN ties ON item = company_id
    GROUP BY network_id
)
SELECT company_id, network_id, companies, people FROM placed JOIN sizes USING (network_id)
