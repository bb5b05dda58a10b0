WITH incoming AS ${stakeholder_profiles}
SELECT stakeholder_id, incoming.*, 'updated' AS outcome FROM incoming JOIN stakeholders USING (company_id, user_id)
UNION ALL
SELECT
    (SELECT coalesce(max(stakeholder_id), 0) FROM stakeholders) + row_number() OVER (ORDER BY company_id, user_id),
    incoming.*,
    'inserted'
FROM incoming ANTI JOIN stakeholders USING (company_id, user_id)
