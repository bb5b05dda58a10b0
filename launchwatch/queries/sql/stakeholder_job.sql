WITH written AS ${upsert_stakeholders}
SELECT * FROM written
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM stakeholders ANTI JOIN written USING (stakeholder_id)
